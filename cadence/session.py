"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution
# re-plans joins from measured sizes (small sides become broadcasts only when
# they really are small) and splits skewed join partitions, such as the one
# holding a wholesale account with a large share of all rows.
#
# Partition sizes: scans split files into about 256 MB inputs, and shuffles
# start from a generous partition count that adaptive execution coalesces
# towards 256 MB per task, so no task of a 100 TB run has to spill heavily.
RECOMMENDED_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming jobs keep state for every key (late rows are never dropped).
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put their written tables and checkpoints below it, so they survive
    the loss of any executor.  A cluster must name the folder; only a
    single-machine ``local`` session without one gets a fresh private folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        path = tempfile.mkdtemp(prefix="cadence-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_dir(spark)}/cadence/{job}/{uuid.uuid4().hex}"

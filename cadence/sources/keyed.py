"""Keyed tables on shared storage, written in committed batches.

A table is a folder of batch folders ``batch=<n>``; Spark's file commit writes
``_SUCCESS`` into a batch only when all of its files are in place, and only
such batches are read.  A job that stops half-way therefore leaves nothing
visible, and running it again writes the batch again.

* :meth:`KeyedTable.insert_new` adds rows whose key the table lacks, so
  repeating a load adds nothing.
* :meth:`KeyedTable.upsert` adds rows that replace earlier rows of the same
  key; reads keep each key's row from the newest batch.
* :meth:`KeyedTable.compact` writes each key's newest row as a new base
  batch; reads start at the newest base, so earlier batches are no longer read
  (they stay on storage until an operator removes them).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marks a batch written by compaction; reads start at the newest one.
BASE_MARKER = "_BASE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batch_paths(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> dict[int, str]:
    """Batch number -> folder, for the batches of ``root`` that finished writing.

    A folder is ``batch=<n>`` or ``batch=<n>-<attempt>``; when a batch was
    written by more than one attempt, the first committed one (by name) counts.
    ``marker`` is the file in a batch that shows it is complete.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            n = int(name.split("=", 1)[1].split("-", 1)[0])
            if n not in out and fs.exists(status.getPath().suffix(f"/{marker}")):
                out[n] = f"{root.rstrip('/')}/{name}"
    return out


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches of ``root`` that finished writing."""
    return sorted(committed_batch_paths(spark, root))


def new_attempt_path(root: str, batch: int) -> str:
    """A folder for one attempt at writing ``batch``; attempts never collide."""
    return f"{root.rstrip('/')}/batch={batch}-{uuid.uuid4().hex[:12]}"


def partitions_of(rows: DataFrame, column: str, stored: str | None = None) -> Column:
    """A filter on the partitions of ``stored`` in which ``rows`` can lie.

    It spans the rows' least to greatest value of ``column``, and the partition
    of rows that have none.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    stored = stored or column
    return F.col(stored).isNull() | F.col(stored).between(F.lit(low), F.lit(high))


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 partition_by: list[str] | None = None, cluster_by: list[str] | None = None,
                 compact_after: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.partition_by = partition_by or []
        # Range-partitioning columns before a partitioned write: the folder
        # columns first, so each task writes few folders, then columns that
        # keep any one folder spread over many tasks.
        self.cluster_by = cluster_by or (self.partition_by + self.keys)
        # Upserts write a new base once this many batches are read together.
        self.compact_after = compact_after

    def batches(self) -> list[int]:
        """Committed batches from the newest base on."""
        done = committed_batch_paths(self.spark, self.root)
        fs, _ = _fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        bases = [n for n, path in done.items()
                 if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{BASE_MARKER}"))]
        start = max(bases, default=0)
        return [n for n in sorted(done) if n >= start]

    def compact(self) -> None:
        """Write the table's current rows (newest per key) as a new base batch."""
        n = self._next_batch()
        path = f"{self.root}/batch={n}"
        self._writer(self.read(latest_per_key=True)).parquet(path)
        fs, _ = _fs(self.spark, path)
        fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{BASE_MARKER}")).close()

    def _next_batch(self) -> int:
        fs, p = _fs(self.spark, self.root)
        taken = []
        if fs.exists(p):
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith("batch="):
                    taken.append(int(name.split("=", 1)[1].split("-", 1)[0]))
        return max(taken, default=0) + 1

    def _raw(self) -> DataFrame | None:
        batches = self.batches()
        if not batches:
            return None
        done = committed_batch_paths(self.spark, self.root)
        paths = [done[b] for b in batches]
        schema = T.StructType(
            list(self.schema.fields) + [T.StructField("batch", T.IntegerType())]
        )
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def read(self, latest_per_key: bool = False) -> DataFrame:
        """The table's rows; with ``latest_per_key`` each key's newest row only."""
        raw = self._raw()
        if raw is None:
            return self.spark.createDataFrame([], self.schema)
        if not latest_per_key:
            return raw.select(*self.schema.names)
        cols = [c for c in self.schema.names if c not in self.keys]
        newest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*cols), F.col("batch")).alias("_row")
        )
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(
            *self.schema.names
        )

    def _writer(self, rows: DataFrame, cluster: bool = True):
        rows = rows.select(*self.schema.names)
        if not self.partition_by:
            return rows.write
        if not cluster:
            return rows.write.partitionBy(*self.partition_by)
        return rows.repartitionByRange(*self.cluster_by).write.partitionBy(*self.partition_by)

    def _write(self, rows: DataFrame, cluster: bool = True) -> int:
        n = self._next_batch()
        self._writer(rows, cluster).parquet(f"{self.root}/batch={n}")
        return n

    def insert_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table (keys unique in ``rows``)."""
        existing = self._raw()
        if existing is not None:
            if len(self.partition_by) == 1:
                existing = existing.filter(partitions_of(rows, self.partition_by[0]))
            rows = rows.join(existing.select(*self.keys), self.keys, "left_anti")
        self._write(rows)

    def read_batch(self, batch: int) -> DataFrame:
        """The rows one committed batch wrote (also one older than the base)."""
        path = committed_batch_paths(self.spark, self.root)[batch]
        return self.spark.read.schema(self.schema).parquet(path)

    def upsert(self, rows: DataFrame, cluster: bool = True) -> int:
        """Append rows that supersede the table's rows of the same keys;
        returns the number of the batch written.

        Rows that all belong in one partition of the table can do without ``cluster``:
        each task then writes the rows it has, and none are shuffled or sorted.
        """
        n = self._write(rows, cluster)
        if self.compact_after and len(self.batches()) > self.compact_after:
            self.compact()
        return n

"""Loading CSV exports of the purchase log into a clean table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.plans.purchase_log import COLS
from cadence.session import new_run_dir
from cadence.sources.exports import parse_exports, read_exports


def load_exports(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The clean log of all CSV exports at ``path``, whatever the order of their columns.

    Rows with a missing value in any column are dropped.  Of rows equal in every
    column but ``row_index``, across files, the one with the lowest stays.  New
    columns take part in both without a change here.

    A row with a value that can't be read as its type goes to the table
    ``quarantine`` below ``root``, with its file, its first such field and the
    field's text; the log is written beside it.  By default ``root`` is a new folder.
    """
    root = root or new_run_dir(spark, "exports")
    # Files are parsed once, for both tables.
    parse_exports(read_exports(spark, path)).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    parsed.where("unreadable is not null").select(
        "source_file", COLS.order, F.col("unreadable").alias("field"), "raw_value",
    ).write.parquet(f"{root}/quarantine")
    columns = {name: F.col(f"`{name}`") for name in parsed.columns
               if name not in ("source_file", "unreadable", "raw_value")}
    complete = reduce(and_, [column.isNotNull() for column in columns.values()])
    content = [column for name, column in columns.items() if name != COLS.order]
    log = parsed.where(F.col("unreadable").isNull() & complete).groupBy(*content)
    log.agg(F.min(COLS.order).alias(COLS.order)).select(*columns.values()).write.parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log")

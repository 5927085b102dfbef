"""Joins of many rows with one row per key, some keys owning a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(rows: DataFrame, key: str, pieces: int = 1000) -> DataFrame:
    """Keys that own at least one in ``pieces`` rows, and the ``parts`` to cut each into.

    No part is larger than one in ``pieces`` of all rows.  There are at most
    ``pieces`` such keys, however large the table is.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    share = F.col("_rows") * pieces / F.col("_total")
    # The total is a single row.
    return counts.join(F.broadcast(total)).where(share >= 1).select(
        key, F.ceil(share).cast("int").alias("parts"))


def spread_join(rows: DataFrame, keyed: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key.

    The rows of each of the :func:`heavy_keys` are cut into parts by their
    content, and the key's one row is repeated for each part.  No task then
    gets a large customer as a whole.  Rows with a null key drop out.
    """
    # One row for each heavy key, so at most as many as `heavy_keys` allows.
    known = F.broadcast(heavy.withColumnRenamed("parts", "_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    cut = rows.join(known, key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("_parts")
    repeated = keyed.join(known, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return cut.join(repeated, [key, "_part"]).drop("_part")

"""Exact, seeded random ranks within groups, without one task per group.

A window partitioned only by class would send every customer of a class to a
single task.  Instead each row gets a seeded 64-bit hash; the hash's top bits
pick one of many buckets.  Rows are counted per (group, bucket), running
offsets are taken over that small count table, and the final rank is the
offset plus a row number inside the (group, bucket) window.  The ranks are a
permutation of 1..n per group, ordered by (hash, key), for any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per (group, bucket) window; the bucket count grows with the data.
ROWS_PER_BUCKET = 20_000
MIN_BUCKET_BITS = 6
MAX_BUCKET_BITS = 20


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible 64-bit hash of ``cols`` under ``seed``."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def bucket_bits(n_rows: int) -> int:
    wanted = math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BUCKET)) if n_rows > ROWS_PER_BUCKET else 0
    return max(MIN_BUCKET_BITS, min(MAX_BUCKET_BITS, wanted))


def exact_rank(
    df: DataFrame,
    group_cols: list[str],
    key_cols: list[str],
    seed: int,
    n_rows: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1..n within each group, in seeded random order.

    ``n_rows`` (a count the caller already has) sizes the bucket count, and so
    the table of offsets that joins the rows.
    """
    bits = bucket_bits(n_rows)
    hashed = df.withColumn("_h", seeded_hash(seed, *key_cols)).withColumn(
        "_b", F.shiftright("_h", 64 - bits)
    )
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    return (
        hashed.join(offsets, [*group_cols, "_b"], "inner")
        .withColumn(rank_col, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .select(*df.columns, rank_col)
    )


# Lines per chunk when numbering lines within a file (rows of one numbering
# window are at most this many, however large one file is).
LINES_PER_CHUNK = 1 << 16


def consecutive_numbers(
    df: DataFrame, file_cols: list[str], line_col: str, start: Column, number_col: str
) -> DataFrame:
    """Number rows start, start+1, ... in order of (``file_cols``, ``line_col``).

    ``line_col`` is an integer position within a file.  Offsets are summed
    level by level: per value of the first file column (a landing day), per
    file within it, per chunk of lines within a file, and a row number inside
    each chunk.  Every window but the first is partitioned by the level above;
    the first runs over one row per distinct first-column value (days, bounded
    by the calendar).  No task holds a whole file or the whole table.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(line_col) / F.lit(LINES_PER_CHUNK)))
    levels = [*file_cols, "_chunk"]
    counts = chunked.groupBy(*levels).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*levels)
    total = None
    for i, level in enumerate(levels):
        parents = levels[:i]
        per = counts.groupBy(*levels[: i + 1]).agg(F.sum("_n").alias("_m"))
        before = Window.partitionBy(*parents).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        name = f"_off{i}"
        per = per.select(*levels[: i + 1], F.coalesce(F.sum("_m").over(before), F.lit(0)).alias(name))
        offsets = offsets.join(per, levels[: i + 1], "inner")
        total = F.col(name) if total is None else total + F.col(name)
    offsets = offsets.select(*levels, total.alias("_offset"))
    inside = Window.partitionBy(*levels).orderBy(line_col)
    return (
        chunked.join(offsets, levels, "inner")
        .withColumn(
            number_col,
            (start + F.col("_offset") + F.row_number().over(inside) - 1).cast("long"),
        )
        .select(*df.columns, number_col)
    )

"""Removal of incomplete and repeated purchase rows.

All steps group on the row content (customer, time, volume, store) rather
than on the customer alone, so a customer holding a large share of the log is
spread over many tasks, and partial aggregation shrinks repeats map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import is_incomplete, missing_volume
from cadence.settings import LogColumns


def drop_incomplete_rows(log: DataFrame, cols: LogColumns = LogColumns()) -> DataFrame:
    """Keep rows with a value in every content column and a non-NaN volume.

    Blank text is a value; only null (and NaN for the volume) is missing.
    """
    return log.filter(~is_incomplete(cols.content, cols.volume))


def dedup_rows(log: DataFrame, cols: LogColumns = LogColumns()) -> DataFrame:
    """Keep the lowest-order row of each group of rows equal in content.

    Null equals null and NaN equals NaN; text compares exactly.  The result
    keeps the log's column order.
    """
    kept = log.groupBy(*cols.content).agg(F.min(cols.order).alias(cols.order))
    return kept.select(*log.columns)


def clean_log(log: DataFrame, cols: LogColumns = LogColumns()) -> DataFrame:
    """The loader's clean log: complete rows, then one row per repeated group.

    Applying it to its own output returns the same rows.
    """
    return dedup_rows(drop_incomplete_rows(log, cols), cols)


def duplicate_row_groups(log: DataFrame, cols: LogColumns = LogColumns()) -> DataFrame:
    """Every group of at least two rows equal in content, with where it sits."""
    return (
        log.groupBy(*cols.content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(cols.order).alias("first_row_index"),
            F.max(cols.order).alias("last_row_index"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_row_index", *cols.content, "copies", "last_row_index")
    )


def customers_lost_in_cleaning(log: DataFrame, cols: LogColumns = LogColumns()) -> DataFrame:
    """Customers all of whose rows are incomplete, with what their rows lack."""
    incomplete = is_incomplete(cols.content, cols.volume)
    return (
        log.filter(F.col(cols.key).isNotNull())
        .groupBy(cols.key)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum((~incomplete).cast("long")).alias("_complete"),
            F.sum(F.col(cols.time).isNull().cast("long")).alias("missing_time"),
            F.sum(missing_volume(cols.volume).cast("long")).alias("missing_volume"),
            F.sum(F.col(cols.store).isNull().cast("long")).alias("missing_store"),
        )
        .filter(F.col("_complete") == 0)
        .drop("_complete")
    )

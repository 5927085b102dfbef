"""Volume classes per row and per customer, and their index/one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import one_hot, volume_class
from cadence.settings import LogColumns


def label_rows(log: DataFrame, threshold: float = 1.0, cols: LogColumns = LogColumns()) -> DataFrame:
    """Add the volume class of every row (null when the volume is missing)."""
    return log.withColumn(cols.label, volume_class(cols.volume, threshold))


def customer_targets(
    clean: DataFrame, threshold: float = 1.0, cols: LogColumns = LogColumns()
) -> DataFrame:
    """One class per customer, from their first row in file order.

    ``has_conflict`` flags customers whose rows hold both classes.  Works on
    complete rows with or without repeats: a repeat never has the lowest
    order of its group, and never adds a class.  Aggregates are partial, so
    a customer with a large share of rows costs no more than any other.
    """
    cls = volume_class(cols.volume, threshold)
    return (
        clean.groupBy(cols.key)
        .agg(
            F.min_by(cols.volume, cols.order).alias(cols.volume),
            F.min(cls).alias("_lo"),
            F.max(cls).alias("_hi"),
        )
        .select(
            cols.key,
            cols.volume,
            volume_class(cols.volume, threshold).alias(cols.label),
            (F.col("_lo") != F.col("_hi")).alias("has_conflict"),
        )
    )


def label_conflicts(
    clean: DataFrame, threshold: float = 1.0, cols: LogColumns = LogColumns()
) -> DataFrame:
    """Customers whose clean rows hold both classes, and the class file order gives."""
    cls = volume_class(cols.volume, threshold)
    return (
        clean.groupBy(cols.key)
        .agg(
            F.sum((cls == 0).cast("long")).alias("rows_class0"),
            F.sum((cls == 1).cast("long")).alias("rows_class1"),
            F.count_distinct(cols.volume).alias("distinct_volumes"),
            F.min_by(cls, cols.order).alias("chosen_class"),
        )
        .filter((F.col("rows_class0") > 0) & (F.col("rows_class1") > 0))
    )


def fit_classes(labelled: DataFrame, label: str) -> list[int]:
    """The sorted distinct non-null classes; their count fixes one-hot width."""
    rows = labelled.select(label).where(F.col(label).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def encode_labels(
    labelled: DataFrame, label: str, classes: list[int], index_col: str = "class_index",
    target_col: str = "target",
) -> DataFrame:
    """Add the class index over ``classes`` and its full-width one-hot target.

    A class outside the learned list raises an error when the rows are read.
    """
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)).cast("int")
    index = F.when(pos > 0, pos - 1).otherwise(
        F.raise_error(F.concat(F.lit("class not seen when fitting: "), F.col(label).cast("string")))
    )
    return labelled.withColumn(index_col, index.cast("int")).withColumn(
        target_col, one_hot(index_col, len(classes))
    )

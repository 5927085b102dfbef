"""Customer splits, validation holdout, oversampling and row repetition.

Sizes are exact, membership is drawn by seeded hashes, and only per-class
counts (a handful of numbers) are brought to the driver to fix the sizes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.ranking import exact_rank, seeded_hash


# Draws that one array of the oversampling holds.
DRAWS_PER_STEP = 100_000


def class_counts(customers: DataFrame, label: str) -> dict[int, int]:
    """Customers per class: one number per class, brought to the driver."""
    return {r[0]: r[1] for r in customers.groupBy(label).count().collect()}


def _per_class(customers: DataFrame, label: str, values: dict[int, int], name: str) -> DataFrame:
    """A table of one value per class, to join with the customers."""
    kind = customers.schema[label].dataType.simpleString()
    return customers.sparkSession.createDataFrame(list(values.items()), f"`{label}` {kind}, `{name}` bigint")


def _exact(x: float) -> Fraction:
    # 0.3 means three tenths, not the nearest binary double.
    return Fraction(repr(x))


def stratified_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Training places per class: test size ceil(f n), the rest shared by class size.

    Each class gets floor(t c_k / n) places; the places left go one each to
    the classes with the largest fractional parts, ties to the smaller class.
    """
    for k, c in counts.items():
        if c < 2:
            raise ValueError(f"class {k!r} has {c} member(s); a stratified split needs at least 2")
    n = sum(counts.values())
    n_test = math.ceil(_exact(test_fraction) * n)
    t = n - n_test
    quotas = {k: (t * c) // n for k, c in counts.items()}
    left = t - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda k: (-((t * counts[k]) % n), k))
    for k in by_remainder[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(
    customers: DataFrame, key: str, label: str, test_fraction: float = 0.30, seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Assign every customer 'train' or 'test', class proportions kept, sizes exact."""
    counts = class_counts(customers, label)
    quotas = stratified_quotas(counts, test_fraction)
    ranked = exact_rank(customers, [label], [key], seed, sum(counts.values()), "_rank")
    places = _per_class(customers, label, quotas, "_places")
    split = F.when(F.col("_rank") <= F.col("_places"), F.lit("train")).otherwise(F.lit("test"))
    return ranked.join(places, label).select(*customers.columns, split.alias(split_col))


def holdout(
    customers: DataFrame, key: str, validation_fraction: float = 0.2, seed: int = 44,
    role_col: str = "role",
) -> DataFrame:
    """Mark n - floor((1 - f) n) customers 'validation' at random, the rest 'fit'."""
    n = customers.count()
    n_fit = math.floor((1 - _exact(validation_fraction)) * n)
    ranked = exact_rank(customers.withColumn("_all", F.lit(0)), ["_all"], [key], seed, n, "_rank")
    return ranked.withColumn(
        role_col, F.when(F.col("_rank") <= n_fit, F.lit("fit")).otherwise(F.lit("validation"))
    ).drop("_rank", "_all")


def numbered_draws(sizes: DataFrame, label: str, largest: int) -> DataFrame:
    """Each class of ``sizes`` (``label``, ``_size``) once for every row it lacks to ``largest``.

    ``_id`` numbers the draws of a class from 0, in two steps: no single array
    grows with the class, and each block of draws can be another task's work.
    """
    missing = largest - F.col("_size")
    starts = F.explode(F.sequence(F.lit(0), missing - 1, F.lit(DRAWS_PER_STEP)))
    numbers = F.explode(F.sequence(
        F.col("_start"), F.least(F.col("_start") + DRAWS_PER_STEP, missing) - 1))
    # Adaptive execution would put the few small rows back into one task without a fixed number.
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = sizes.withColumn("_start", starts).repartition(tasks, label, "_start")
    return blocks.withColumn("_id", numbers).drop("_start")


def oversample(
    spark: SparkSession, customers: DataFrame, key: str, label: str, seed: int = 43,
    count_col: str = "repeat_count",
) -> DataFrame:
    """Balance classes by drawing smaller classes' customers again with replacement.

    Each smaller class k gets m - c_k draws (m the largest class size); draw i
    hits the customer ranked (hash(seed, k, i) mod c_k) + 1.  The draws are
    generated and counted in Spark, then joined to the customers by class and
    rank, so every customer keeps their own class.  Returns key, label and the
    repeat count (1 + draws that hit the customer).
    """
    counts = class_counts(customers, label)
    if not counts:
        return customers.select(key, label, F.lit(1).cast("long").alias(count_col))
    m = max(counts.values())
    ranked = exact_rank(customers.select(key, label), [label], [key], seed, sum(counts.values()), "_rank")
    smaller = {k: c for k, c in counts.items() if c < m}
    draws = numbered_draws(_per_class(customers, label, smaller, "_size"), label, m).select(
        label, (F.pmod(seeded_hash(seed, label, "_id"), F.col("_size")) + 1).alias("_rank"))
    hits = draws.groupBy(label, "_rank").agg(F.count(F.lit(1)).alias("_hits"))
    return ranked.join(hits, [label, "_rank"], "left").select(
        key, label, (F.lit(1) + F.coalesce(F.col("_hits"), F.lit(0))).cast("long").alias(count_col)
    )


def repeat_rows(df: DataFrame, count_col: str, copy_col: str = "copy") -> DataFrame:
    """Emit each row ``count_col`` times, numbered 1..count in ``copy_col``."""
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))

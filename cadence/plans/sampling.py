"""Jobs that split customers, hold out validation customers, balance classes
and build keyed model input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import one_hot, to_timesteps
from cadence.operators import sampling
from cadence.operators import sequences as seq
from cadence.operators.joins import spread_join
from cadence.plans.features import SEQ, customer_sequences
from cadence.plans.purchase_log import (
    COLS,
    CUSTOMER_TARGETS_SQL,
    clean_purchases,
    heavy_customers,
    targets,
)
from cadence.session import new_run_dir
from cadence.settings import SplitSettings

SPLIT = SplitSettings()
CLASSES = (0, 1)


def split_table(spark: SparkSession, data_dir: str, settings: SplitSettings = SPLIT) -> DataFrame:
    t = targets(spark, data_dir).select(COLS.key, COLS.label)
    return sampling.stratified_split(t, COLS.key, COLS.label, settings.test_fraction, settings.split_seed)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-stratified 70/30 split of customers with exact sizes."""
    return split_table(spark, data_dir)


# Per-class train places by the split rule: floor(t c_k / n) plus largest
# remainders (ties to the smaller class), with t = n - ceil(0.3 n).
_TRAIN_PLACES_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}),
c AS (SELECT binned_transactions AS k, count(*) AS ck FROM t GROUP BY 1),
n AS (SELECT sum(ck) AS n, sum(ck) - ceil(0.3 * sum(ck)) AS tr FROM c),
b AS (SELECT k, ck, (tr * ck) // n AS base, (tr * ck) % n AS rem, tr FROM c, n),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, k) AS pos,
             tr - sum(base) OVER () AS leftover FROM b)
SELECT k, ck, (base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END)::BIGINT AS train FROM r
"""

SPLIT_CLASS_COUNTS_SQL = f"""
SELECT split, k::INTEGER AS binned_transactions, customers FROM (
  SELECT 'train' AS split, k, train AS customers FROM ({_TRAIN_PLACES_SQL})
  UNION ALL SELECT 'test', k, ck - train FROM ({_TRAIN_PLACES_SQL}))
WHERE customers > 0
"""


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per split and class."""
    return split_table(spark, data_dir).groupBy("split", COLS.label).agg(
        F.count(F.lit(1)).alias("customers")
    )


def split_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its customer's split (repeated times kept)."""
    split = split_table(spark, data_dir).select(COLS.key, "split")
    clean = clean_purchases(spark, data_dir).select(COLS.order, COLS.key, COLS.time)
    return spread_join(clean, split, COLS.key, heavy_customers(spark, data_dir)).select(
        COLS.order, COLS.key, COLS.time, "split")


def training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir).filter(F.col("split") == "train").drop("split")


def test_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir).filter(F.col("split") == "test").drop("split")


def holdout_validation_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fifth of the training customers held out for validation, before oversampling."""
    train = training_customers(spark, data_dir)
    return sampling.holdout(train, COLS.key, SPLIT.validation_fraction, SPLIT.validation_seed)


def repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_customers(spark, data_dir)
    return sampling.oversample(spark, train, COLS.key, COLS.label, SPLIT.oversample_seed)


def oversample_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers with their oversampling repeat count (classes balanced)."""
    return repeat_counts(spark, data_dir)


OVERSAMPLED_CLASS_COUNTS_SQL = f"""
SELECT k::INTEGER AS binned_transactions, train AS customers,
       max(train) OVER () AS sampled_rows
FROM ({_TRAIN_PLACES_SQL}) WHERE train > 0
"""


def oversampled_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers and oversampled rows per class."""
    return repeat_counts(spark, data_dir).groupBy(COLS.label).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("repeat_count").alias("sampled_rows")
    )


def weighted_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training event with its customer's repeat count (not yet repeated)."""
    events = clean_purchases(spark, data_dir).select(COLS.order, COLS.key, COLS.time)
    # Only training customers have a repeat count.
    counts = repeat_counts(spark, data_dir).select(
        COLS.key, F.col("repeat_count").alias("customer_label_count")
    )
    return spread_join(events, counts, COLS.key, heavy_customers(spark, data_dir)).select(
        COLS.order, COLS.key, COLS.time, "customer_label_count"
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded features of every customer of the clean log."""
    return seq.padded_features(customer_sequences(spark, data_dir), SEQ).select(COLS.key, "features")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per training customer with their own class and repeat count."""
    counts = repeat_counts(spark, data_dir)
    return customer_features(spark, data_dir).join(counts, COLS.key, "inner").select(
        COLS.key, "features", COLS.label, "repeat_count"
    )


def model_input(rows: DataFrame, classes=CLASSES) -> DataFrame:
    """Features as (steps, 1) arrays and the one-hot target of the class."""
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(COLS.label)).cast("int") - 1
    return rows.withColumn("features", to_timesteps("features")).withColumn(
        "target", one_hot(index, len(classes))
    )


def training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy training rows: one per customer and copy."""
    rows = sampling.repeat_rows(training_sequences(spark, data_dir), "repeat_count", "copy")
    return model_input(rows).select(COLS.key, "copy", COLS.label, "features", "target")


def build_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training model input, keyed by customer and copy, and read it back."""
    path = f"{new_run_dir(spark, 'training_input')}/rows"
    training_input(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def test_input(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = customer_features(spark, data_dir).join(test_customers(spark, data_dir), COLS.key)
    return model_input(rows).select(COLS.key, COLS.label, "features", "target")


def build_test_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed model input of the test customers, without oversampling."""
    return test_input(spark, data_dir)

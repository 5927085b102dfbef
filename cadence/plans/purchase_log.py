"""Jobs over the purchase log: cleaning, labels, data quality and skew profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.functions.columns import elapsed_days, is_incomplete, volume_class
from cadence.operators import cleaning, labels
from cadence.operators.joins import heavy_keys
from cadence.settings import LogColumns
from cadence.sources.tables import read_table

COLS = LogColumns()
THRESHOLD = 1.0
# File-order chunk used to split a heavy customer's running minimum over
# many tasks (rows per customer and chunk are at most this many).
ORDER_CHUNK = 1 << 16


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def complete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing value; repeats kept (enough for per-customer minima)."""
    return cleaning.drop_incomplete_rows(purchases(spark, data_dir), COLS)


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a large share of the log, for joins that spread their rows."""
    return heavy_keys(complete_purchases(spark, data_dir), COLS.key)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_log(purchases(spark, data_dir), COLS)


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.customer_targets(complete_purchases(spark, data_dir), THRESHOLD, COLS)


# --- cleaning ---------------------------------------------------------------

CLEAN_PURCHASE_LOG_SQL = """
SELECT min(row_index) AS row_index, customer_labels, time, transactions, store_code
FROM purchases
WHERE customer_labels IS NOT NULL AND time IS NOT NULL AND transactions IS NOT NULL
  AND NOT isnan(transactions) AND store_code IS NOT NULL
GROUP BY customer_labels, time, transactions, store_code
"""


def clean_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log: complete rows, one per group of repeats (lowest index)."""
    return clean_purchases(spark, data_dir)


DROP_INCOMPLETE_ROWS_SQL = """
SELECT row_index, customer_labels, time, transactions, store_code
FROM purchases
WHERE customer_labels IS NOT NULL AND time IS NOT NULL AND transactions IS NOT NULL
  AND NOT isnan(transactions) AND store_code IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows with a value in every column (NaN volume counts as missing)."""
    return complete_purchases(spark, data_dir)


DEDUP_PURCHASE_ROWS_SQL = """
SELECT min(row_index) AS row_index, customer_labels, time, transactions, store_code
FROM purchases
GROUP BY customer_labels, time, transactions, store_code
"""


def dedup_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows minus repeats of an earlier row (nulls and NaN compare equal)."""
    return cleaning.dedup_rows(purchases(spark, data_dir), COLS)


DUPLICATE_ROW_GROUPS_SQL = """
SELECT min(row_index) AS first_row_index, customer_labels, time, transactions, store_code,
       count(*) AS copies, max(row_index) AS last_row_index
FROM purchases
GROUP BY customer_labels, time, transactions, store_code
HAVING count(*) >= 2
"""


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of repeated rows with its size and first and last index."""
    return cleaning.duplicate_row_groups(purchases(spark, data_dir), COLS)


CUSTOMERS_LOST_IN_CLEANING_SQL = """
SELECT customer_labels, count(*) AS raw_rows,
       count(*) FILTER (WHERE time IS NULL) AS missing_time,
       count(*) FILTER (WHERE transactions IS NULL OR isnan(transactions)) AS missing_volume,
       count(*) FILTER (WHERE store_code IS NULL) AS missing_store
FROM purchases
WHERE customer_labels IS NOT NULL
GROUP BY customer_labels
HAVING count(*) FILTER (WHERE time IS NOT NULL AND transactions IS NOT NULL
                          AND NOT isnan(transactions) AND store_code IS NOT NULL) = 0
"""


def customers_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose every row has a missing value, with what is missing."""
    return cleaning.customers_lost_in_cleaning(purchases(spark, data_dir), COLS)


# --- labels -------------------------------------------------------------------

LABEL_BY_THRESHOLD_SQL = """
SELECT row_index, transactions,
       CASE WHEN transactions IS NULL OR isnan(transactions) THEN NULL
            WHEN transactions <= 1 THEN 0 ELSE 1 END::INTEGER AS binned_transactions
FROM purchases
"""


def label_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's volume class: 0 at or below 1, 1 above, null if missing."""
    raw = purchases(spark, data_dir)
    return labels.label_rows(raw, THRESHOLD, COLS).select(COLS.order, COLS.volume, COLS.label)


LABEL_PURCHASE_LOG_SQL = f"""
SELECT *, CASE WHEN transactions <= 1 THEN 0 ELSE 1 END::INTEGER AS binned_transactions
FROM ({CLEAN_PURCHASE_LOG_SQL})
"""


def label_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log with each row's volume class."""
    return labels.label_rows(clean_purchases(spark, data_dir), THRESHOLD, COLS)


CUSTOMER_TARGETS_SQL = f"""
SELECT customer_labels,
       arg_min(transactions, row_index) AS transactions,
       CASE WHEN arg_min(transactions, row_index) <= 1 THEN 0 ELSE 1 END::INTEGER
         AS binned_transactions,
       min(CASE WHEN transactions <= 1 THEN 0 ELSE 1 END)
         <> max(CASE WHEN transactions <= 1 THEN 0 ELSE 1 END) AS has_conflict
FROM ({CLEAN_PURCHASE_LOG_SQL})
GROUP BY customer_labels
"""


def customer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One class per customer from their first clean row in file order, with a conflict flag."""
    return targets(spark, data_dir)


LABEL_CONFLICTS_SQL = f"""
SELECT customer_labels,
       count(*) FILTER (WHERE transactions <= 1) AS rows_class0,
       count(*) FILTER (WHERE transactions > 1) AS rows_class1,
       count(DISTINCT transactions) AS distinct_volumes,
       CASE WHEN arg_min(transactions, row_index) <= 1 THEN 0 ELSE 1 END::INTEGER AS chosen_class
FROM ({CLEAN_PURCHASE_LOG_SQL})
GROUP BY customer_labels
HAVING count(*) FILTER (WHERE transactions <= 1) > 0 AND count(*) FILTER (WHERE transactions > 1) > 0
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose clean rows disagree on their class."""
    return labels.label_conflicts(clean_purchases(spark, data_dir), THRESHOLD, COLS)


ENCODED_TARGETS_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}),
classes AS (
  SELECT binned_transactions AS c, (row_number() OVER (ORDER BY binned_transactions) - 1)::INTEGER AS i,
         count(*) OVER () AS k
  FROM (SELECT DISTINCT binned_transactions FROM t)
)
SELECT t.customer_labels, t.binned_transactions, classes.i AS class_index,
       list_transform(range(classes.k), lambda x: CASE WHEN x = classes.i THEN 1.0 ELSE 0.0 END::FLOAT) AS target
FROM t JOIN classes ON t.binned_transactions = classes.c
"""


def encoded_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's class index over the sorted classes and its one-hot target."""
    t = targets(spark, data_dir).select(COLS.key, COLS.label)
    classes = labels.fit_classes(t, COLS.label)
    return labels.encode_labels(t, COLS.label, classes)


# --- data quality and skew -----------------------------------------------------

DATA_QUALITY_COUNTS_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}), c AS ({CLEAN_PURCHASE_LOG_SQL})
SELECT (SELECT count(*) FROM purchases) AS rows_read,
       (SELECT count(*) FROM purchases WHERE customer_labels IS NULL OR time IS NULL
          OR transactions IS NULL OR isnan(transactions) OR store_code IS NULL) AS rows_missing,
       (SELECT count(*) FROM purchases WHERE customer_labels IS NOT NULL AND time IS NOT NULL
          AND transactions IS NOT NULL AND NOT isnan(transactions) AND store_code IS NOT NULL) AS rows_complete,
       (SELECT count(*) FROM c) AS rows_clean,
       (SELECT count(*) FROM t) AS customers_clean,
       (SELECT count(*) FROM t WHERE has_conflict) AS conflict_customers,
       (SELECT count(*) FROM c WHERE time = TIMESTAMP '1970-01-01 00:00:00') AS epoch_times
"""


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting what the loader reads, drops, keeps, and flags.

    Row counts come from one aggregation over row-content groups and customer
    counts from one over customers; the two one-row partial results are
    unioned and summed, so no join is needed.
    """
    raw = purchases(spark, data_dir)
    incomplete = is_incomplete(COLS.content, COLS.volume)
    groups = raw.groupBy(*COLS.content, incomplete.alias("_incomplete")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    zero = F.lit(0).cast("long")
    row_part = groups.agg(
        F.sum("_n").alias("rows_read"),
        F.sum(F.when(F.col("_incomplete"), F.col("_n")).otherwise(0)).alias("rows_missing"),
        F.sum((~F.col("_incomplete")).cast("long")).alias("rows_clean"),
        zero.alias("customers_clean"),
        zero.alias("conflict_customers"),
        F.sum((~F.col("_incomplete") & (F.col(COLS.time) == epoch)).cast("long")).alias("epoch_times"),
    )
    cust = targets(spark, data_dir)
    cust_part = cust.agg(
        zero.alias("rows_read"),
        zero.alias("rows_missing"),
        zero.alias("rows_clean"),
        F.count(F.lit(1)).alias("customers_clean"),
        F.sum(F.col("has_conflict").cast("long")).alias("conflict_customers"),
        zero.alias("epoch_times"),
    )
    total = row_part.unionByName(cust_part).agg(
        *[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in row_part.columns]
    )
    return total.select(
        "rows_read",
        "rows_missing",
        (F.col("rows_read") - F.col("rows_missing")).alias("rows_complete"),
        "rows_clean",
        "customers_clean",
        "conflict_customers",
        "epoch_times",
    )


LATE_ARRIVING_PURCHASES_SQL = f"""
WITH c AS ({CLEAN_PURCHASE_LOG_SQL}),
p AS (
  SELECT row_index, customer_labels, time,
         min(time) OVER (PARTITION BY customer_labels ORDER BY row_index
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_first
  FROM c
)
SELECT row_index, customer_labels, time, prior_first,
       ((epoch_us(prior_first) - epoch_us(time)) // 86400000000)::INTEGER AS shift_days
FROM p WHERE time < prior_first
"""


def late_arriving_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows earlier than every earlier-filed row of their customer.

    The running minimum over file order is computed in two levels so that a
    customer with a large share of rows is split over many tasks: minima per
    customer and file-order chunk, a running minimum over those chunks, then
    a running minimum within each chunk.
    """
    rows = clean_purchases(spark, data_dir).select(COLS.key, COLS.order, COLS.time)
    # A non-nullable chunk keeps both branches identical, so the dedup
    # shuffle below them runs once and is reused.
    rows = rows.withColumn(
        "_chunk", F.coalesce(F.floor(F.col(COLS.order) / F.lit(ORDER_CHUNK)), F.lit(0).cast("long"))
    )
    chunk_min = rows.groupBy(COLS.key, "_chunk").agg(F.min(COLS.time).alias("_cmin"))
    before = Window.partitionBy(COLS.key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_prior = chunk_min.select(
        COLS.key, "_chunk", F.min("_cmin").over(before).alias("_before_chunk")
    )
    within = Window.partitionBy(COLS.key, "_chunk").orderBy(COLS.order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = rows.withColumn("_within", F.min(COLS.time).over(within)).join(
        chunk_prior, [COLS.key, "_chunk"], "inner"
    )
    prior_first = F.least("_within", "_before_chunk")
    return (
        prior.withColumn("prior_first", prior_first)
        .filter(F.col(COLS.time) < F.col("prior_first"))
        .select(
            COLS.order,
            COLS.key,
            COLS.time,
            "prior_first",
            elapsed_days("prior_first", COLS.time).alias("shift_days"),
        )
    )


CLASS_BALANCE_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}),
r AS (SELECT customer_labels, count(*) AS n FROM ({CLEAN_PURCHASE_LOG_SQL}) GROUP BY customer_labels)
SELECT t.binned_transactions, count(*) AS customers, sum(r.n)::BIGINT AS purchase_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM t JOIN r USING (customer_labels)
GROUP BY t.binned_transactions
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, clean rows and customer share per class."""
    per_customer = clean_purchases(spark, data_dir).groupBy(COLS.key).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_class = (
        targets(spark, data_dir)
        .join(per_customer, COLS.key, "inner")
        .groupBy(COLS.label)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_rows").alias("purchase_rows"))
    )
    # The per-class table has one row per class, so an unpartitioned window is cheap.
    everyone = Window.partitionBy()
    return per_class.withColumn("share", F.col("customers") / F.sum("customers").over(everyone))


TOP_CUSTOMERS_BY_PURCHASES_SQL = f"""
WITH r AS (SELECT customer_labels, count(*) AS purchases FROM ({CLEAN_PURCHASE_LOG_SQL}) GROUP BY 1)
SELECT rank::INTEGER AS rank, customer_labels, purchases, share FROM (
  SELECT row_number() OVER (ORDER BY purchases DESC, customer_labels) AS rank, customer_labels,
         purchases, purchases / sum(purchases) OVER () AS share
  FROM r) WHERE rank <= 20
"""


def top_customers_by_purchases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with most clean rows, and their share of all clean rows."""
    per_customer = clean_purchases(spark, data_dir).groupBy(COLS.key).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    total = per_customer.agg(F.sum("purchases")).first()[0] or 0
    # A top-k report: the limit is the feature.  Spark keeps k rows per task.
    top = per_customer.orderBy(F.desc("purchases"), F.asc(COLS.key)).limit(k)
    ranked = Window.orderBy(F.desc("purchases"), F.asc(COLS.key))
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        COLS.key,
        "purchases",
        (F.col("purchases") / F.lit(float(total) if total else None)).alias("share"),
    )


def approx_customers_per_class(
    spark: SparkSession, data_dir: str, relative_sd: float = 0.005
) -> DataFrame:
    """Distinct customers per row class and overall, by HyperLogLog++ sketches.

    One pass with a rollup; at ``relative_sd`` 0.005 the 2% error bound is
    four standard errors wide.  A customer counts in each class their clean
    rows hold; the overall row has a null class.
    """
    rows = clean_purchases(spark, data_dir).withColumn(
        COLS.label, volume_class(COLS.volume, THRESHOLD)
    )
    return rows.rollup(COLS.label).agg(
        F.approx_count_distinct(COLS.key, relative_sd).cast("long").alias("est_customers")
    )


def approx_top_customers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Customers holding at least ``share`` of clean rows.

    Two passes over the clean log.  A frequent-items sketch proposes at most
    about 1/support candidates (support a little under ``share``, so none is
    missed).  One grouped count then gives each candidate's exact count and,
    in a single group for everyone else, the rest of the total.
    """
    clean = clean_purchases(spark, data_dir).select(COLS.key)
    support = share * 0.8
    found = clean.stat.freqItems([COLS.key], support).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    keyed = F.col(COLS.key).isin(candidates) if candidates else F.lit(False)
    counts = clean.groupBy(F.when(keyed, F.col(COLS.key)).alias(COLS.key)).agg(
        F.count(F.lit(1)).alias("est_purchases")
    )
    # At most 1/support + 1 groups, so one window over them is cheap.
    everyone = Window.partitionBy()
    return (
        counts.withColumn("_total", F.sum("est_purchases").over(everyone))
        .filter(F.col(COLS.key).isNotNull() & (F.col("est_purchases") >= F.lit(share) * F.col("_total")))
        .select(COLS.key, "est_purchases")
    )

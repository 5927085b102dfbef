"""Jobs that turn purchase histories into periods, sequences and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.columns import elapsed_days
from cadence.operators import sequences as seq
from cadence.operators.metrics import macro_f1_summary
from cadence.plans.purchase_log import (
    CLEAN_PURCHASE_LOG_SQL,
    COLS,
    CUSTOMER_TARGETS_SQL,
    clean_purchases,
    complete_purchases,
    heavy_customers,
    targets,
)
from cadence.settings import SequenceSettings
from cadence.sources.tables import read_table

SEQ = SequenceSettings()


def customer_sequences(spark: SparkSession, data_dir: str, settings: SequenceSettings = SEQ) -> DataFrame:
    """Per customer of the clean log: first/last time, sequence, n_periods."""
    return seq.period_sequences(
        complete_purchases(spark, data_dir), COLS.key, COLS.time, settings.period_days
    )


# SQL shared by several reference SQL strings: per clean row, the customer's first
# time, elapsed whole days and 20-day period.
_PERIODS_SQL = f"""
SELECT row_index, customer_labels, time, first_time,
       ((epoch_us(time) - epoch_us(first_time)) // 86400000000)::INTEGER AS days,
       ((epoch_us(time) - epoch_us(first_time)) // 86400000000 // 20 + 1)::INTEGER AS period
FROM (SELECT *, min(time) OVER (PARTITION BY customer_labels) AS first_time
      FROM ({CLEAN_PURCHASE_LOG_SQL}))
"""

_SEQUENCES_SQL = f"""
SELECT customer_labels, list(DISTINCT period ORDER BY period) AS sequence,
       count(DISTINCT period)::INTEGER AS n_periods, max(period) AS last_period
FROM ({_PERIODS_SQL}) GROUP BY customer_labels
"""

PURCHASE_PERIODS_SQL = _PERIODS_SQL


def purchase_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its customer's first time, elapsed days and period."""
    clean = clean_purchases(spark, data_dir).select(COLS.order, COLS.key, COLS.time)
    heavy = heavy_customers(spark, data_dir)
    return seq.event_periods(clean, COLS.key, COLS.time, SEQ.period_days, heavy=heavy).select(
        COLS.order, COLS.key, COLS.time, "first_time", "days", "period"
    )


ACTIVE_PERIODS_SQL = f"""
SELECT customer_labels, period, count(*) AS purchases, min(time) AS first_time_in_period
FROM ({_PERIODS_SQL}) GROUP BY customer_labels, period
"""


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and active period: clean rows in it and its earliest time."""
    clean = clean_purchases(spark, data_dir).select(COLS.order, COLS.key, COLS.time)
    return seq.active_periods(clean, COLS.key, COLS.time, SEQ.period_days,
                              heavy_customers(spark, data_dir))


def activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-by-period matrix: the period number where active, else 0."""
    seqs = customer_sequences(spark, data_dir).select(COLS.key, "sequence")
    return seq.activity_matrix(seqs, COLS.key, seq.observed_periods(seqs))


PERIOD_SEQUENCES_SQL = f"""
SELECT customer_labels, sequence, n_periods FROM ({_SEQUENCES_SQL})
"""


def period_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's ascending distinct active periods and their count."""
    return customer_sequences(spark, data_dir).select(COLS.key, "sequence", "n_periods")


PADDED_SEQUENCES_SQL = f"""
SELECT customer_labels,
       list_resize(sequence[greatest(len(sequence) - 9, 1):], 10, 0) AS features
FROM ({_SEQUENCES_SQL})
"""


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last ten periods of each customer, zeros appended to length ten."""
    seqs = customer_sequences(spark, data_dir)
    return seq.padded_features(seqs, SEQ).select(COLS.key, "features")


PADDED_SEQUENCES_PRE_SQL = f"""
SELECT customer_labels,
       list_concat(list_resize([]::INTEGER[], 10 - len(k), 0), k) AS features
FROM (SELECT customer_labels, sequence[greatest(len(sequence) - 9, 1):] AS k FROM ({_SEQUENCES_SQL}))
"""


def padded_sequences_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last ten periods of each customer, zeros put in front to length ten."""
    settings = SequenceSettings(padding="pre")
    seqs = customer_sequences(spark, data_dir, settings)
    return seq.padded_features(seqs, settings).select(COLS.key, "features")


def _padded_sql(table: str, key: str, time: str, width_days: int, out_key: str) -> str:
    return f"""
WITH p AS (
  SELECT DISTINCT {key} AS k,
         (epoch_us({time}) - min(epoch_us({time})) OVER (PARTITION BY {key}))
           // 86400000000 // {width_days} + 1 AS period
  FROM {table} WHERE {key} IS NOT NULL AND {time} IS NOT NULL
), s AS (SELECT k, list(period ORDER BY period) AS s FROM p GROUP BY k)
SELECT k AS {out_key}, list_resize(s[greatest(len(s) - 9, 1):], 10, 0)::INTEGER[] AS features FROM s
"""


ORDER_PERIOD_SEQUENCES_SQL = _padded_sql("orders", "o_custkey", "o_orderdate", 20, "customer_id")


def order_period_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of the orders table: last ten 20-day order periods, zero-padded."""
    orders = read_table(spark, data_dir, "orders").select("o_custkey", "o_orderdate")
    feats = seq.sequence_features(
        orders.where(F.col("o_custkey").isNotNull()), "o_custkey", "o_orderdate", SEQ
    )
    return feats.select(F.col("o_custkey").alias("customer_id"), "features")


EVENT_PERIOD_SEQUENCES_SQL = _padded_sql("events", "user_id", "ts", 1, "user_id")


def event_period_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the events table: last ten active days since their first event."""
    events = read_table(spark, data_dir, "events").select("user_id", "ts")
    feats = seq.sequence_features(
        events.where(F.col("user_id").isNotNull()), "user_id", "ts",
        SequenceSettings(period_days=1),
    )
    return feats.select("user_id", "features")


SCORE_EVENT_SEQUENCES_SQL = f"""
WITH p AS (
  SELECT DISTINCT customer_labels,
         (epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY customer_labels))
           // 86400000000 // 20 + 1 AS period
  FROM score_events WHERE time IS NOT NULL
), s AS (SELECT customer_labels, list(period ORDER BY period)::INTEGER[] AS sequence FROM p GROUP BY 1)
SELECT customer_labels, sequence,
       list_resize(sequence[greatest(len(sequence) - 9, 1):], 10, 0) AS features
FROM s
"""


def score_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences and padded features of every customer in the scoring requests."""
    events = read_table(spark, data_dir, "score_events")
    return seq.sequence_features(events, COLS.key, COLS.time, SEQ)


# --- profiles over sequences ---------------------------------------------------

SEQUENCE_LENGTH_DISTRIBUTION_SQL = f"""
SELECT s.n_periods, t.binned_transactions, count(*) AS customers
FROM ({_SEQUENCES_SQL}) s JOIN ({CUSTOMER_TARGETS_SQL}) t USING (customer_labels)
GROUP BY 1, 2
"""


def sequence_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of active periods and class."""
    joined = customer_sequences(spark, data_dir).join(targets(spark, data_dir), COLS.key)
    return joined.groupBy("n_periods", COLS.label).agg(F.count(F.lit(1)).alias("customers"))


TRUNCATED_HISTORIES_SQL = f"""
SELECT customer_labels, n_periods, n_periods - 10 AS dropped_periods,
       sequence[n_periods - 9] AS first_kept_period
FROM ({_SEQUENCES_SQL}) WHERE n_periods > 10
"""


def truncated_histories(spark: SparkSession, data_dir: str, max_len: int = SEQ.max_len) -> DataFrame:
    """Customers with more periods than the model length, and what is cut."""
    seqs = customer_sequences(spark, data_dir)
    return seqs.filter(F.col("n_periods") > max_len).select(
        COLS.key,
        "n_periods",
        (F.col("n_periods") - F.lit(max_len)).alias("dropped_periods"),
        F.element_at("sequence", F.col("n_periods") - F.lit(max_len - 1)).alias("first_kept_period"),
    )


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_PURCHASE_LOG_SQL})
SELECT c.customer_labels, count(*) AS purchases, min(c.time) AS first_time, max(c.time) AS last_time,
       any_value(s.n_periods) AS n_periods, any_value(s.last_period)::INTEGER AS last_period,
       any_value(t.binned_transactions) AS binned_transactions
FROM c JOIN ({_SEQUENCES_SQL}) s USING (customer_labels) JOIN ({CUSTOMER_TARGETS_SQL}) t USING (customer_labels)
GROUP BY c.customer_labels
"""


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: clean rows, first and last time, period count, last period, class."""
    counts = clean_purchases(spark, data_dir).groupBy(COLS.key).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    seqs = customer_sequences(spark, data_dir)
    return (
        counts.join(seqs, COLS.key)
        .join(targets(spark, data_dir), COLS.key)
        .select(
            COLS.key,
            "purchases",
            "first_time",
            "last_time",
            "n_periods",
            F.element_at("sequence", -1).alias("last_period"),
            COLS.label,
        )
    )


PERIOD_ACTIVITY_COUNTS_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}),
a AS (SELECT DISTINCT customer_labels, period FROM ({_PERIODS_SQL}))
SELECT a.period, t.binned_transactions, count(*) AS customers,
       count(*) / any_value(n.total) AS share
FROM a JOIN t USING (customer_labels)
JOIN (SELECT binned_transactions, count(*) AS total FROM t GROUP BY 1) n USING (binned_transactions)
GROUP BY 1, 2
"""


def period_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per period number and class, and their share of the class."""
    per_customer = customer_sequences(spark, data_dir).join(targets(spark, data_dir), COLS.key)
    class_sizes = per_customer.groupBy(COLS.label).agg(F.count(F.lit(1)).alias("_class_customers"))
    active = (
        per_customer.select(COLS.label, F.explode("sequence").alias("period"))
        .groupBy("period", COLS.label)
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # One row per class: a bounded broadcast.
    return active.join(F.broadcast(class_sizes), COLS.label).select(
        "period",
        COLS.label,
        "customers",
        (F.col("customers") / F.col("_class_customers")).alias("share"),
    )


def approx_sequence_length_quantiles(
    spark: SparkSession, data_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.75, 0.9, 0.95, 0.99), accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of active-period counts (Greenwald-Khanna summaries).

    With ``accuracy`` 10,000 the rank error is at most N / 10,000, well inside
    the 0.01 N the sequence-length choice needs; no full sort is made.
    """
    seqs = customer_sequences(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = seqs.agg(F.percentile_approx("n_periods", qs, accuracy).alias("v"))
    return approx.select(
        F.posexplode("v").alias("pos", "n_periods")
    ).select(
        F.element_at(qs, F.col("pos") + 1).alias("quantile"), F.col("n_periods").cast("int")
    )


MACRO_F1_PERIOD_RULE_SQL = f"""
WITH s AS ({_SEQUENCES_SQL}), t AS ({CUSTOMER_TARGETS_SQL}),
x AS (SELECT t.binned_transactions AS y, CASE WHEN s.n_periods > 1 THEN 1 ELSE 0 END AS p
      FROM t JOIN s USING (customer_labels)),
c AS (SELECT y AS k FROM x UNION SELECT p FROM x),
f AS (SELECT k, 2.0 * count(*) FILTER (WHERE y = k AND p = k) AS tp2,
             count(*) FILTER (WHERE p = k AND y <> k) AS fp,
             count(*) FILTER (WHERE y = k AND p <> k) AS fn
      FROM c, x GROUP BY k),
g AS (SELECT k, CASE WHEN tp2 + fp + fn > 0 THEN tp2 / (tp2 + fp + fn) ELSE 0 END AS f1 FROM f)
SELECT (SELECT count(*) FROM x) AS customers,
       (SELECT f1 FROM g WHERE k = 0) AS f1_class0,
       (SELECT f1 FROM g WHERE k = 1) AS f1_class1,
       (SELECT avg(f1) FROM g) AS macro_f1
"""


def macro_f1_period_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 of 'class 1 if more than one active period' over all customers."""
    scored = customer_sequences(spark, data_dir).join(targets(spark, data_dir), COLS.key).select(
        COLS.label, (F.col("n_periods") > 1).cast("int").alias("prediction")
    )
    return macro_f1_summary(scored, COLS.label, "prediction")


MACRO_F1_MAJORITY_RULE_SQL = f"""
WITH t AS ({CUSTOMER_TARGETS_SQL}),
m AS (SELECT binned_transactions AS k FROM t GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
x AS (SELECT binned_transactions AS y, (SELECT k FROM m) AS p FROM t),
c AS (SELECT y AS k FROM x UNION SELECT p FROM x),
f AS (SELECT k, 2.0 * count(*) FILTER (WHERE y = k AND p = k) AS tp2,
             count(*) FILTER (WHERE p = k AND y <> k) AS fp,
             count(*) FILTER (WHERE y = k AND p <> k) AS fn
      FROM c, x GROUP BY k)
SELECT (SELECT count(*) FROM x) AS customers, (SELECT k FROM m)::INTEGER AS majority_class,
       (SELECT avg(CASE WHEN tp2 + fp + fn > 0 THEN tp2 / (tp2 + fp + fn) ELSE 0 END) FROM f) AS macro_f1
"""


def majority_class(labelled: DataFrame, label: str) -> int | None:
    """The most common class (smaller value on a tie); one small aggregate."""
    row = (
        labelled.groupBy(label).count().orderBy(F.desc("count"), F.asc(label)).limit(1).first()
    )
    return None if row is None else row[0]


def macro_f1_majority_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 of predicting the most common class for every customer."""
    t = targets(spark, data_dir).select(COLS.label)
    majority = majority_class(t, COLS.label)
    scored = t.withColumn("prediction", F.lit(majority).cast("int"))
    summary = macro_f1_summary(scored, COLS.label, "prediction")
    return summary.select(
        "customers", F.lit(majority).cast("int").alias("majority_class"), "macro_f1"
    )


PURCHASE_GAPS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_labels, period FROM ({_PERIODS_SQL})),
g AS (SELECT customer_labels, period,
             period - lag(period) OVER (PARTITION BY customer_labels ORDER BY period) - 1 AS gap
      FROM a),
c AS ({CLEAN_PURCHASE_LOG_SQL})
SELECT g.customer_labels, count(*)::INTEGER AS n_periods, max(period)::INTEGER AS last_period,
       coalesce(max(gap), 0)::INTEGER AS longest_gap,
       1 - count(*) / max(period) AS inactive_share,
       ((epoch_us((SELECT max(time) FROM c))
         - epoch_us(any_value(l.last_time))) // 86400000000)::INTEGER AS days_since_last
FROM g JOIN (SELECT customer_labels, max(time) AS last_time FROM c GROUP BY 1) l USING (customer_labels)
GROUP BY g.customer_labels
"""


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: active periods, their span, the longest run of inactive
    periods between active ones, the inactive share of the span, and whole
    days from their last purchase to the latest purchase in the log.

    Padded features keep only which periods were active; this shows the gaps
    inside a history that the model sees only as jumps in period numbers.
    """
    seqs = customer_sequences(spark, data_dir)
    # As text, so that no time zone touches it on the way.
    latest = seqs.agg(F.max("last_time").cast("string")).first()[0]
    s = F.col("sequence")
    steps = F.zip_with(F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(0))),
                       F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0))),
                       lambda later, earlier: later - earlier - 1)
    last = F.element_at(s, -1)
    return seqs.select(
        COLS.key,
        "n_periods",
        last.alias("last_period"),
        F.coalesce(F.array_max(steps), F.lit(0)).cast("int").alias("longest_gap"),
        (F.lit(1.0) - F.col("n_periods") / last).alias("inactive_share"),
        elapsed_days(F.lit(latest).cast("timestamp_ntz"), F.col("last_time")).alias("days_since_last"),
    )


RETENTION_BY_FIRST_MONTH_SQL = f"""
WITH f AS (SELECT customer_labels, min(time) AS first_time FROM ({CLEAN_PURCHASE_LOG_SQL}) GROUP BY 1),
a AS (SELECT DISTINCT customer_labels, period FROM ({_PERIODS_SQL})),
c AS (SELECT date_trunc('month', first_time)::DATE AS first_month, customer_labels FROM f)
SELECT c.first_month, a.period, count(*) AS customers,
       count(*) / any_value(n.cohort) AS share
FROM a JOIN c USING (customer_labels)
JOIN (SELECT first_month, count(*) AS cohort FROM c GROUP BY 1) n USING (first_month)
GROUP BY 1, 2
"""


def retention_by_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per period number, by the month of their first purchase.

    The share divides by the month's cohort size, so cohorts of different
    sizes compare directly.  The cohort table has one row per month and is
    joined by key, not collected.
    """
    seqs = customer_sequences(spark, data_dir).select(
        F.trunc("first_time", "month").alias("first_month"), "sequence"
    )
    cohorts = seqs.groupBy("first_month").agg(F.count(F.lit(1)).alias("_cohort"))
    active = (
        seqs.select("first_month", F.explode("sequence").alias("period"))
        .groupBy("first_month", "period")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return active.join(cohorts, "first_month").select(
        "first_month", "period", "customers",
        (F.col("customers") / F.col("_cohort")).alias("share"),
    )


SCORING_FEATURE_DRIFT_SQL = f"""
WITH f AS (
  SELECT 0 AS requests, unnest(features) AS value, generate_subscripts(features, 1) AS step
  FROM ({PADDED_SEQUENCES_SQL})
  UNION ALL
  SELECT 1, unnest(features), generate_subscripts(features, 1) FROM ({SCORE_EVENT_SEQUENCES_SQL})
),
n AS (SELECT step, value, count(*) FILTER (WHERE requests = 0) AS a,
             count(*) FILTER (WHERE requests = 1) AS b FROM f GROUP BY 1, 2),
t AS (SELECT *, sum(a) OVER (PARTITION BY step) AS all_a, sum(b) OVER (PARTITION BY step) AS all_b FROM n)
SELECT step::INTEGER AS step, sum(value * a) / any_value(all_a) AS log_mean,
       sum(value * b) / any_value(all_b) AS request_mean, sum(abs(a / all_a - b / all_b)) / 2 AS drift
FROM t GROUP BY step
"""


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scoring requests' features have moved from the log's, per position.

    ``drift`` is the total variation distance: 0 for equal distributions, 1 for
    disjoint ones.  If either table has no customers, its mean and the drift are null.
    """
    def counted(features: DataFrame, name: str) -> DataFrame:
        values = features.select(F.posexplode("features").alias("step", "value"))
        return values.groupBy("step", "value").agg(F.count("*").alias(name))

    both = counted(padded_sequences(spark, data_dir), "log").join(
        counted(score_event_sequences(spark, data_dir), "requests"), ["step", "value"], "full")
    # One row per step and value, so these windows hold a few hundred rows.
    step = Window.partitionBy("step")

    def share(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) / F.sum(name).over(step)

    return both.select("step", "value", share("log").alias("log"), share("requests").alias("requests")).groupBy(
        (F.col("step") + 1).alias("step")).agg(
        F.sum(F.col("value") * F.col("log")).alias("log_mean"),
        F.sum(F.col("value") * F.col("requests")).alias("request_mean"),
        (F.sum(F.abs(F.col("log") - F.col("requests"))) / 2).alias("drift"))

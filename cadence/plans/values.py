"""Jobs on what customers spend: cohorts, training snapshots and forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.columns import elapsed_days, pad_sequence, period_number
from cadence.operators.sequences import end_periods, merged_periods, period_bucket
from cadence.plans.features import PURCHASE_PERIODS_SQL, SEQ
from cadence.plans.models import write_keyed
from cadence.plans.purchase_log import COLS, clean_purchases, complete_purchases
from cadence.session import new_run_dir, work_dir
from cadence.sources.tables import read_table

HORIZON_DAYS = 180
FORECAST_CUTOFF = dt.datetime(2022, 1, 1)


def priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, time and ``cents`` of every clean purchase; a missing amount is 0."""
    clean = clean_purchases(spark, data_dir).select(COLS.order, COLS.key, COLS.time)
    amounts = read_table(spark, data_dir, "purchase_amounts")
    return clean.join(amounts, COLS.order, "left").select(
        COLS.key, COLS.time, F.coalesce("amount_cents", F.lit(0)).alias("cents"))


def latest_time(times: DataFrame, column: str) -> Column:
    """The latest of ``times`` as a constant; it travels as text, which no time zone changes."""
    return F.lit(times.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")


_PRICED_SQL = f"""
SELECT p.*, coalesce(amount_cents, 0) AS cents
FROM ({PURCHASE_PERIODS_SQL}) p LEFT JOIN purchase_amounts USING (row_index)
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH p AS ({_PRICED_SQL}),
c AS (SELECT date_trunc('month', first_time)::DATE AS cohort_month,
             count(DISTINCT customer_labels) AS customers,
             (epoch_us((SELECT max(time) FROM p)) - epoch_us(max(first_time)))
               // 86400000000 // 20 AS periods
      FROM p GROUP BY 1),
g AS (SELECT cohort_month, customers, unnest(range(1, periods + 1)) AS period FROM c),
s AS (SELECT date_trunc('month', first_time)::DATE AS cohort_month, period, sum(cents) AS cents
      FROM p GROUP BY 1, 2),
v AS (SELECT cohort_month, period::INTEGER AS period, customers,
             coalesce(cents, 0)::BIGINT AS period_cents,
             (sum(coalesce(cents, 0)) OVER (PARTITION BY cohort_month ORDER BY period))::BIGINT
               AS cumulative_cents
      FROM g LEFT JOIN s USING (cohort_month, period))
SELECT *, cumulative_cents / customers AS value_per_customer FROM v
"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer by period since the first purchase, for each month's new customers.

    Only periods that are over for every customer of the month are reported.
    The customers' first times are checkpointed before purchases are joined to
    them, which lets Spark split a heavy customer's share of the join.
    """
    work_dir(spark)
    customers = complete_purchases(spark, data_dir).groupBy(COLS.key).agg(
        F.min(COLS.time).alias("first_time"), F.max(COLS.time).alias("last_time")).withColumn(
        "cohort_month", F.trunc("first_time", "month")).checkpoint()
    over = F.floor(elapsed_days(latest_time(customers, "last_time"), F.col("newest")) / SEQ.period_days)
    cohorts = customers.groupBy("cohort_month").agg(
        F.count("*").alias("customers"), F.max("first_time").alias("newest")).withColumn(
        "periods", over.cast("int")).where("periods >= 1")
    rows = cohorts.select("cohort_month", "customers", F.explode(
        F.sequence(F.lit(1), F.col("periods"))).alias("period"))
    period = period_number(elapsed_days(F.col(COLS.time), F.col("first_time")), SEQ.period_days)
    spent = priced_purchases(spark, data_dir).join(customers, COLS.key).groupBy(
        "cohort_month", period.alias("period")).agg(F.sum("cents").alias("cents"))
    so_far = Window.partitionBy("cohort_month").orderBy("period")
    return rows.join(spent, ["cohort_month", "period"], "left").select(
        "cohort_month", "period", "customers", F.coalesce("cents", F.lit(0)).alias("period_cents"),
    ).withColumn("cumulative_cents", F.sum("period_cents").over(so_far)).withColumn(
        "value_per_customer", F.col("cumulative_cents") / F.col("customers"))


CUSTOMER_VALUE_SNAPSHOTS_SQL = f"""
WITH p AS ({_PRICED_SQL}),
s AS (SELECT unnest(range(date_trunc('quarter', min(time)),
                          max(time) - INTERVAL 180 DAY + INTERVAL 1 MICROSECOND,
                          INTERVAL 3 MONTH)) AS s FROM p),
b AS (SELECT s, customer_labels, list(DISTINCT period ORDER BY period) AS q,
             max(time) AS last_time, sum(cents) AS cents
      FROM s JOIN p ON time < s GROUP BY 1, 2),
a AS (SELECT s, customer_labels, sum(cents) AS next_cents
      FROM s JOIN p ON time >= s AND time < s + INTERVAL 180 DAY GROUP BY 1, 2)
SELECT s::DATE AS snapshot, customer_labels,
       list_resize(q[greatest(len(q) - 9, 1):], 10, 0) AS features,
       ((epoch_us(s) - epoch_us(last_time)) // 86400000000)::INTEGER AS days_since_last,
       cents::BIGINT AS past_cents, coalesce(next_cents, 0)::BIGINT AS next_cents
FROM b LEFT JOIN a USING (s, customer_labels)
"""


def customer_value_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's features at every quarter start, with their spend of the next 180 days.

    Purchases are first summed by customer, quarter and 20-day bucket, apart
    for those in and after the 180 days that began a quarter earlier.  Every
    snapshot follows from these sums, so no purchase is joined to snapshots and
    a heavy customer is as cheap as others.
    """
    quarter = F.trunc(COLS.time, "quarter")
    in_reach = F.col(COLS.time) < F.date_add(F.add_months(quarter, -3), HORIZON_DAYS)
    sums = priced_purchases(spark, data_dir).groupBy(
        COLS.key, quarter.alias("quarter"), in_reach.alias("in_reach"),
        period_bucket(COLS.time, SEQ.period_days).alias("bucket"),
    ).agg(F.min(COLS.time).alias("lo"), F.max(COLS.time).alias("hi"), F.sum("cents").alias("cents"))
    customers = sums.groupBy(COLS.key).agg(
        F.min("lo").alias("first_time"),
        F.collect_list(F.struct("quarter", "in_reach", "lo", "hi", "cents")).alias("sums"))
    # Periods are the same in every snapshot, so they are numbered before snapshots multiply the rows.
    customers = customers.withColumn("sums", F.transform("sums", lambda s: F.struct(
        s["quarter"].alias("quarter"), s["in_reach"].alias("in_reach"), s["hi"].alias("hi"),
        s["cents"].alias("cents"), end_periods(s, "first_time", SEQ.period_days).alias("periods"))))

    latest = latest_time(complete_purchases(spark, data_dir), COLS.time)
    final = F.trunc(F.date_sub(latest, HORIZON_DAYS), "quarter")
    start = F.add_months(F.trunc("first_time", "quarter"), 3)
    snapshots = F.when(start <= final, F.sequence(start, final, F.expr("INTERVAL 3 MONTHS")))
    rows = customers.withColumn("snapshot", F.explode(snapshots))

    at = F.col("snapshot")
    following = F.filter("sums", lambda s: (s["quarter"] == at)
                         | ((s["quarter"] == F.add_months(at, 3)) & s["in_reach"]))

    def total(spans: Column) -> Column:
        return F.aggregate(spans, F.lit(0).cast("long"), lambda cents, s: cents + s["cents"])

    rows = rows.withColumn("past", F.filter("sums", lambda s: s["quarter"] < at))
    periods = merged_periods(F.transform("past", lambda s: s["periods"]))
    last = F.array_max(F.transform("past", lambda s: s["hi"]))
    table = rows.withColumn("sequence", periods).select(
        "snapshot", COLS.key,
        pad_sequence("sequence", SEQ.max_len, SEQ.padding, SEQ.truncating).alias("features"),
        elapsed_days(at.cast("timestamp_ntz"), last).alias("days_since_last"),
        total(F.col("past")).alias("past_cents"), total(following).alias("next_cents"))
    return write_keyed(table, f"{new_run_dir(spark, 'value_snapshots')}/snapshots")


SPANS = (30, 90, 180, 365)


def spending_before(priced: DataFrame, at: dt.datetime, spans: Sequence[int] = SPANS) -> DataFrame:
    """What was known of each customer at ``at``: spend, visits and days since purchases."""
    moment = F.lit(at.isoformat()).cast("timestamp_ntz")
    days = elapsed_days(moment, F.col(COLS.time))
    recent = [how.alias(f"{name}_{n}") for n in spans for name, how in (
        ("cents", F.sum(F.when(days < n, F.col("cents")).otherwise(0))),
        ("visits", F.count_if(days < n)))]
    return priced.where(F.col(COLS.time) < moment).groupBy(COLS.key).agg(
        F.sum("cents").alias("cents"), F.count("*").alias("visits"),
        F.min(days).alias("days_since_last"), F.max(days).alias("days_since_first"), *recent)


def spending_after(priced: DataFrame, at: dt.datetime) -> DataFrame:
    """Each customer's ``actual_cents`` in the 180 days from ``at`` on."""
    start, end = (F.lit(t.isoformat()).cast("timestamp_ntz")
                  for t in (at, at + dt.timedelta(days=HORIZON_DAYS)))
    return priced.where((F.col(COLS.time) >= start) & (F.col(COLS.time) < end)).groupBy(
        COLS.key).agg(F.sum("cents").alias("actual_cents"))


def forecast_customer_value(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Forecast of what each customer spends in the 180 days from ``cutoff`` on, and what they spent.

    A random forest learns the logarithm of that spend from three earlier
    moments whose 180 days ended by the cutoff.  Model and forecasts are saved.
    """
    folder = new_run_dir(spark, "value_forecast")
    priced = write_keyed(priced_purchases(spark, data_dir), f"{folder}/purchases")

    def known(at: dt.datetime) -> DataFrame:
        return spending_before(priced, at).join(spending_after(priced, at), COLS.key, "left").withColumn(
            "actual_cents", F.coalesce("actual_cents", F.lit(0)))

    moments = [cutoff - dt.timedelta(days=HORIZON_DAYS + 90 * n) for n in range(3)]
    examples = known(moments[0]).unionByName(known(moments[1])).unionByName(known(moments[2]))
    inputs = [name for name in examples.columns if name not in (COLS.key, "actual_cents")]
    assemble = VectorAssembler(inputCols=inputs, outputCol="inputs")
    forest = RandomForestRegressor(featuresCol="inputs", labelCol="spend", predictionCol="forecast",
                                   numTrees=40, maxDepth=6, seed=46)
    model = forest.fit(assemble.transform(examples).select(
        "inputs", F.log1p(F.greatest("actual_cents", F.lit(0))).alias("spend")))
    model.save(f"{folder}/model")
    forecasts = model.transform(assemble.transform(known(cutoff))).select(
        COLS.key, F.greatest(F.expm1("forecast"), F.lit(0.0)).alias("forecast_cents"), "actual_cents")
    return write_keyed(forecasts, f"{folder}/forecasts")

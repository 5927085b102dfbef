"""Spending forecasts and scores of other event tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cadence.operators import sequences
from cadence.plans import values
from cadence.sources.models import load_saved_model


def test_forecasts_beat_repeating_the_past_and_any_constant(spark, small_dir):
    cutoff = values.FORECAST_CUTOFF
    before = values.spending_after(values.priced_purchases(spark, small_dir), cutoff - dt.timedelta(days=180))
    rows = values.forecast_customer_value(spark, small_dir).join(
        before.withColumnRenamed("actual_cents", "past"), "customer_labels", "left").fillna(0).toPandas()
    assert rows.customer_labels.is_unique and (rows.forecast_cents >= 0).all()

    def error(forecast):
        return np.sqrt(np.mean((forecast - actual) ** 2))

    actual = np.log1p(rows.actual_cents.clip(lower=0))
    assert error(np.log1p(rows.forecast_cents)) < error(np.log1p(rows.past.clip(lower=0)))
    assert error(np.log1p(rows.forecast_cents)) < error(actual.mean())


def test_later_purchases_do_not_change_what_was_known(spark, tiny_dir):
    at = values.FORECAST_CUTOFF
    priced = values.priced_purchases(spark, tiny_dir)
    past = priced.where(F.col("time") < F.lit("2022-01-01").cast("timestamp_ntz"))
    whole, cut = (values.spending_before(rows, at).orderBy("customer_labels").collect() for rows in (priced, past))
    assert whole and whole == cut


def test_periods_are_numbered_once_for_all_snapshots(spark):
    # Made-up spans of one customer: days 0 and 19 are in period 1, day 25 in period 2.
    spans = spark.sql("""
        SELECT TIMESTAMP_NTZ '2020-01-01 12:00:00' AS first_time, array(
          named_struct('lo', TIMESTAMP_NTZ '2020-01-21 11:00:00', 'hi', TIMESTAMP_NTZ '2020-01-26 12:00:00'),
          named_struct('lo', TIMESTAMP_NTZ '2020-01-01 12:00:00', 'hi', TIMESTAMP_NTZ '2020-01-01 12:00:00')
        ) AS spans""")
    numbered = spans.select(F.transform("spans", lambda s: sequences.end_periods(s, "first_time")).alias("periods"))
    assert numbered.first().periods == [[1, 2], [1, 1]]
    assert numbered.select(sequences.merged_periods(F.col("periods"))).first()[0] == [1, 2]

"""Period numbering and per-customer period sequences.

A customer's periods are counted in whole 24-hour days from their own first
purchase, so they cannot be computed with calendar windows.  Two plans are
used:

* Row-level results (each purchase with its period) join every row to its
  customer's first time.  The rows of customers with a large share of the log
  are spread over tasks.
* Sequences never touch single rows after the first aggregation: purchases
  are reduced to the earliest and latest time per customer and fixed,
  period-wide time bucket.  A bucket as wide as a period holds at most one
  period boundary, so those two times alone give every period active in it.
  A customer then owns at most (history span / period width) buckets however
  many purchases they made, which keeps a very heavy customer cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import anchor_days, elapsed_days, pad_sequence, period_number
from cadence.operators.joins import heavy_keys, spread_join
from cadence.settings import SequenceSettings


def first_times(events: DataFrame, key: str, time: str, name: str = "first_time") -> DataFrame:
    """Each customer's earliest time."""
    return events.groupBy(key).agg(F.min(time).alias(name))


def event_periods(
    events: DataFrame, key: str, time: str, period_days: int = 20, first: str = "first_time",
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Every event with its customer's first time, elapsed whole days and period.

    ``heavy`` holds the log's :func:`heavy_keys` where they are known already.
    """
    heavy = heavy_keys(events, key) if heavy is None else heavy
    firsts = first_times(events.select(key, time), key, time, first)
    return (
        spread_join(events, firsts, key, heavy)
        .withColumn("days", elapsed_days(time, first))
        .withColumn("period", period_number("days", period_days))
    )


def active_periods(
    events: DataFrame, key: str, time: str, period_days: int = 20, heavy: DataFrame | None = None
) -> DataFrame:
    """One row per customer and active period: purchase count and earliest time."""
    return (
        event_periods(events, key, time, period_days, heavy=heavy)
        .groupBy(key, "period")
        .agg(F.count(F.lit(1)).alias("purchases"), F.min(time).alias("first_time_in_period"))
    )


def period_bucket(time: str, period_days: int = 20) -> Column:
    """The fixed, period-wide time bucket that a time falls in."""
    return F.floor(anchor_days(time) / F.lit(period_days)).cast("long")


def end_periods(span: Column, first: str, period_days: int = 20) -> Column:
    """The periods of both ends (``lo``, ``hi``) of a bucket span, counted from ``first`` on."""
    return F.array(*[period_number(elapsed_days(span[end], F.col(first)), period_days)
                     for end in ("lo", "hi")])


def merged_periods(periods: Column) -> Column:
    """The distinct periods of an array of :func:`end_periods`, ascending."""
    return F.sort_array(F.array_distinct(F.flatten(periods)))


def span_periods(spans: str, first: str, period_days: int = 20) -> Column:
    """Ascending active periods of an array of bucket spans (``lo``, ``hi``), from ``first`` on."""
    return merged_periods(F.transform(spans, lambda span: end_periods(span, first, period_days)))


def period_spans(events: DataFrame, key: str, time: str, period_days: int = 20) -> DataFrame:
    """Earliest and latest time per customer and period-wide time bucket."""
    return (
        events.where(F.col(time).isNotNull())
        .groupBy(key, period_bucket(time, period_days).alias("bucket"))
        .agg(F.min(time).alias("lo"), F.max(time).alias("hi"))
    )


def sequences_from_spans(spans: DataFrame, key: str, period_days: int = 20) -> DataFrame:
    """Sequences from :func:`period_spans` rows: first time, periods, count, last."""
    grouped = spans.groupBy(key).agg(
        F.min("lo").alias("first_time"),
        F.max("hi").alias("last_time"),
        F.collect_list(F.struct("lo", "hi")).alias("_spans"),
    )
    return (
        grouped.withColumn("sequence", span_periods("_spans", "first_time", period_days))
        .withColumn("n_periods", F.size("sequence"))
        .drop("_spans")
    )


def period_sequences(
    events: DataFrame, key: str, time: str, period_days: int = 20
) -> DataFrame:
    """Each customer's distinct active periods, ascending (so starting with 1).

    Columns: key, first_time, last_time, sequence, n_periods.  Repeated
    events count once; row order and partitioning do not matter.
    """
    return sequences_from_spans(period_spans(events, key, time, period_days), key, period_days)


def padded_features(
    sequences: DataFrame, settings: SequenceSettings = SequenceSettings(),
    sequence: str = "sequence", name: str = "features",
) -> DataFrame:
    """Add the fixed-length, zero-padded features of each sequence."""
    return sequences.withColumn(
        name, pad_sequence(sequence, settings.max_len, settings.padding, settings.truncating)
    )


def sequence_features(
    events: DataFrame, key: str, time: str, settings: SequenceSettings = SequenceSettings()
) -> DataFrame:
    """Events to one keyed row of padded features per customer (learns nothing)."""
    seqs = period_sequences(events, key, time, settings.period_days)
    return padded_features(seqs, settings).select(key, "sequence", "features")


def activity_matrix(sequences: DataFrame, key: str, periods: list[int]) -> DataFrame:
    """Customer-by-period matrix: ``period_<p>`` holds p if active, else 0.

    Built from the sequences with one projection, not a pivot shuffle; the
    caller supplies the observed periods (a list bounded by history span).
    """
    cells = [
        F.when(F.array_contains("sequence", p), F.lit(p)).otherwise(F.lit(0)).alias(f"period_{p}")
        for p in periods
    ]
    return sequences.select(key, *cells)


def observed_periods(sequences: DataFrame) -> list[int]:
    """Distinct periods over all sequences, ascending (bounded by history span)."""
    rows = sequences.select(F.explode("sequence").alias("p")).distinct().collect()
    return sorted(r.p for r in rows)

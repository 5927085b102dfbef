"""What later jobs need of a growing purchase log, kept so that new rows alone are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import cleaning
from cadence.operators import sequences as seq
from cadence.plans.purchase_log import COLS
from cadence.settings import SequenceSettings
from cadence.sources.keyed import KeyedTable
from cadence.sources.tables import PURCHASES_SCHEMA

SPANS_SCHEMA = T.StructType([
    T.StructField(COLS.key, T.LongType()), T.StructField("bucket", T.LongType()),
    T.StructField("lo", T.TimestampNTZType()), T.StructField("hi", T.TimestampNTZType()),
])
CONTENTS_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()), T.StructField("hash", T.LongType()),
    T.StructField("other_hash", T.LongType()), T.StructField(COLS.order, T.LongType()),
])


def complete_rows(log: DataFrame, after: int | None) -> DataFrame:
    """The log's complete rows numbered after ``after`` (None: all)."""
    rows = log.select(*PURCHASES_SCHEMA.names)
    rows = rows if after is None else rows.where(F.col(COLS.order) > after)
    return cleaning.drop_incomplete_rows(rows, COLS)


class Histories:
    """Each customer's history in short, below ``root``.

    ``spans`` holds the earliest and latest purchase per customer and period-wide
    time bucket.  Those two times give every active period, so features follow from
    a few rows a customer, however many purchases they made.

    Adding rows again changes nothing.  A job that stops may start over.
    """

    def __init__(self, spark: SparkSession, root: str, settings: SequenceSettings = SequenceSettings(),
                 compact_after: int = 32) -> None:
        self.settings = settings
        self.spans = KeyedTable(spark, f"{root}/spans-{settings.period_days}", SPANS_SCHEMA,
                                [COLS.key, "bucket"], compact_after=compact_after)

    def add(self, rows: DataFrame) -> None:
        """Widen the spans of the customers in ``rows``, complete rows of the log."""
        new = seq.period_spans(rows, COLS.key, COLS.time, self.settings.period_days)
        old = self.spans.read(latest_per_key=True).select(
            COLS.key, "bucket", F.col("lo").alias("old_lo"), F.col("hi").alias("old_hi"))
        wider = F.col("old_lo").isNull() | (F.col("lo") < F.col("old_lo")) | (F.col("hi") > F.col("old_hi"))
        self.spans.upsert(new.join(old, [COLS.key, "bucket"], "left").where(wider).select(
            COLS.key, "bucket", F.least("lo", "old_lo").alias("lo"), F.greatest("hi", "old_hi").alias("hi")))

    def sequences(self, customers: DataFrame | None = None) -> DataFrame:
        """Active periods of ``customers``, by default of all."""
        spans = self.spans.read(latest_per_key=True)
        if customers is not None:
            spans = spans.join(customers, COLS.key, "left_semi")
        return seq.sequences_from_spans(spans, COLS.key, self.settings.period_days)

    def features(self, customers: DataFrame | None = None) -> DataFrame:
        """Padded features of ``customers``, by default of all."""
        return seq.padded_features(self.sequences(customers), self.settings).select(COLS.key, "features")


class Contents:
    """Which purchases the log holds, by the hashes of their content and the first row with it.

    The index is partitioned by month of purchase, so new rows are compared with the
    purchases of their own months only.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(spark, f"{root}/contents", CONTENTS_SCHEMA, ["month", "hash", "other_hash"],
                                ["month"])

    @staticmethod
    def hashed(rows: DataFrame) -> DataFrame:
        return rows.select(
            COLS.key, COLS.order, (F.year(COLS.time) * 100 + F.month(COLS.time)).alias("month"),
            F.xxhash64(*COLS.content).alias("hash"), F.xxhash64(F.lit(1), *COLS.content).alias("other_hash"))

    def add(self, rows: DataFrame) -> None:
        """Take in complete rows of the log, those with known content excepted."""
        self.table.insert_new(self.hashed(rows).groupBy("month", "hash", "other_hash").agg(
            F.min(COLS.order).alias(COLS.order)))

    def customers_with_new(self, rows: DataFrame, after: int) -> DataFrame:
        """Customers in ``rows`` with a purchase that no row up to number ``after`` has."""
        rows = self.hashed(rows)
        months = [row.month for row in rows.select("month").distinct().collect()]
        known = self.table.read().where(F.col("month").isin(months) & (F.col(COLS.order) <= after))
        return rows.join(known, ["month", "hash", "other_hash"], "left_anti").select(COLS.key).distinct()

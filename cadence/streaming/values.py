"""What every customer has spent, kept current from two streams: purchases and their amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.columns import is_incomplete
from cadence.plans.drops import COMPACT_AFTER
from cadence.settings import LogColumns
from cadence.sources.keyed import KeyedTable
from cadence.sources.tables import PURCHASES_SCHEMA
from cadence.streaming.jobs import run

COLS = LogColumns()
TOTALS = ["purchases", "unpriced", "value_cents"]

# One row per different purchase: the log row that stands for it, its amount, and
# what the stream's latest batch on it added to the customer's totals.
KEPT_SCHEMA = T.StructType(
    [field for field in PURCHASES_SCHEMA if field.name in COLS.content]
    + [T.StructField("month", T.IntegerType()), T.StructField(COLS.order, T.LongType()),
       T.StructField("amount_cents", T.LongType())]
    + [T.StructField(f"{name}_added", T.LongType()) for name in TOTALS]
    + [T.StructField("stream_batch", T.LongType())])

VALUES_SCHEMA = T.StructType(
    [T.StructField(COLS.key, T.LongType())] + [T.StructField(name, T.LongType()) for name in TOTALS]
    + [T.StructField("stream_batch", T.LongType())])


def kept_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/kept", KEPT_SCHEMA, [*COLS.content, "month"], ["month"],
                      compact_after=COMPACT_AFTER)


def values_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/values", VALUES_SCHEMA, [COLS.key], compact_after=COMPACT_AFTER)


def kept_changes(rows: DataFrame, kept: KeyedTable, number: int) -> DataFrame:
    """Purchases that are new, have an earlier row now, or got their amount, as rows of ``kept``."""
    standing = F.struct(COLS.order, F.col("amount_cents").isNull().alias("unpriced"), "amount_cents")
    new = rows.groupBy(*COLS.content).agg(F.min(standing).alias("new")).withColumn(
        "month", F.year(COLS.time) * 100 + F.month(COLS.time))
    # Only months in which purchases changed are read; a log has few.
    months = [row.month for row in new.select("month").distinct().collect()]
    old = kept.read(latest_per_key=True).where(F.col("month").isin(months))
    both = new.join(old.select(*COLS.content, "month", standing.alias("old")), [*COLS.content, "month"], "left")
    is_new, amount = F.col("old").isNull(), lambda side: F.coalesce(F.col(f"{side}.amount_cents"), F.lit(0))
    unpriced = lambda side: F.coalesce(F.col(f"{side}.unpriced"), F.lit(False)).cast("long")
    return both.where(is_new | (F.col("new") < F.col("old"))).select(
        *COLS.content, "month", f"new.{COLS.order}", "new.amount_cents",
        is_new.cast("long").alias("purchases_added"),
        (unpriced("new") - unpriced("old")).alias("unpriced_added"),
        (amount("new") - amount("old")).alias("value_cents_added"),
        F.lit(number).cast("long").alias("stream_batch"))


def customer_value_stream(spark: SparkSession, purchases: DataFrame, amounts: DataFrame, root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each customer's purchases, those without an amount, and their spend current.

    A purchase and its amount meet by row index in the stream's state, however far
    apart they arrive and whichever is first.  Of repeated purchases the one with
    the lowest row index counts, with its own amount; incomplete rows don't count.

    Each batch of the stream changes two tables below ``root``, one after the other.
    Both note the batch's number, so a batch that runs again after a stop goes on
    where it was and adds nothing twice.  ``root`` and ``checkpoint`` belong together.
    """
    complete = purchases.where(~is_incomplete(COLS.content, COLS.volume))
    known = amounts.where("amount_cents is not null").select(COLS.order, "amount_cents")
    rows = complete.unionByName(known, allowMissingColumns=True).groupBy(COLS.order).agg(
        *[F.max(name).alias(name) for name in (*COLS.content, "amount_cents")])
    kept, values = kept_table(spark, root), values_table(spark, root)

    def handle(batch: DataFrame, number: int) -> None:
        this = F.col("stream_batch") == number
        if kept.read().where(this).isEmpty():
            # Amounts whose purchase hasn't come yet wait in the state.
            kept.upsert(kept_changes(batch.where(F.col(COLS.key).isNotNull()), kept, number))
        if values.read().where(this).isEmpty():
            added = kept.read().where(this).groupBy(COLS.key).agg(
                *[F.sum(f"{name}_added").alias(f"{name}_added") for name in TOTALS])
            values.upsert(added.join(values.read(latest_per_key=True), COLS.key, "left").select(
                COLS.key, *[(F.coalesce(name, F.lit(0)) + F.col(f"{name}_added")).alias(name) for name in TOTALS],
                F.lit(number).cast("long").alias("stream_batch")))

    return run(rows, checkpoint, handle, "update", available_now)


def customer_values(spark: SparkSession, root: str) -> DataFrame:
    """The totals of every customer with a complete purchase."""
    return values_table(spark, root).read(latest_per_key=True).drop("stream_batch")

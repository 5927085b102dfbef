"""Streaming jobs: each runs a checkpointed query whose micro-batches write
idempotently, by key, to tables on shared storage.

A restart resumes from the checkpoint; a micro-batch that runs again after
a failure writes rows that are either skipped (their key is present) or
superseded by key, so the tables end up as if every input row had been
processed exactly once.  No watermark is used: late rows are never dropped,
so aggregation state is kept for every key (a cluster should use the RocksDB
state store for this).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.columns import elapsed_days, is_incomplete, volume_class
from cadence.operators import scoring
from cadence.operators import sequences as seq
from cadence.plans.drops import COMPACT_AFTER, PREDICTIONS_SCHEMA, drop_tables, ingest
from cadence.plans.histories import Histories
from cadence.settings import LogColumns, SequenceSettings
from cadence.sources.keyed import KeyedTable
from cadence.sources.models import SequenceModel
from cadence.sources.tables import PURCHASES_SCHEMA

COLS = LogColumns()


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None, bytes_per_batch: int = 16 << 30) -> DataFrame:
    """Parquet files landing in ``folder`` (oldest first), under a declared schema.

    A micro-batch takes files up to ``bytes_per_batch``, or ``files_per_batch`` if given.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def run(query_stream, checkpoint: str, handler, output_mode: str = "append",
        available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``query_stream``; with
    ``available_now`` process what is there and stop."""
    writer = (
        query_stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- ingestion --------------------------------------------------------------------

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("stream_batch", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def file_lines_table(spark: SparkSession, root: str) -> KeyedTable:
    """Lines of each landed file that each batch of the stream brought, copies included."""
    return KeyedTable(spark, f"{root}/file_lines", FILE_LINES_SCHEMA, ["file_name", "stream_batch"],
                      compact_after=COMPACT_AFTER)


def ingest_drops_stream(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Ingest landed drop lines as files arrive, into the batch job's tables.

    The lines of a file may come in several micro-batches.  Each records how many
    it brought, under its own number, so one that runs again counts once.
    """
    counts = file_lines_table(spark, root)

    def handle(batch: DataFrame, number: int):
        ingest(spark, batch, root)
        counts.upsert(batch.groupBy("file_name", F.lit(number).cast("long").alias("stream_batch")).agg(
            F.count(F.lit(1)).alias("lines")))

    return run(lines, checkpoint, handle, available_now=available_now)


def drop_file_summary(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Per landed file, from the stream's tables: lines, distinct lines,
    accepted, rejected and late accepted lines."""
    tables = drop_tables(spark, root)
    accepted = tables.accepted.read().select(
        "file_name", "landing_date", F.lit(True).alias("ok"), "time")
    rejected = tables.quarantine.read().select(
        "file_name", "landing_date", F.lit(False).alias("ok"),
        F.lit(None).cast("timestamp_ntz").alias("time"))
    midnight = F.col("landing_date").cast("timestamp_ntz")
    late = F.col("ok") & (elapsed_days(midnight, F.col("time")) > late_days)
    per_file = accepted.unionByName(rejected).groupBy("file_name").agg(
        F.first("landing_date").alias("landing_date"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("ok").cast("long")).alias("accepted"),
        F.sum((~F.col("ok")).cast("long")).alias("rejected"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late_lines"),
    )
    delivered = file_lines_table(spark, root).read(latest_per_key=True).groupBy("file_name").agg(
        F.sum("lines").alias("lines"))
    return per_file.join(delivered, "file_name", "inner").select(
        "file_name", "landing_date", "lines", "distinct_lines", "accepted", "rejected", "late_lines")


# --- cleaning ---------------------------------------------------------------------

def clean_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, PURCHASES_SCHEMA, COLS.content, compact_after=COMPACT_AFTER)


def clean_stream(spark: SparkSession, purchases: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep complete rows, one per content, with the lowest index seen.

    The lowest index per content is kept as aggregation state, so a repeat
    arriving much later, or an earlier index arriving after a later one, still
    leaves the right row.  Each batch upserts the contents it changed.
    """
    complete = purchases.filter(~is_incomplete(COLS.content, COLS.volume))
    lowest = complete.groupBy(*COLS.content).agg(F.min(COLS.order).alias(COLS.order))
    table = clean_table(spark, root)
    return run(lowest, checkpoint, lambda batch, _: table.upsert(batch), "update", available_now)


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean_table(spark, root).read(latest_per_key=True).select(*PURCHASES_SCHEMA.names)


# --- customer targets ------------------------------------------------------------

TARGETS_SCHEMA = T.StructType([
    T.StructField("customer_labels", T.LongType()),
    T.StructField("transactions", T.DoubleType()),
    T.StructField("binned_transactions", T.IntegerType()),
    T.StructField("has_conflict", T.BooleanType()),
])


def targets_stream(spark: SparkSession, purchases: DataFrame, root: str, checkpoint: str,
                   threshold: float = 1.0, available_now: bool = True) -> StreamingQuery:
    """Per customer: the volume of their lowest-index complete row, and whether
    their rows hold both classes; upserted into a customer table."""
    complete = purchases.filter(~is_incomplete(COLS.content, COLS.volume))
    cls = volume_class(COLS.volume, threshold)
    state = complete.groupBy(COLS.key).agg(
        F.min_by(COLS.volume, COLS.order).alias(COLS.volume),
        F.min(cls).alias("_lo"),
        F.max(cls).alias("_hi"),
    )
    table = KeyedTable(spark, root, TARGETS_SCHEMA, [COLS.key], compact_after=COMPACT_AFTER)

    def upsert(batch: DataFrame, _):
        table.upsert(batch.select(
            COLS.key, COLS.volume, volume_class(COLS.volume, threshold).alias(COLS.label),
            (F.col("_lo") != F.col("_hi")).alias("has_conflict"),
        ))

    return run(state, checkpoint, upsert, "update", available_now)


def target_rows(spark: SparkSession, root: str) -> DataFrame:
    return KeyedTable(spark, root, TARGETS_SCHEMA, [COLS.key],
                      compact_after=COMPACT_AFTER).read(latest_per_key=True)


# --- sequences and scores ---------------------------------------------------------

SEQUENCES_SCHEMA = T.StructType([
    T.StructField("customer_labels", T.LongType()),
    T.StructField("sequence", T.ArrayType(T.IntegerType())),
    T.StructField("n_periods", T.IntegerType()),
])


@dataclass
class SequenceTables:
    """Keyed output tables of the sequence stream."""

    sequences: KeyedTable
    predictions: KeyedTable | None = None


def sequence_tables(spark: SparkSession, root: str, with_predictions: bool = False) -> SequenceTables:
    return SequenceTables(
        KeyedTable(spark, f"{root}/sequences", SEQUENCES_SCHEMA, [COLS.key],
                   compact_after=COMPACT_AFTER),
        KeyedTable(spark, f"{root}/predictions", PREDICTIONS_SCHEMA, [COLS.key],
                   compact_after=COMPACT_AFTER)
        if with_predictions else None,
    )


def sequences_stream(
    spark: SparkSession, events: DataFrame, root: str, checkpoint: str,
    settings: SequenceSettings = SequenceSettings(), model: SequenceModel | None = None,
    key: str = COLS.key, time: str = COLS.time, available_now: bool = True,
) -> StreamingQuery:
    """Keep each customer's period sequence (and, with ``model``, score) current.

    The earliest and latest time per customer and period-wide time bucket are kept
    in a table below ``root``.  A micro-batch widens those of the customers it
    touches and rebuilds their sequences from them, so an early late row re-anchors
    and renumbers that customer's periods.  A batch that runs again after a stop
    widens nothing and writes the same sequences.
    """
    rows = events.where(F.col(time).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias(COLS.key), F.col(time).alias(COLS.time))
    tables = sequence_tables(spark, root, model is not None)
    histories = Histories(spark, f"{root}/histories", settings, COMPACT_AFTER)

    def publish(batch: DataFrame, _):
        histories.add(batch)
        written = tables.sequences.upsert(histories.sequences(batch.select(COLS.key).distinct()))
        if model is not None:
            feats = seq.padded_features(tables.sequences.read_batch(written), settings)
            tables.predictions.upsert(scoring.score_features(feats, model).select(
                COLS.key, F.lit(model.version).cast("int").alias("version"), "probability",
                "prediction"))

    return run(rows, checkpoint, publish, available_now=available_now)

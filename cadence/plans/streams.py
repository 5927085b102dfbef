"""The streaming jobs run over the tables of a folder, each table read as a
file stream and processed until the stream is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import is_incomplete
from cadence.plans.drops import drop_tables
from cadence.plans.purchase_log import CLEAN_PURCHASE_LOG_SQL, COLS
from cadence.session import new_run_dir
from cadence.sources import drops, models
from cadence.sources.tables import (
    PURCHASE_AMOUNTS_SCHEMA,
    PURCHASE_TEXT_SCHEMA,
    PURCHASES_SCHEMA,
    SCORE_EVENTS_SCHEMA,
)
from cadence.streaming import jobs, values


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    # The pattern makes the stream list a table stored as one file and one
    # stored as a folder of part files alike.
    return jobs.file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def streaming_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the drop lines, ingested as a stream of landed files."""
    root = new_run_dir(spark, "streaming_drops")
    lines = _stream(spark, data_dir, "purchase_text", PURCHASE_TEXT_SCHEMA)
    jobs.ingest_drops_stream(spark, lines, f"{root}/tables", f"{root}/checkpoint")
    return drop_tables(spark, f"{root}/tables").accepted.read().select(*drops.ACCEPTED_COLUMNS)


def streaming_drop_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file drop summary, maintained by the streaming ingest."""
    root = new_run_dir(spark, "streaming_drop_summary")
    lines = _stream(spark, data_dir, "purchase_text", PURCHASE_TEXT_SCHEMA)
    jobs.ingest_drops_stream(spark, lines, f"{root}/tables", f"{root}/checkpoint")
    return jobs.drop_file_summary(spark, f"{root}/tables")


def streaming_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean purchase log, maintained from the log read as a stream."""
    root = new_run_dir(spark, "streaming_clean")
    stream = _stream(spark, data_dir, "purchases", PURCHASES_SCHEMA)
    jobs.clean_stream(spark, stream, f"{root}/clean", f"{root}/checkpoint")
    return jobs.clean_rows(spark, f"{root}/clean")


def streaming_customer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer classes and conflict flags, maintained from the streamed log."""
    root = new_run_dir(spark, "streaming_targets")
    stream = _stream(spark, data_dir, "purchases", PURCHASES_SCHEMA)
    jobs.targets_stream(spark, stream, f"{root}/targets", f"{root}/checkpoint")
    return jobs.target_rows(spark, f"{root}/targets")


def streaming_period_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer period sequences, kept current as purchases stream in."""
    root = new_run_dir(spark, "streaming_sequences")
    stream = _stream(spark, data_dir, "purchases", PURCHASES_SCHEMA)
    complete = stream.filter(~is_incomplete(COLS.content, COLS.volume))
    jobs.sequences_stream(spark, complete, f"{root}/tables", f"{root}/checkpoint")
    return jobs.sequence_tables(spark, f"{root}/tables").sequences.read(latest_per_key=True)


def streaming_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of scoring-request customers, recomputed as their events stream in."""
    root = new_run_dir(spark, "streaming_scores")
    model = models.load_saved_model(spark, data_dir)
    stream = _stream(spark, data_dir, "score_events", SCORE_EVENTS_SCHEMA)
    jobs.sequences_stream(spark, stream, f"{root}/tables", f"{root}/checkpoint",
                          model.sequence, model)
    tables = jobs.sequence_tables(spark, f"{root}/tables", with_predictions=True)
    return tables.predictions.read(latest_per_key=True).select(
        COLS.key, "version", "probability", "prediction"
    ).filter(F.col(COLS.key).isNotNull())


CUSTOMER_VALUE_SQL = f"""
SELECT customer_labels, count(*) AS purchases, count(*) - count(amount_cents) AS unpriced,
       coalesce(sum(amount_cents), 0)::BIGINT AS value_cents
FROM ({CLEAN_PURCHASE_LOG_SQL}) LEFT JOIN purchase_amounts USING (row_index)
GROUP BY customer_labels
"""


def streaming_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every customer has spent, kept current from purchases and amounts as two streams."""
    root = new_run_dir(spark, "streaming_values")
    purchases = _stream(spark, data_dir, "purchases", PURCHASES_SCHEMA)
    amounts = _stream(spark, data_dir, "purchase_amounts", PURCHASE_AMOUNTS_SCHEMA)
    values.customer_value_stream(spark, purchases, amounts, f"{root}/tables", f"{root}/checkpoint")
    return values.customer_values(spark, f"{root}/tables")

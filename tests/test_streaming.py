"""Streaming jobs over files landing in several batches, with a restart half-way.

Each test cuts a table into files, lands some, drains the stream, lands the
rest and drains again from the same checkpoint; the final tables must equal
the batch jobs' results.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cadence.functions.columns import is_incomplete
from cadence.plans import drops as drop_jobs
from cadence.plans import features, purchase_log
from cadence.plans.histories import Histories
from cadence.plans.purchase_log import COLS
from cadence.sources import models
from cadence.sources.tables import (
    PURCHASE_TEXT_SCHEMA, PURCHASES_SCHEMA, SCORE_EVENTS_SCHEMA, read_table,
)
from cadence.operators import scoring, sequences
from cadence.streaming import jobs
from tests.helpers import rows_of_spark


def _land(df, folder: str, name: str) -> None:
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path + ".dir")
    part = next(f for f in os.listdir(path + ".dir") if f.endswith(".parquet"))
    os.rename(os.path.join(path + ".dir", part), path + ".parquet")
    time.sleep(0.05)


def _chunks_by_index(df, n: int):
    lo, hi = df.agg(F.min(COLS.order), F.max(COLS.order)).first()
    step = (hi - lo) // n + 1
    return [df.filter((F.col(COLS.order) >= lo + i * step) & (F.col(COLS.order) < lo + (i + 1) * step))
            for i in range(n)]


def test_clean_targets_and_sequences_survive_restart(spark, tiny_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _chunks_by_index(read_table(spark, tiny_dir, "purchases"), 4)
    for i, part in enumerate(parts[:2]):
        _land(part, landing, f"chunk{i}")

    def drain():
        stream = jobs.file_stream(spark, landing, PURCHASES_SCHEMA, files_per_batch=1)
        jobs.clean_stream(spark, stream, f"{scratch}/clean", f"{scratch}/ck_clean")
        stream = jobs.file_stream(spark, landing, PURCHASES_SCHEMA, files_per_batch=1)
        jobs.targets_stream(spark, stream, f"{scratch}/targets", f"{scratch}/ck_targets")
        stream = jobs.file_stream(spark, landing, PURCHASES_SCHEMA, files_per_batch=1)
        complete = stream.filter(~is_incomplete(COLS.content, COLS.volume))
        jobs.sequences_stream(spark, complete, f"{scratch}/seq", f"{scratch}/ck_seq")

    drain()
    for i, part in enumerate(parts[2:], start=2):
        _land(part, landing, f"chunk{i}")
    drain()
    drain()
    assert rows_of_spark(jobs.clean_rows(spark, f"{scratch}/clean")) == rows_of_spark(
        purchase_log.clean_purchase_log(spark, tiny_dir))
    assert rows_of_spark(jobs.target_rows(spark, f"{scratch}/targets")) == rows_of_spark(
        purchase_log.customer_targets(spark, tiny_dir))
    got = jobs.sequence_tables(spark, f"{scratch}/seq").sequences.read(latest_per_key=True)
    assert rows_of_spark(got) == rows_of_spark(features.period_sequences(spark, tiny_dir))


def test_late_early_row_renumbers_periods(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up purchases: the second file brings a purchase 30 days before the first.
    first = spark.createDataFrame(
        [(1, 7, "2020-03-01 10:00:00", 2.0, "S"), (2, 7, "2020-03-25 10:00:00", 2.0, "S")],
        "row_index long, customer_labels long, t string, transactions double, store_code string",
    ).select("row_index", "customer_labels", F.col("t").cast("timestamp_ntz").alias("time"),
             "transactions", "store_code")
    second = first.limit(1).select(
        F.lit(3).cast("long").alias("row_index"), "customer_labels",
        F.lit("2020-01-31 10:00:00").cast("timestamp_ntz").alias("time"), "transactions", "store_code")
    _land(first, landing, "a")

    def drain():
        jobs.sequences_stream(spark, jobs.file_stream(spark, landing, PURCHASES_SCHEMA, files_per_batch=1),
                              f"{scratch}/seq", f"{scratch}/ck")

    drain()
    tables = jobs.sequence_tables(spark, f"{scratch}/seq")
    assert tables.sequences.read(latest_per_key=True).first().sequence == [1, 2]
    _land(second, landing, "b")
    drain()
    assert tables.sequences.read(latest_per_key=True).first().sequence == [1, 2, 3]


def test_sequence_stream_keeps_histories_in_a_table(spark, tiny_dir, scratch):
    events = read_table(spark, tiny_dir, "score_events")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, day in enumerate(("dayofmonth(time) > 15", "dayofmonth(time) <= 15")):
        _land(events.where(day), landing, f"e{i}")
    jobs.sequences_stream(spark, jobs.file_stream(spark, landing, SCORE_EVENTS_SCHEMA, files_per_batch=1),
                          f"{scratch}/seq", f"{scratch}/ck")
    kept = Histories(spark, f"{scratch}/seq/histories").spans.read(latest_per_key=True)
    assert rows_of_spark(kept) == rows_of_spark(sequences.period_spans(
        events.where("customer_labels is not null"), COLS.key, COLS.time))


def test_scores_follow_events_in_any_order(spark, tiny_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    events = read_table(spark, tiny_dir, "score_events")
    shuffled = events.withColumn("_r", F.xxhash64(F.lit(5), *events.columns) % 3)
    for i in range(3):
        _land(shuffled.filter(F.abs("_r") == i).drop("_r"), landing, f"e{i}")
    model = models.load_saved_model(spark, tiny_dir)
    for _ in range(2):
        jobs.sequences_stream(spark, jobs.file_stream(spark, landing, SCORE_EVENTS_SCHEMA, files_per_batch=1),
                              f"{scratch}/t", f"{scratch}/ck", model.sequence, model)
    got = {r.customer_labels: r for r in
           jobs.sequence_tables(spark, f"{scratch}/t", True).predictions.read(True).collect()}
    want = {r.customer_labels: r for r in
            scoring.score_histories(events, "customer_labels", "time", model).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert got[k].prediction == r.prediction
        assert max(abs(a - b) for a, b in zip(got[k].probability, r.probability)) < 1e-12


def test_drop_files_offered_again_add_nothing(spark, tiny_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    text = read_table(spark, tiny_dir, "purchase_text")
    names = sorted(r[0] for r in text.select("file_name").distinct().collect())
    names.sort(key=lambda n: n[-12:])
    half = len(names) // 2
    for i, name in enumerate(names[:half]):
        _land(text.filter(F.col("file_name") == name), landing, f"f{i:03d}")

    def drain():
        stream = jobs.file_stream(spark, landing, PURCHASE_TEXT_SCHEMA, files_per_batch=1)
        jobs.ingest_drops_stream(spark, stream, f"{scratch}/tables", f"{scratch}/ck")

    drain()
    for i, name in enumerate(names[half:], start=half):
        _land(text.filter(F.col("file_name") == name), landing, f"f{i:03d}")
    # The first file is offered again under another name.
    _land(text.filter(F.col("file_name") == names[0]), landing, "again")
    drain()
    tables = drop_jobs.drop_tables(spark, f"{scratch}/tables")
    assert rows_of_spark(tables.accepted.read().select(
        "file_name", "line_no", "customer_labels", "time", "transactions", "store_code")
    ) == rows_of_spark(drop_jobs.ingest_purchase_drops(spark, tiny_dir))
    assert rows_of_spark(tables.quarantine.read().select("file_name", "line_no", "reason", "raw_value")
                         ) == rows_of_spark(drop_jobs.quarantined_purchase_lines(spark, tiny_dir))
    # Lines that are delivered again count as delivered, as in the table of all deliveries.
    text.unionByName(text.filter(F.col("file_name") == names[0])).write.parquet(
        f"{scratch}/all/purchase_text.parquet")
    assert rows_of_spark(jobs.drop_file_summary(spark, f"{scratch}/tables")) == rows_of_spark(
        drop_jobs.drop_file_summary(spark, f"{scratch}/all"))

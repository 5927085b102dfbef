"""Drop ingestion, quarantine, profiles and idempotent merging."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import cleaning, scoring, sequences
from cadence.plans import drops as jobs
from cadence.plans import features
from cadence.plans.histories import Contents, Histories
from cadence.sources import models
from cadence.sources.tables import PURCHASES_SCHEMA
from tests.helpers import assert_same, duck, rows_of_spark

CASES = [
    (jobs.ingest_purchase_drops, jobs.INGEST_PURCHASE_DROPS_SQL),
    (jobs.quarantined_purchase_lines, jobs.QUARANTINED_PURCHASE_LINES_SQL),
    (jobs.null_token_profile, jobs.NULL_TOKEN_PROFILE_SQL),
    (jobs.drop_file_summary, jobs.DROP_FILE_SUMMARY_SQL),
    (jobs.resent_drop_lines, jobs.RESENT_DROP_LINES_SQL),
    (jobs.merge_drops_into_purchase_log, jobs.MERGE_DROPS_INTO_PURCHASE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), duck(table_dir), sql)


def test_a_new_log_is_written_where_its_rows_are(spark, scratch):
    rows = [(i, i % 7, None, 1.0, "s") for i in range(300)]
    purchases = spark.createDataFrame(rows, PURCHASES_SCHEMA).repartition(3)
    log = jobs.merged_log_table(spark, scratch)
    jobs.start_log(spark, log, purchases)
    files = log.read().groupBy(F.input_file_name()).count()
    assert files.count() == 3 and files.agg(F.sum("count")).first()[0] == 300


def test_many_landing_days_do_not_put_the_original_log_into_one_task(spark, scratch):
    rows = [(i, i % 7, None, 1.0, "s") for i in range(400)]
    log = jobs.merged_log_table(spark, scratch)
    jobs.start_log(spark, log, spark.createDataFrame(rows, PURCHASES_SCHEMA).repartition(4))
    days = [(400 + i, i, None, 1.0, "s", f"{i}.csv", 1, dt.date(2020, 1, 1) + dt.timedelta(i)) for i in range(40)]
    log.upsert(spark.createDataFrame(days, jobs.MERGED_LOG_SCHEMA))

    def tasks(table):
        return table.where("source_file is null").select(F.spark_partition_id()).distinct().count()

    assert tasks(log.read()) < 4
    assert tasks(jobs.original_rows(log)) == tasks(jobs.merged_rows(log)) == 4
    assert sorted(row.row_index for row in jobs.merged_rows(log).collect()) == list(range(440))


def test_ingest_and_merge_are_idempotent(spark, tiny_dir, scratch):
    text = jobs.drop_text(spark, tiny_dir)
    first = jobs.ingest(spark, text, f"{scratch}/drops")
    once = rows_of_spark(first.accepted.read())
    again = jobs.ingest(spark, text.unionByName(text), f"{scratch}/drops")
    assert rows_of_spark(again.accepted.read()) == once
    log, before = jobs.merge_all(spark, tiny_dir, scratch)
    merged = rows_of_spark(log.read())
    log2, before2 = jobs.merge_all(spark, tiny_dir, scratch)
    assert rows_of_spark(log2.read()) == merged
    assert before2 == max(r[0] for r in merged)
    keys = Counter((r[5], r[6]) for r in merged if r[5] is not None)
    assert max(keys.values()) == 1


def features_of(log):
    """Features of a whole log, built at once."""
    complete = cleaning.drop_incomplete_rows(log.select(*PURCHASES_SCHEMA.names))
    return sequences.sequence_features(complete, "customer_labels", "time").select("customer_labels", "features")


def changed_customers(log, after_index):
    """Customers with a row numbered after ``after_index`` in the whole clean log."""
    clean = cleaning.clean_log(log.select(*PURCHASES_SCHEMA.names))
    return clean.where(F.col("row_index") > after_index).select("customer_labels").distinct()


def test_refresh_equals_rebuild(spark, tiny_dir, scratch):
    refreshed = jobs.refresh_customer_features(spark, tiny_dir)
    log, _ = jobs.merge_all(spark, tiny_dir, scratch)
    rebuilt = features_of(log.read())
    assert rows_of_spark(refreshed) == rows_of_spark(rebuilt)
    base = rows_of_spark(features.padded_sequences(spark, tiny_dir))
    assert sum(rows_of_spark(rebuilt).values()) >= sum(base.values())


def test_rescore_scores_changed_customers(spark, tiny_dir, scratch):
    got = {r.customer_labels: r for r in jobs.rescore_changed_customers(spark, tiny_dir).collect()}
    log, before = jobs.merge_all(spark, tiny_dir, scratch)
    merged = log.read()
    changed = {r[0] for r in changed_customers(merged, before).collect()}
    assert set(got) == changed and changed
    model = models.load_saved_model(spark, tiny_dir)
    complete = merged.filter(F.col("time").isNotNull() & F.col("store_code").isNotNull()
                             & F.col("transactions").isNotNull() & ~F.isnan("transactions"))
    want = {r.customer_labels: r for r in
            scoring.score_histories(complete, "customer_labels", "time", model).collect()}
    for k, r in got.items():
        assert r.probability == pytest.approx(want[k].probability, abs=1e-12)
        assert r.prediction == want[k].prediction


def test_new_rows_of_a_customer_do_not_reread_their_history(spark, scratch):
    # Made-up purchases: one early row renumbers the periods of a long history.
    rows = spark.range(5_000).selectExpr(
        "id AS row_index", "id % 3 AS customer_labels",
        "TIMESTAMP_NTZ '2020-03-01 00:00:00' + make_interval(0, 0, 0, int(id / 10)) AS time",
        "2D AS transactions", "'S' AS store_code")
    late = rows.limit(1).selectExpr("5000L AS row_index", "customer_labels",
                                    "TIMESTAMP_NTZ '2020-01-05 00:00:00' AS time", "transactions", "store_code")
    histories, contents = Histories(spark, scratch), Contents(spark, scratch)
    histories.add(rows)
    contents.add(rows)
    # A repeat of a row changes no customer, nor does adding rows a second time.
    new = late.unionByName(rows.where("row_index = 7").selectExpr("5001L AS row_index", "* EXCEPT (row_index)"))
    for _ in range(2):
        histories.add(new)
        contents.add(new)
        assert [row[0] for row in contents.customers_with_new(new, 4_999).collect()] == [0]
    assert histories.spans.read_batch(2).count() == 1 and histories.spans.read_batch(3).count() == 0
    assert rows_of_spark(histories.features()) == rows_of_spark(features_of(rows.unionByName(new)))


def test_keyed_table_upsert_and_compaction(spark, scratch):
    from cadence.sources.keyed import KeyedTable

    schema = "k long, v string"
    table = KeyedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], schema))
    want = {(1, "a"), (2, "c"), (3, "d")}
    assert {tuple(r) for r in table.read(latest_per_key=True).collect()} == want
    table.compact()
    assert table.batches() == [3]
    assert {tuple(r) for r in table.read().collect()} == want
    table.upsert(spark.createDataFrame([(1, "e")], schema))
    assert {tuple(r) for r in table.read(latest_per_key=True).collect()} == {(1, "e"), (2, "c"), (3, "d")}
    table.insert_new(spark.createDataFrame([(1, "x"), (4, "y")], schema))
    assert {tuple(r) for r in table.read(latest_per_key=True).collect()} == {
        (1, "e"), (2, "c"), (3, "d"), (4, "y")}


def test_half_written_batch_is_ignored(spark, tiny_dir, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    log, before = jobs.merge_all(spark, tiny_dir, scratch)
    merged = rows_of_spark(log.read())
    # A batch folder left by a stopped writer: files, but no _SUCCESS marker.
    stray = f"{scratch}/purchase_log/batch=99"
    os.makedirs(stray)
    pq.write_table(pa.table({"row_index": [10**12], "customer_labels": [1]}), f"{stray}/part-0.parquet")
    assert rows_of_spark(log.read()) == merged
    log2, _ = jobs.merge_all(spark, tiny_dir, scratch)
    assert rows_of_spark(log2.read()) == merged
    assert 99 not in log2.batches()


def test_upserts_compact_themselves(spark, scratch):
    from cadence.sources.keyed import KeyedTable

    schema = spark.createDataFrame([], "k long, v long").schema
    table = KeyedTable(spark, f"{scratch}/c", schema, ["k"], compact_after=3)
    for i in range(7):
        table.upsert(spark.createDataFrame([(i % 2, i), (10 + i, i)], schema))
    assert len(table.batches()) <= 3
    got = {tuple(r) for r in table.read(latest_per_key=True).collect()}
    assert got == {(0, 6), (1, 5)} | {(10 + i, i) for i in range(7)}
    written = table.upsert(spark.createDataFrame([(5, 99)], schema))
    assert {tuple(r) for r in table.read_batch(written).collect()} == {(5, 99)}

"""Streaming jobs over tables stored as folders of part files, and over two streams at once."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cadence.plans import drops, features, purchase_log, streams
from cadence.sources.tables import PURCHASE_AMOUNTS_SCHEMA, PURCHASES_SCHEMA, SCHEMAS, read_table
from cadence.streaming import jobs, values
from tests.helpers import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module")
def folders(spark, tiny_dir, tmp_path_factory) -> str:
    """The smallest tables, each as a folder of three part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        read_table(spark, tiny_dir, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def one_file_at_a_time(monkeypatch):
    stream = jobs.file_stream
    monkeypatch.setattr(jobs, "file_stream", lambda *args: stream(*args, files_per_batch=1))


@pytest.mark.parametrize("streamed, at_once", [
    (streams.streaming_ingest_drops, drops.ingest_purchase_drops),
    (streams.streaming_drop_file_summary, drops.drop_file_summary),
    (streams.streaming_clean_purchases, purchase_log.clean_purchase_log),
    (streams.streaming_customer_targets, purchase_log.customer_targets),
    (streams.streaming_period_sequences, features.period_sequences),
])
def test_part_files_give_the_batch_result(spark, folders, tiny_dir, one_file_at_a_time, streamed, at_once):
    assert rows_of_spark(streamed(spark, folders)) == rows_of_spark(at_once(spark, tiny_dir))


def test_customer_value_equals_sql(spark, table_dir):
    assert_same(streams.streaming_customer_value(spark, table_dir), duck(table_dir), streams.CUSTOMER_VALUE_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_purchases_and_amounts_gives_the_same_values(spark, tiny_dir, scratch, seed):
    purchases = read_table(spark, tiny_dir, "purchases").where("row_index % 5 = 0").persist()
    amounts = read_table(spark, tiny_dir, "purchase_amounts").persist()
    last = purchases.agg(F.max("row_index")).first()[0] + 1
    # Parts of either table land in any order, with a restart after each.
    landings = [(table, name, part) for part in range(2) for table, name in ((purchases, "p"), (amounts, "a"))]
    random.Random(seed).shuffle(landings)
    for _, name, _ in landings:
        os.makedirs(f"{scratch}/{name}", exist_ok=True)

    def drain():
        return values.customer_value_stream(
            spark, spark.readStream.schema(PURCHASES_SCHEMA).parquet(f"{scratch}/p/part*"),
            spark.readStream.schema(PURCHASE_AMOUNTS_SCHEMA).parquet(f"{scratch}/a/part*"),
            f"{scratch}/tables", f"{scratch}/checkpoint")

    for table, name, part in landings:
        table.where(F.floor(2 * F.col("row_index") / last) == part).write.parquet(f"{scratch}/{name}/part{part}")
        drain()
    at_once = f"{scratch}/all"
    purchases.write.parquet(f"{at_once}/purchases.parquet")
    amounts.write.parquet(f"{at_once}/purchase_amounts.parquet")
    got = rows_of_spark(values.customer_values(spark, f"{scratch}/tables"))
    assert got == rows_of_spark(streams.streaming_customer_value(spark, at_once))


def test_a_batch_that_runs_again_adds_nothing_twice(spark, scratch, monkeypatch):
    # Made-up purchases: a repeat of the first, whose own amount differs, must not count.
    rows = spark.sql("""SELECT * FROM VALUES
        (2L, 7L, TIMESTAMP_NTZ '2020-01-02 00:00:00', 2D, 'S', 500L),
        (1L, 7L, TIMESTAMP_NTZ '2020-01-02 00:00:00', 2D, 'S', 300L),
        (3L, 7L, TIMESTAMP_NTZ '2020-03-02 00:00:00', 2D, 'S', NULL)
        AS t(row_index, customer_labels, time, transactions, store_code, amount_cents)""")
    handlers = []
    monkeypatch.setattr(values, "run", lambda stream, checkpoint, handle, *_: handlers.append(handle))
    values.customer_value_stream(spark, rows.drop("amount_cents"), rows.select("row_index", "amount_cents"),
                                 scratch, "")
    handle, = handlers
    upsert, calls = values.KeyedTable.upsert, []

    def stopping(table, changes):
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return upsert(table, changes)

    monkeypatch.setattr(values.KeyedTable, "upsert", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        handle(rows, 0)
    handle(rows, 0)
    handle(rows, 0)
    assert [tuple(row) for row in values.customer_values(spark, scratch).collect()] == [(7, 2, 1, 300)]

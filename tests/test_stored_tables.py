"""Jobs over tables stored in other ways, and inputs at the edge of a limit."""

import os

from cadence.operators import sampling
from cadence.plans import drops, features, purchase_log, streams
from cadence.sources.tables import read_purchase_csv, read_table
from tests.helpers import rows_of_spark


def as_folders(spark, tiny_dir, scratch):
    """Copies of the tables as folders of several part files."""
    for name in ("purchases", "purchase_text"):
        read_table(spark, tiny_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_tables_stored_as_folders(spark, tiny_dir, scratch):
    folder = as_folders(spark, tiny_dir, scratch)
    assert len([f for f in os.listdir(f"{folder}/purchases.parquet") if f.startswith("part-")]) == 3
    clean = rows_of_spark(streams.streaming_clean_purchases(spark, folder))
    assert clean == rows_of_spark(purchase_log.clean_purchase_log(spark, tiny_dir)) and clean
    landed = rows_of_spark(streams.streaming_ingest_drops(spark, folder))
    assert landed == rows_of_spark(drops.ingest_purchase_drops(spark, tiny_dir)) and landed


def test_many_classes_can_be_split_and_balanced(spark):
    customers = spark.range(22_001).selectExpr("id", "cast(least(id div 2, 10999) as int) as class")
    split = sampling.stratified_split(customers, "id", "class")
    assert split.count() == 22_001
    assert split.where("split = 'test'").count() == 6601
    balanced = sampling.oversample(spark, customers, "id", "class")
    totals = balanced.groupBy("class").sum("repeat_count").toDF("class", "rows")
    assert totals.where("rows != 3").count() == 0 and totals.count() == 11_000


def test_csv_is_read_by_its_header(spark, scratch):
    # An export made up for the test: columns moved, one added, none for the store.
    with open(f"{scratch}/log.csv", "w") as file:
        file.write('''n,remark,time,transactions,customer_labels
7,"said ""hi"", left",2020-01-01 00:00:00,2.5,12
''')
    row = read_purchase_csv(spark, f"{scratch}/log.csv").first()
    assert (row.row_index, row.customer_labels, row.transactions, row.store_code) == (7, 12, 2.5, None)
    assert str(row.time) == "2020-01-01 00:00:00" and row.remark == 'said "hi", left'


def test_gaps_do_not_depend_on_the_session_zone(spark, tiny_dir):
    want = rows_of_spark(features.purchase_gaps(spark, tiny_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of_spark(features.purchase_gaps(spark, tiny_dir)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_refresh_and_rescore_after_a_stop_behind_the_merge(spark, tiny_dir, scratch):
    want = rows_of_spark(drops.refresh_customer_features(spark, tiny_dir))
    scores = rows_of_spark(drops.rescore_changed_customers(spark, tiny_dir))
    drops.merge_drops_into_purchase_log(spark, tiny_dir, scratch)
    assert rows_of_spark(drops.refresh_customer_features(spark, tiny_dir, scratch)) == want
    assert rows_of_spark(drops.rescore_changed_customers(spark, tiny_dir, scratch)) == scores
    assert rows_of_spark(drops.refresh_customer_features(spark, tiny_dir, scratch)) == want
    assert drops.rescore_changed_customers(spark, tiny_dir, scratch).count() == 0

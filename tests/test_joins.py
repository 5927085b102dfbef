"""Joins in which one customer owns a large share of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.operators.joins import heavy_keys, spread_join


def test_heavy_customer_is_spread_over_tasks(spark):
    # Customer 0 owns a third of the rows, the others 20 each.
    rows = spark.range(60000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2000 + 1).alias("key"))
    names = rows.select("key").distinct().withColumn("name", F.concat(F.lit("n"), "key"))
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        joined = spread_join(rows, names, "key", heavy_keys(rows, "key"))
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        assert sum(sizes) == 60000 and joined.where("name != concat('n', key)").count() == 0
        assert joined.select("row").distinct().count() == 60000
        assert sizes[-1] < 2 * sizes[len(sizes) // 2]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_null_keys_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c"), (3, None)], "key long, x string")
    names = spark.createDataFrame([(1, "one"), (3, "three"), (4, "four"), (None, "none")], "key long, name string")
    joined = spread_join(rows, names, "key", heavy_keys(rows, "key")).collect()
    assert sorted(map(tuple, joined), key=str) == [(1, "a", "one"), (1, "a", "one"), (3, None, "three")]
    nothing = rows.limit(0)
    assert spread_join(nothing, names, "key", heavy_keys(nothing, "key")).count() == 0

"""Split, holdout and oversampling laws, on the tables and on small built rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.operators import sampling
from cadence.plans import sampling as plans
from tests.helpers import assert_same, duck


def test_quotas_follow_largest_remainder():
    # n = 10, test = 3, t = 7: 7*6/10 = 4.2, 7*4/10 = 2.8 -> 4 + 3 after the leftover.
    assert sampling.stratified_quotas({0: 6, 1: 4}, 0.3) == {0: 4, 1: 3}
    # Equal remainders go to the smaller class value.
    assert sampling.stratified_quotas({0: 5, 1: 5}, 0.3) == {0: 4, 1: 3}
    with pytest.raises(ValueError):
        sampling.stratified_quotas({0: 1, 1: 9}, 0.3)


def test_split_counts_match_rule(spark, tiny_dir):
    assert_same(plans.split_class_counts(spark, tiny_dir), duck(tiny_dir), plans.SPLIT_CLASS_COUNTS_SQL)


def test_split_is_complete_disjoint_and_reproducible(spark, tiny_dir):
    a = {r[0]: (r[1], r[2]) for r in plans.split_customers(spark, tiny_dir).collect()}
    b = {r[0]: (r[1], r[2]) for r in plans.split_customers(spark, tiny_dir).repartition(3).collect()}
    assert a == b
    targets = {r[0]: r[2] for r in plans.targets(spark, tiny_dir).collect()}
    assert set(a) == set(targets)
    assert all(a[k][0] == targets[k] for k in a)


def test_oversampling_balances_and_keeps_classes(spark, tiny_dir):
    rows = plans.oversample_training_customers(spark, tiny_dir).collect()
    per_class = Counter()
    for r in rows:
        per_class[r.binned_transactions] += r.repeat_count
    assert len(set(per_class.values())) == 1
    assert_same(plans.oversampled_class_counts(spark, tiny_dir), duck(tiny_dir),
                plans.OVERSAMPLED_CLASS_COUNTS_SQL)
    train = {r[0]: r[1] for r in plans.training_customers(spark, tiny_dir).collect()}
    assert {r.customer_labels: r.binned_transactions for r in rows} == train


def test_single_minority_customer_takes_every_draw(spark):
    # Four made-up customers: one in class 0, three in class 1; the one gets 3 copies.
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 1)], "k long, y int")
    got = {r.k: (r.y, r.repeat_count) for r in sampling.oversample(spark, df, "k", "y", 43).collect()}
    assert got == {1: (0, 3), 2: (1, 1), 3: (1, 1), 4: (1, 1)}
    rep = sampling.repeat_rows(sampling.oversample(spark, df, "k", "y", 7), "repeat_count")
    assert sorted((r.k, r.copy, r.y) for r in rep.collect()) == [
        (1, 1, 0), (1, 2, 0), (1, 3, 0), (2, 1, 1), (3, 1, 1), (4, 1, 1)]


def test_draws_of_one_class_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAWS_PER_STEP", 10)
    sizes = spark.createDataFrame([(0, 1)], "y int, _size long")
    draws = sampling.numbered_draws(sizes, "y", 206).select("_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(row._id for row in draws) == list(range(205))
    assert len({row.task for row in draws}) > 1


def test_holdout_size_and_seed(spark, tiny_dir):
    h = plans.holdout_validation_customers(spark, tiny_dir)
    n = plans.training_customers(spark, tiny_dir).count()
    roles = Counter(r.role for r in h.collect())
    assert roles["fit"] == (4 * n) // 5 and roles["validation"] == n - (4 * n) // 5
    again = {r[0]: r.role for r in plans.holdout_validation_customers(spark, tiny_dir).collect()}
    assert again == {r[0]: r.role for r in h.collect()}


def test_training_input_rows(spark, tiny_dir):
    rows = plans.build_training_input(spark, tiny_dir)
    per_class = Counter(r.binned_transactions for r in rows.select("binned_transactions").collect())
    assert len(set(per_class.values())) == 1
    one = rows.filter(F.col("copy") == 1).first()
    assert len(one.features) == 10 and all(len(x) == 1 for x in one.features)
    assert one.target == ([1.0, 0.0] if one.binned_transactions == 0 else [0.0, 1.0])
    keys = rows.groupBy("customer_labels", "copy").count().filter("count > 1").count()
    assert keys == 0

"""Hand-worked cases: a dirty CSV log, period boundaries, padding, encoding,
macro F1 and a one-unit forward pass."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cadence.functions.columns import pad_sequence
from cadence.operators import cleaning, labels, network, sequences
from cadence.settings import SequenceSettings
from cadence.sources.tables import read_purchase_csv

# A made-up export: a leading index, one store column, nulls, a repeat and NA.
DIRTY_CSV = """,customer_labels,time,transactions,store_code
0,1,2020-01-01 00:00:00,1,S1
1,2,2020-01-01 00:00:00,4,S1
2,2,2020-01-20 00:00:00,4,S1
3,2,2020-01-21 00:00:00,4,S1
4,2,2020-03-21 00:00:00,4,S1
5,3,2020-01-01 18:00:00,2,S1
6,3,2020-01-21 06:00:00,2,S1
7,4,2020-02-10 00:00:00,2,S1
8,4,2020-01-01 00:00:00,1,S1
9,1,2020-01-01 00:00:00,1,S1
10,5,,3,S1
11,6,2020-01-05 00:00:00,NA,S1
12,,2020-01-05 00:00:00,1,S1
"""


def test_dirty_csv_log(spark, scratch):
    path = f"{scratch}/purchases.csv"
    with open(path, "w") as f:
        f.write(DIRTY_CSV)
    raw = read_purchase_csv(spark, path)
    assert raw.count() == 13
    complete = cleaning.drop_incomplete_rows(raw)
    assert complete.count() == 10
    clean = cleaning.clean_log(raw)
    assert clean.count() == 9
    targets = {r.customer_labels: (r.binned_transactions, r.has_conflict)
               for r in labels.customer_targets(complete).collect()}
    assert targets == {1: (0, False), 2: (1, False), 3: (1, False), 4: (1, True)}
    seqs = {r.customer_labels: r.sequence
            for r in sequences.period_sequences(clean, "customer_labels", "time").collect()}
    assert seqs == {1: [1], 2: [1, 2, 5], 3: [1], 4: [1, 3]}
    observed = sequences.observed_periods(
        sequences.period_sequences(clean, "customer_labels", "time"))
    assert observed == [1, 2, 3, 5]
    matrix = {r[0]: tuple(r[1:]) for r in sequences.activity_matrix(
        sequences.period_sequences(clean, "customer_labels", "time"), "customer_labels", observed
    ).collect()}
    assert matrix == {1: (1, 0, 0, 0), 2: (1, 2, 0, 5), 3: (1, 0, 0, 0), 4: (1, 0, 3, 0)}


def _events(spark, days_by_customer):
    start = dt.datetime(2020, 1, 1)
    rows = [(k, start + dt.timedelta(days=d)) for k, ds in days_by_customer.items() for d in ds]
    return spark.createDataFrame(rows, "customer_labels long, time timestamp_ntz")


def test_periods_padding_and_truncation(spark):
    days = {1: [0], 2: [0, 19, 20, 39, 40], 3: [80, 0, 80], 4: list(range(0, 181, 20)),
            5: list(range(0, 221, 20)), 6: [0, 2400]}
    feats = {r.customer_labels: r.features for r in sequences.sequence_features(
        _events(spark, days), "customer_labels", "time").collect()}
    assert feats == {
        1: [1] + [0] * 9, 2: [1, 2, 3] + [0] * 7, 3: [1, 5] + [0] * 8,
        4: list(range(1, 11)), 5: list(range(3, 13)), 6: [1, 121] + [0] * 8,
    }
    pre = {r.customer_labels: r.features for r in sequences.sequence_features(
        _events(spark, {3: [80, 0, 80]}), "customer_labels", "time",
        SequenceSettings(padding="pre")).collect()}
    assert pre == {3: [0] * 8 + [1, 5]}


def test_part_days_do_not_round_up(spark):
    rows = [(1, dt.datetime(2020, 3, 7, 2, 30)), (1, dt.datetime(2020, 3, 8, 2, 15)),
            (2, dt.datetime(2020, 1, 1, 18)), (2, dt.datetime(2020, 1, 21, 6))]
    df = spark.createDataFrame(rows, "customer_labels long, time timestamp_ntz")
    got = {r.customer_labels: r.sequence for r in
           sequences.period_sequences(df, "customer_labels", "time", 1).collect()}
    assert got[1] == [1]
    assert {r.customer_labels: r.sequence for r in
            sequences.period_sequences(df, "customer_labels", "time").collect()}[2] == [1]


def test_padding_expression_on_short_and_long_arrays(spark):
    df = spark.createDataFrame([([1, 2],), (list(range(1, 13)),), ([],)], "s array<int>")
    got = [r.p for r in df.select(pad_sequence("s", 4, "post", "pre").alias("p")).collect()]
    assert got == [[1, 2, 0, 0], [9, 10, 11, 12], [0, 0, 0, 0]]
    got = [r.p for r in df.select(pad_sequence("s", 4, "pre", "post").alias("p")).collect()]
    assert got == [[0, 0, 1, 2], [1, 2, 3, 4], [0, 0, 0, 0]]


def test_classes_sort_as_numbers(spark):
    df = spark.createDataFrame([(1, 10), (2, 2), (3, 7)], "k long, y int")
    classes = labels.fit_classes(df, "y")
    assert classes == [2, 7, 10]
    enc = {r.k: (r.class_index, r.target) for r in labels.encode_labels(df, "y", classes).collect()}
    assert enc[3] == (1, [0.0, 1.0, 0.0])
    unseen = spark.createDataFrame([(4, 5)], "k long, y int")
    with pytest.raises(Exception):
        labels.encode_labels(unseen, "y", classes).collect()


def test_one_unit_forward_pass():
    w = {
        "kernel": np.array([[0.0, 0.0, 1.0, 0.0]]),
        "recurrent_kernel": np.zeros((1, 4)),
        "bias": np.zeros((1, 4)),
        "dense_kernel": np.array([[0.0, 2.0]]),
        "dense_bias": np.zeros((1, 2)),
    }
    p = network.forward(w, np.array([[1.0, 2.0, 0.0]]))[0]
    assert p == pytest.approx([0.348645, 0.651355], abs=1e-6)
    loss, _ = network.loss_and_gradient(w, np.array([[1.0, 2.0, 0.0]]), np.array([[0.0, 1.0]]))
    assert loss == pytest.approx(0.428701, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    from cadence.plans import purchase_log

    raw = purchase_log.purchases(spark, tiny_dir)
    a = sequences.sequence_features(cleaning.clean_log(raw), "customer_labels", "time")
    b = sequences.sequence_features(cleaning.clean_log(raw.repartition(7, "time")),
                                    "customer_labels", "time")
    assert sorted(a.collect()) == sorted(b.collect())


def test_day_counts_ignore_session_zone(spark):
    rows = [(1, dt.datetime(2020, 3, 7, 2, 30)), (1, dt.datetime(2020, 3, 8, 2, 15)),
            (1, dt.datetime(2020, 3, 27, 2, 29)), (1, dt.datetime(2020, 3, 27, 2, 31))]
    df = spark.createDataFrame(rows, "customer_labels long, time timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sequences.period_sequences(df, "customer_labels", "time").first().sequence
        ny_days = sequences.period_sequences(df, "customer_labels", "time", 1).first().sequence
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sequences.period_sequences(df, "customer_labels", "time").first().sequence
    assert ny == utc == [1, 2]
    assert ny_days == [1, 20, 21]

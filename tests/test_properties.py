"""Randomised checks against plain-Python versions, and invariance under
repartitioning."""

from __future__ import annotations

import datetime as dt
import random

from cadence.operators import sampling, sequences
from cadence.settings import SequenceSettings


def _python_features(times, width, max_len, padding, truncating):
    first = min(times)
    periods = sorted({(t - first) // dt.timedelta(days=1) // width + 1 for t in times})
    kept = periods[-max_len:] if truncating == "pre" else periods[:max_len]
    zeros = [0] * (max_len - len(kept))
    return periods, (kept + zeros if padding == "post" else zeros + kept)


def test_sequences_match_python_on_random_histories(spark):
    rng = random.Random(11)
    start = dt.datetime(2019, 1, 1)
    histories = {}
    for key in range(400):
        n = rng.choice([1, 1, 2, 3, 5, 8, 30])
        span = rng.choice([5, 60, 400, 1400])
        histories[key] = [start + dt.timedelta(seconds=rng.randrange(span * 86400)) for _ in range(n)]
    histories[999] = [start] * 3  # one customer with repeated identical times
    rows = [(k, t) for k, ts in histories.items() for t in ts]
    events = spark.createDataFrame(rows, "customer_labels long, time timestamp_ntz").repartition(5)
    for width, max_len, padding, truncating in [(20, 10, "post", "pre"), (7, 4, "pre", "post"),
                                                (1, 3, "post", "post")]:
        settings = SequenceSettings(width, max_len, padding, truncating)
        got = {r.customer_labels: (r.sequence, r.features) for r in
               sequences.sequence_features(events, "customer_labels", "time", settings).collect()}
        want = {k: _python_features(ts, width, max_len, padding, truncating)
                for k, ts in histories.items()}
        assert got == {k: (list(p), list(f)) for k, (p, f) in want.items()}


def test_split_and_oversampling_ignore_partitioning(spark):
    rng = random.Random(3)
    rows = [(k, 1 if rng.random() < 0.8 else 0) for k in range(3000)]
    customers = spark.createDataFrame(rows, "k long, y int")
    a = {r.k: r.split for r in sampling.stratified_split(customers, "k", "y").collect()}
    b = {r.k: r.split for r in sampling.stratified_split(customers.repartition(7), "k", "y").collect()}
    assert a == b
    train = [k for k, s in a.items() if s == "train"]
    assert len(train) == 3000 - 900
    c = {r.k: r.repeat_count for r in sampling.oversample(spark, customers, "k", "y", 43).collect()}
    d = {r.k: r.repeat_count for r in
         sampling.oversample(spark, customers.repartition(3), "k", "y", 43).collect()}
    assert c == d
    per_class = {0: 0, 1: 0}
    for k, y in rows:
        per_class[y] += c[k]
    assert per_class[0] == per_class[1] == sum(1 for _, y in rows if y == 1)


def test_consecutive_numbers_follow_file_and_line_order(spark, monkeypatch):
    from pyspark.sql import functions as F

    from cadence.operators import ranking

    monkeypatch.setattr(ranking, "LINES_PER_CHUNK", 4)
    rng = random.Random(1)
    rows = [(d, f"f{d}_{i}", line) for d in range(5) for i in range(rng.randint(1, 3))
            for line in rng.sample(range(1, 30), rng.randint(1, 12))]
    df = spark.createDataFrame(rows, "d int, f string, l int").repartition(3)
    got = sorted((r.d, r.f, r.l, r.n) for r in
                 ranking.consecutive_numbers(df, ["d", "f"], "l", F.lit(100), "n").collect())
    assert got == [(d, f, line, 100 + i) for i, (d, f, line) in enumerate(sorted(rows))]

"""Jobs without reference SQL, checked against plain-Python recomputation."""

from __future__ import annotations

from collections import Counter

import pytest
from cadence.plans import features, purchase_log, sampling


def _by_key(df, key="customer_labels"):
    return {r[key]: r for r in df.collect()}


def test_weighted_events_and_training_sequences(spark, tiny_dir):
    split = _by_key(sampling.split_customers(spark, tiny_dir))
    counts = _by_key(sampling.oversample_training_customers(spark, tiny_dir))
    clean = purchase_log.clean_purchase_log(spark, tiny_dir).collect()
    train_rows = [r for r in clean if split[r.customer_labels].split == "train"]
    weighted = sampling.weighted_training_events(spark, tiny_dir).collect()
    assert Counter(r.row_index for r in weighted) == Counter(r.row_index for r in train_rows)
    for r in weighted:
        assert r.customer_label_count == counts[r.customer_labels].repeat_count
    padded = _by_key(features.padded_sequences(spark, tiny_dir))
    targets = _by_key(purchase_log.customer_targets(spark, tiny_dir))
    seqs = sampling.training_sequences(spark, tiny_dir).collect()
    assert {r.customer_labels for r in seqs} == {k for k, v in split.items() if v.split == "train"}
    for r in seqs:
        assert r.features == padded[r.customer_labels].features
        assert r.binned_transactions == targets[r.customer_labels].binned_transactions
        assert r.repeat_count == counts[r.customer_labels].repeat_count


def test_test_input_rows(spark, tiny_dir):
    split = _by_key(sampling.split_customers(spark, tiny_dir))
    padded = _by_key(features.padded_sequences(spark, tiny_dir))
    rows = sampling.build_test_input(spark, tiny_dir).collect()
    assert {r.customer_labels for r in rows} == {k for k, v in split.items() if v.split == "test"}
    for r in rows:
        assert r.features == [[x] for x in padded[r.customer_labels].features]
        assert r.target == ([1.0, 0.0] if r.binned_transactions == 0 else [0.0, 1.0])


def _f1(truth, pred):
    classes = set(truth) | set(pred)
    out = []
    for c in classes:
        tp = sum(t == c and p == c for t, p in zip(truth, pred))
        fp = sum(t != c and p == c for t, p in zip(truth, pred))
        fn = sum(t == c and p != c for t, p in zip(truth, pred))
        out.append(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)
    return sum(out) / len(out)

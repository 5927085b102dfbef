"""Approximate jobs against exact counts on the tables."""

from __future__ import annotations

from collections import Counter

from cadence.plans import features, purchase_log


def test_customers_per_class_within_two_percent(spark, table_dir):
    clean = purchase_log.clean_purchase_log(spark, table_dir).collect()
    exact = {None: len({r.customer_labels for r in clean})}
    for cls in (0, 1):
        exact[cls] = len({r.customer_labels for r in clean
                          if (r.transactions > 1) == bool(cls)})
    got = {r.binned_transactions: r.est_customers
           for r in purchase_log.approx_customers_per_class(spark, table_dir).collect()}
    assert set(got) == {k for k, v in exact.items() if v}
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.02 * exact[k]


def test_top_customers_reported_and_counted(spark, table_dir):
    clean = purchase_log.clean_purchase_log(spark, table_dir).collect()
    counts = Counter(r.customer_labels for r in clean)
    total = len(clean)
    got = {r.customer_labels: r.est_purchases
           for r in purchase_log.approx_top_customers(spark, table_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.005 * total
        assert abs(est - counts[k]) <= 0.001 * total


def test_length_quantiles_have_close_ranks(spark, table_dir):
    lengths = [r.n_periods for r in features.period_sequences(spark, table_dir).collect()]
    n = len(lengths)
    rows = features.approx_sequence_length_quantiles(spark, table_dir).collect()
    assert sorted(r.quantile for r in rows) == [0.5, 0.75, 0.9, 0.95, 0.99]
    for r in rows:
        assert r.n_periods in lengths
        assert sum(x <= r.n_periods for x in lengths) >= (r.quantile - 0.01) * n
        assert sum(x >= r.n_periods for x in lengths) >= (1 - r.quantile - 0.01) * n

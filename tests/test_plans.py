"""Physical plans: filters reach the scan, unused columns are not read, and
per-customer work never runs in a single partition."""

from __future__ import annotations

import contextlib
import io

from cadence.plans import features, purchase_log, sampling


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_sequences_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(features.padded_sequences(spark, tiny_dir), "formatted")
    assert "PushedFilters: [IsNotNull(" in plan and "IsNotNull(customer_labels)" in plan
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("row_index" not in s for s in scans)
    assert "SinglePartition" not in plan


def test_targets_aggregate_partially_before_the_shuffle(spark, tiny_dir):
    plan = _plan(purchase_log.customer_targets(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(customer_labels") == 1
    assert "partial_min_by" in plan
    assert "SinglePartition" not in plan


def test_split_never_ranks_a_class_in_one_task(spark, tiny_dir):
    plan = _plan(sampling.split_customers(spark, tiny_dir))
    # Row numbers run per (class, hash bucket), never per class alone.
    windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert windows and all("_b#" in w.split("windowspecdefinition(")[1] for w in windows)

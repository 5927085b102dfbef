"""The feature and model steps as ``pyspark.ml`` stages."""

from __future__ import annotations

from dataclasses import replace

import pytest
from cadence.plans.purchase_log import COLS
from cadence.stages import PeriodFeatures, SequenceClassifier


def scores(rows):
    return {r[COLS.key]: list(r.probability) for r in rows.collect()}


def test_classifier_needs_the_settings_of_its_features(spark):
    rows = spark.createDataFrame([(1, [1, 0], 0)], f"{COLS.key} long, features array<int>, {COLS.label} int")
    with pytest.raises(ValueError, match="PeriodFeatures"):
        SequenceClassifier().fit(rows)

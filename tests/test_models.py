"""The classifier kernel, scoring and the model store."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from cadence.operators import network, scoring
from cadence.sources import models


def _slow_forward(weights, xs):
    """The network written out with scalar arithmetic, for one sequence."""
    units = weights["recurrent_kernel"].shape[0]
    h = [0.0] * units
    c = [0.0] * units
    sig = lambda v: 1.0 / (1.0 + math.exp(-v))
    for x in xs:
        z = [
            x * weights["kernel"][0][j]
            + sum(h[u] * weights["recurrent_kernel"][u][j] for u in range(units))
            + weights["bias"][0][j]
            for j in range(4 * units)
        ]
        new_c = []
        for u in range(units):
            i, f = sig(z[u]), sig(z[units + u])
            g, o = max(z[2 * units + u], 0.0), sig(z[3 * units + u])
            new_c.append(f * c[u] + i * g)
        c = new_c
        h = [sig(z[3 * units + u]) * max(c[u], 0.0) for u in range(units)]
    logits = [
        sum(h[u] * weights["dense_kernel"][u][k] for u in range(units)) + weights["dense_bias"][0][k]
        for k in range(weights["dense_kernel"].shape[1])
    ]
    top = max(logits)
    e = [math.exp(v - top) for v in logits]
    return [v / sum(e) for v in e]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    w = network.initial_weights(5, 2, seed=1)
    x = rng.integers(0, 8, size=(6, 4)).astype(float)
    y = np.eye(2)[rng.integers(0, 2, 6)]
    _, grads = network.loss_and_gradient(w, x, y)
    flat, g = network.flatten(w), network.flatten(grads)
    numeric = np.zeros_like(flat)
    for k in range(len(flat)):
        e = np.zeros_like(flat)
        e[k] = 1e-6
        hi, _ = network.loss_and_gradient(network.unflatten(flat + e, 5), x, y)
        lo, _ = network.loss_and_gradient(network.unflatten(flat - e, 5), x, y)
        numeric[k] = (hi - lo) / 2e-6
    assert np.max(np.abs(numeric - g)) < 1e-6


def test_vector_forward_equals_scalar_forward():
    w = network.initial_weights(4, 2, seed=3)
    xs = [[1, 2, 5, 0, 0], [3, 4, 6, 7, 9], [1, 0, 0, 0, 0]]
    p = network.forward(w, np.array(xs, dtype=float))
    for row, want in zip(p, (_slow_forward(w, x) for x in xs)):
        assert row == pytest.approx(want, abs=1e-12)


def test_tie_predicts_first_class(spark):
    w = network.initial_weights(3, 2, seed=0)
    w["dense_kernel"][:] = 0.0
    model = models.SequenceModel(version=9, classes=[0, 1], weights=w, units=3)
    rows = spark.createDataFrame([(1, [1, 2, 0])], "k long, features array<int>")
    r = scoring.score_features(rows, model).first()
    assert r.probability == [0.5, 0.5] and r.prediction == 0


def test_incomplete_weights_are_rejected(spark, scratch):
    model = models.SequenceModel(
        version=1, classes=[0, 1], weights=network.initial_weights(2, 2), units=2,
        created_at=dt.datetime(2022, 1, 1),
    )
    path = models.save_model(spark, model, f"{scratch}/m")
    short = models.artifact_weights(spark, path).filter("NOT (tensor = 'bias' AND j = 3)")
    with pytest.raises(ValueError):
        models.collect_weights(short, 2, 2)


def test_equal_features_are_scored_once(monkeypatch):
    weights = network.initial_weights(6, 2, seed=4)
    rows = [[1, 0, 0], [1, 2, 5], [1, 0, 0], [1, 2, 0], [1, 2, 5]]
    expected = network.forward(weights, np.array(rows, dtype=float))
    passed, forward = [], network.forward
    monkeypatch.setattr(network, "forward", lambda weights, x: passed.append(len(x)) or forward(weights, x))
    scored = scoring.probability_udf(weights).func(pd.Series(rows))
    assert passed == [3]
    np.testing.assert_allclose(np.vstack(scored["probability"]), expected, atol=1e-12)
    assert scored["class_index"].tolist() == expected.argmax(axis=1).tolist()

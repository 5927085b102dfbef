"""Distributed fitting: the rate schedule, resuming, and learning."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from cadence.operators import network


def test_adam_pass_lowers_loss():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 6, size=(256, 5)).astype(float)
    y = np.eye(2)[(x[:, 1] > 0).astype(int)]
    flat = network.flatten(network.initial_weights(6, 2, seed=4))
    m = np.zeros_like(flat)
    v = np.zeros_like(flat)
    before, _ = network.loss_and_gradient(network.unflatten(flat, 6), x, y)
    step = 0
    for _ in range(20):
        flat, m, v, step, _ = network.adam_pass(flat, m, v, step, x, y, 6, 2, 1e-2, 32,
                                                0.9, 0.999, 1e-7, 5.0)
    after, _ = network.loss_and_gradient(network.unflatten(flat, 6), x, y)
    assert step == 160 and after < before * 0.7


def test_equal_rows_of_a_batch_pass_the_network_once(monkeypatch):
    rng = np.random.default_rng(5)
    x = np.array([[1.0, 0, 0], [1, 2, 0], [1, 4, 6]])[rng.integers(0, 3, size=70)]
    y = np.eye(2)[rng.integers(0, 2, size=70)]
    flat = network.flatten(network.initial_weights(6, 2, seed=4))
    options = (6, 2, 1e-2, 32, 0.9, 0.999, 1e-7, 5.0)
    rows, gradient = [], network.loss_and_gradient

    def counted(weights, x, y):
        rows.append(len(x))
        return gradient(weights, x, y)

    monkeypatch.setattr(network, "loss_and_gradient", counted)
    merged = network.adam_pass(flat, 0 * flat, 0 * flat, 0, x, y, *options)
    assert rows == [3, 3, 3]
    monkeypatch.setattr(network, "merge_equal_rows", lambda x, y, groups: (x, y))
    plain = network.adam_pass(flat, 0 * flat, 0 * flat, 0, x, y, *options)
    assert rows[3:] == [32, 32, 6]
    np.testing.assert_allclose(merged[0], plain[0], rtol=0, atol=1e-12)
    assert merged[4] == pytest.approx(plain[4])

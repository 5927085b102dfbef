"""Shared steps of the text classifiers: labelled samples and a small optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, targets: dict[str, Column],
                    rows: int) -> DataFrame:
    """``doc_id``, ``text`` and the target columns of at most ``rows`` labelled documents.

    Of the labels that have a document, the sample takes those whose ``doc_id``
    hashes lowest, so it does not depend on how the tables are stored.  Labels
    with a null target are left out.
    Where a document has several labels or rows, the least one counts.
    """
    known = labels.select("doc_id", *[c.alias(name) for name, c in targets.items()]).dropna()
    known = known.groupBy("doc_id").agg(*[F.min(name).alias(name) for name in targets])
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # At most `rows` short rows, so every task can hold them.
    found = texts.join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(
        F.min("text").alias("text"), *[F.first(name).alias(name) for name in targets])


def minimise(value_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
             start: np.ndarray, steps: int = 60, memory: int = 8) -> np.ndarray:
    """Minimise a smooth function with limited-memory BFGS steps."""
    x = start.astype(float)
    value, slope = value_and_gradient(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction = -_curved(slope, moves)
        length = 1.0 if moves else 1.0 / max(1.0, float(np.linalg.norm(slope)))
        down = float(slope @ direction)
        while length > 1e-10:
            there = x + length * direction
            new_value, new_slope = value_and_gradient(there)
            if new_value <= value + 1e-4 * length * down:
                break
            length /= 2
        else:
            break
        move, change = there - x, new_slope - slope
        if move @ change > 1e-12:
            moves = [*moves[1 - memory:], (move, change)]
        done = value - new_value <= 1e-7 * abs(value)
        x, value, slope = there, new_value, new_slope
        if done:
            break
    return x


def _curved(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``slope`` times the inverse curvature that past moves show."""
    result, shares = slope.copy(), []
    for move, change in reversed(moves):
        share = move @ result / (move @ change)
        shares.append(share)
        result -= share * change
    if moves:
        move, change = moves[-1]
        result *= move @ change / (change @ change)
    for (move, change), share in zip(moves, reversed(shares), strict=True):
        result += (share - change @ result / (move @ change)) * move
    return result


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

"""Quality classifier: ordinal regression on graded ratings over hashed text."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import labelled_sample, minimise, sigmoid

PUNCTUATION = string.punctuation.encode()


def word_traits(word: bytes, buckets: int) -> tuple[int, ...]:
    """Buckets of a word: itself in lower case, the punctuation it ends in, and its case."""
    stem = word.rstrip(PUNCTUATION)
    case = b"\0upper" if len(stem) > 1 and stem.isupper() else b"\0other"
    return tuple(crc32(trait) % buckets for trait in (word.lower(), b"\0" + word[len(stem):], case))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space; a word equal to the one before becomes a mark."""
    words = (text or "").encode().split()
    return words[:1] + [b"\0again" if word == last else word
                        for last, word in zip(words, words[1:], strict=False)]


class WordScores(dict):
    """The summed weights of a word's traits, filled as words turn up."""

    def __init__(self, weights: np.ndarray, most_words: int = 400_000) -> None:
        super().__init__()
        self.weights = weights
        self.most_words = most_words

    def __missing__(self, word: bytes) -> float:
        score = float(self.weights[list(word_traits(word, len(self.weights)))].sum())
        if len(self) >= self.most_words:
            self.clear()
        if len(word) <= 64:
            self[word] = score
        return score


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per bucket, shared by all grades, and a rising threshold before each grade."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: tuple[int, ...]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probability of reaching each grade above the lowest."""
        return sigmoid(np.asarray(scores, float)[:, None] - self.thresholds[None, :])

    def expected(self, scores: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.tails(scores) @ np.diff(self.grades)


def fit_ordinal(texts: Sequence[str], ratings: np.ndarray, buckets: int = 1 << 15,
                penalty: float = 1e-4) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood.

    A score is the mean weight of a text's words, so long and short texts compare.
    Grades that no text has get no threshold.  With one grade or no texts at all,
    the model gives every text the same grade.
    """
    grades, rank = np.unique(ratings.astype(int), return_inverse=True)
    steps = max(len(grades) - 1, 0)
    if not steps:
        grade = int(grades[0]) if len(grades) else 0
        return OrdinalModel(np.zeros(1), np.empty(0), (grade,))
    row, bucket, share = [], [], []
    for i, text in enumerate(texts):
        words = split_words(text)
        traits: Counter[int] = Counter()
        for word, times in Counter(words).items():
            for trait in word_traits(word, buckets):
                traits[trait] += times
        row += [i] * len(traits)
        bucket += traits.keys()
        share += [times / len(words) for times in traits.values()]
    row, bucket, share = np.array(row, int), np.array(bucket, int), np.array(share, float)
    size = len(ratings)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = x[:buckets], x[buckets:]
        widths = np.exp(gaps[1:])
        thresholds = gaps[0] + np.concatenate([[0], np.cumsum(widths)])
        scores = np.bincount(row, share * weights[bucket], size)
        tails = np.hstack([np.ones((size, 1)), sigmoid(scores[:, None] - thresholds), np.zeros((size, 1))])
        at = np.arange(size)
        reach, beyond = tails[at, rank], tails[at, rank + 1]
        chance = np.maximum(reach - beyond, 1e-12)
        slopes = tails * (1 - tails)
        pull = (slopes[at, rank + 1] - slopes[at, rank]) / chance / size
        by_threshold = np.zeros((size, steps + 2))
        by_threshold[at, rank] += slopes[at, rank] / chance / size
        by_threshold[at, rank + 1] -= slopes[at, rank + 1] / chance / size
        each = by_threshold.sum(axis=0)[1:-1]
        from_gaps = np.concatenate([[each.sum()], np.cumsum(each[::-1])[::-1][1:] * widths])
        value = -np.log(chance).mean() + penalty * (weights @ weights) / 2
        slope = np.bincount(bucket, share * pull[row], buckets) + penalty * weights
        return value, np.concatenate([slope, from_gaps])

    found = minimise(loss, np.zeros(buckets + steps))
    gaps = found[buckets:]
    thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
    return OrdinalModel(found[:buckets], thresholds, tuple(grades.tolist()))


def fit_grades(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> OrdinalModel:
    """Fit on at most ``sample_rows`` labelled documents.

    Grades come from the two labels: 0 for poor quality, 1 for good but toxic
    text, 2 for good text that isn't toxic.
    """
    grade = F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic"))
    sample = labelled_sample(docs, labels, {"grade": grade}, sample_rows).toPandas()
    sample = sample.sort_values("doc_id")
    return fit_ordinal(sample["text"].tolist(), sample["grade"].to_numpy(int))


def grade_documents(docs: DataFrame, model: OrdinalModel, least_grade: int = 1,
                    least_chance: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``chance`` and ``accepted`` of every whole text.

    ``chance`` is the probability of a grade of ``least_grade`` or more, and
    ``accepted`` tells whether it reaches ``least_chance``.  Texts that are null,
    empty or without words are rejected with a chance of 0.  Repeated rows are
    graded alike.  The three columns replace columns of the same name.
    """
    score = F.pandas_udf(_scorer(model, least_grade), "expected_grade double, chance double")
    added = {"expected_grade", "chance", "accepted"}
    names = [name for name in docs.columns if name not in added]
    graded = docs.select(*names, score("text").alias("_graded"))
    return graded.select(*names, "_graded.expected_grade", "_graded.chance",
                         (F.col("_graded.chance") >= least_chance).alias("accepted"))


def _scorer(model: OrdinalModel, least_grade: int):
    above = sum(grade < least_grade for grade in model.grades)

    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model.weights)
        for texts in parts:
            sizes, sums = np.zeros(len(texts), int), np.zeros(len(texts))
            # One text at a time: the words of a whole batch can fill a worker's memory.
            for i, text in enumerate(texts):
                words = split_words(text)
                sizes[i], sums[i] = len(words), sum(map(known.__getitem__, words))
            means = sums / np.maximum(sizes, 1)
            tails = np.hstack([np.ones((len(means), 1)), model.tails(means),
                               np.zeros((len(means), 1))])
            yield pd.DataFrame({
                "expected_grade": model.expected(means),
                "chance": np.where(sizes > 0, tails[:, above], 0.0),
            })

    # Set here, as Spark reads the kind of a pandas function from its annotations.
    score.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return score


def drop_poor(docs: DataFrame, model: OrdinalModel, **options) -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    return grade_documents(docs, model, **options).where("accepted").select(*docs.columns)

"""Toxicity: a chain of linear models, each seeing the categories before it."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import labelled_sample, minimise, sigmoid

# Upper case to lower case, punctuation to spaces.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode())

# Words that tell categories apart within documents labelled toxic.
KINDS = {
    "insult": ("idiot", "moron", "clown", "loser", "scum", "trash"),
    "contempt": ("stupid", "pathetic", "worthless", "disgusting"),
}


def distinct_words(text: str | None) -> set[bytes]:
    """The different words of a text, without case and punctuation."""
    return set((text or "").encode().translate(PLAIN).split())


class WordTraits(dict):
    """Buckets of a word and of its beginnings, filled as words turn up.

    Beginnings catch the inflected and compound forms of a word.  With ``used``,
    other buckets are left out, so that most words have none.
    """

    def __init__(self, buckets: int, used: set[int] | None = None,
                 most_words: int = 100_000) -> None:
        super().__init__()
        self.buckets, self.used, self.most_words = buckets, used, most_words

    def __missing__(self, word: bytes) -> frozenset[int]:
        parts = {word, *(word[:size] + b"*" for size in range(4, 9) if size <= len(word))}
        found = frozenset(crc32(part) % self.buckets for part in parts)
        if self.used is not None:
            found &= self.used
        if len(self) >= self.most_words:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, distinct_words(text)))


@dataclass(frozen=True)
class Chain:
    """Weights of hashed words, earlier categories and a constant, per category."""

    categories: tuple[str, ...]
    words: np.ndarray
    earlier: np.ndarray
    constant: np.ndarray

    def predict(self, sums: np.ndarray) -> np.ndarray:
        """Probabilities of all categories from the summed word weights, in order."""
        chances = np.zeros_like(sums)
        for k in range(len(self.categories)):
            chances[:, k] = sigmoid(sums[:, k] + chances[:, :k] @ self.earlier[k, :k] + self.constant[k])
        return chances


def fit_chain(texts: Sequence[str], labels: dict[str, np.ndarray], buckets: int = 1 << 18,
              fewest_texts: int = 5, folds: int = 3, penalty: float = 1e-5) -> Chain:
    """Fit one logistic model per category, in the order of ``labels``.

    Later models are trained on earlier categories' out-of-fold probabilities,
    which are as uncertain as those they meet in use.  Words and
    beginnings in fewer than ``fewest_texts`` texts have no weight.  Without texts, every probability is low.
    """
    traits = WordTraits(buckets)
    found = [np.fromiter(traits.of(text), np.int32) for text in texts]
    size = len(found)
    column = np.concatenate([*found, np.empty(0, np.int32)])
    row = np.repeat(np.arange(size, dtype=np.int32), [len(x) for x in found])
    common = np.bincount(column, minlength=buckets) >= fewest_texts
    keep, place = common[column], np.cumsum(common, dtype=np.int32) - 1
    row, column, used = row[keep], place[column[keep]], np.flatnonzero(common)
    fold = np.arange(size) % folds
    count = len(labels)
    words = np.zeros((buckets, count), np.float32)
    earlier, constant = np.zeros((count, count)), np.full(count, -5.0)
    before = np.zeros((size, 0))
    for k, target in enumerate(labels.values()):
        if not size:
            break
        target = np.asarray(target, float)
        every = _fit_one(row, column, len(used), before, target, np.ones(size), penalty)
        words[used, k], earlier[k, :k], constant[k] = every[:len(used)], every[len(used):-1], every[-1]
        if k + 1 < count:
            held = np.zeros(size)
            for f in range(folds):
                part = _fit_one(row, column, len(used), before, target, (fold != f).astype(float), penalty)
                scores = _scores(part, row, column, len(used), before)
                held = np.where(fold == f, sigmoid(scores), held)
            before = np.column_stack([before, held])
    return Chain(tuple(labels), words, earlier, constant)


def _scores(x, row, column, width, before):
    return (np.bincount(row, x[column], len(before)) + before @ x[width:-1] + x[-1])


def _fit_one(row, column, width, before, target, use, penalty):
    """Weights of the words that go with or against ``target``, the others being 0."""
    told = np.flatnonzero(_association(row, column, width, target, use) > 12)
    place = np.full(width, -1)
    place[told] = np.arange(len(told))
    keep = place[column] >= 0
    found = _fit_told(row[keep], place[column[keep]], len(told), before, target, use, penalty)
    words = np.zeros(width)
    words[told] = found[:len(told)]
    return np.concatenate([words, found[len(told):]])


def _association(row, column, width, target, use):
    """Chi-squared between each word's presence and the target."""
    total, hits = max(use.sum(), 1), (use * target).sum()
    texts = np.bincount(column, use[row], width)
    both = np.bincount(column, (use * target)[row], width)
    spread = texts * (total - texts) * hits * (total - hits) / total**3
    return np.divide((both - texts * hits / total) ** 2, spread, out=np.zeros(width), where=spread > 0)


def _fit_told(row, column, width, before, target, use, penalty):
    total = max(use.sum(), 1)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _scores(x, row, column, width, before)
        pull = use * (sigmoid(scores) - target) / total
        value = (use * (np.logaddexp(0, scores) - target * scores)).sum() / total
        slope = np.concatenate([np.bincount(column, pull[row], width), before.T @ pull, [pull.sum()]])
        weights = x.copy()
        weights[-1] = 0
        return value + penalty * (weights @ weights) / 2, slope + penalty * weights

    return minimise(loss, np.zeros(width + before.shape[1] + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> Chain:
    """Fit a chain on at most ``sample_rows`` labelled documents.

    The last category is the label ``toxic``.  The ones before it split toxic
    documents by the words of ``KINDS`` they contain.
    """
    sample = labelled_sample(docs, labels, {"toxic": F.col("toxic").cast("double")}, sample_rows)
    kinds = {
        kind: F.when(F.lower("text").rlike(rf"\b({'|'.join(words)})\b"), F.col("toxic")).otherwise(0.0)
        for kind, words in KINDS.items()
    }
    sample = sample.withColumns(kinds).toPandas().sort_values("doc_id")
    return fit_chain(sample["text"].tolist(),
                     {name: sample[name].to_numpy(float) for name in (*KINDS, "toxic")})


def judge_toxicity(docs: DataFrame, chain: Chain, least: float = 0.5) -> DataFrame:
    """``doc_id``, a probability per category (``p_<category>``) and ``toxic``.

    ``toxic`` tells whether the last category's probability reaches ``least``.
    Null and empty texts have no words and are judged by the models' constants.
    Repeated rows are judged alike.  Only ``doc_id`` and ``text`` are read.
    """
    names = [f"p_{category}" for category in chain.categories]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        traits = WordTraits(len(chain.words), set(np.flatnonzero(chain.words.any(axis=1)).tolist()))
        for batch in batches:
            sums = np.zeros((len(batch), len(names)))
            for i, text in enumerate(batch["text"]):
                sums[i] = chain.words[list(traits.of(text))].sum(axis=0)
            chances = chain.predict(sums)
            yield batch[["doc_id"]].assign(**{name: chances[:, k] for k, name in enumerate(names)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", "text").mapInPandas(
        score, ", ".join([f"doc_id {kind}", *[f"{name} double" for name in names]]))
    return judged.withColumn("toxic", F.col(names[-1]) >= least)

"""Quality rules: document statistics judged by gradient-boosted trees."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.learning import labelled_sample, sigmoid

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER = string.ascii_uppercase.encode()
NOT_PUNCTUATION = bytes(b for b in range(256) if b not in string.punctuation.encode())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics the trees see, and whether quality may only fall (-1) as they rise.
FEATURES = {
    "words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1,
    "repeated_words": -1, "upper_share": -1, "punctuation_per_word": 0, "distinct_words": 0,
    "doubled_words": -1,
}


def repeated_window_words(words: Sequence[bytes], width_log2: int = 3) -> int:
    """Words in windows of ``2**width_log2`` words that occur twice or more in the text.

    Windows double in width.  A window can only repeat where both its halves do,
    so each doubling looks at those places alone.
    """
    size = len(words)
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(number) == size:
        return 0
    code = np.fromiter(map(number.__getitem__, words), np.int64, size)
    again = np.bincount(code)[code] > 1
    span = 1
    for _ in range(width_log2):
        at = np.flatnonzero(again[:-span] & again[span:]) if size > span else again[:0]
        if not len(at):
            return 0
        pairs = code[at] * (size + 1) + code[at + span]
        _, same, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        code, again = np.zeros(size, np.int64), np.zeros(size, bool)
        code[at], again[at] = same, counts[same] > 1
        span *= 2
    starts = np.flatnonzero(again)
    covered = np.zeros(size + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + span, -1)
    return int((np.cumsum(covered) > 0).sum())


def distinct_share(words: Sequence[bytes], block: int = 500) -> float:
    """Mean share of distinct words over blocks of ``block`` words, so that long and short texts compare.

    The last block ends with the text and may overlap the one before.
    """
    last = max(len(words) - block, 0)
    starts = [min(start, last) for start in range(0, len(words), block)]
    parts = [words[start:start + block] for start in starts]
    return sum(len(set(part)) / len(part) for part in parts) / max(len(parts), 1)


def statistics(text: str | None) -> tuple[float, ...]:
    """The ``COUNTS`` and ``FEATURES`` of a whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    size = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_window_words(words) if size > 8 else 0
    each = max(size, 1)
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    upper = len(data) - len(data.translate(None, UPPER))
    punctuation = len(data.translate(None, NOT_PUNCTUATION))
    return (
        size, word_chars, symbols, dup_lines, repeats,
        min(size, 1000), word_chars / each, symbols / each, dup_lines / max(len(lines), 1),
        repeats / each, upper / max(len(data), 1), punctuation / each,
        distinct_share(words), doubled / each,
    )


@dataclass(frozen=True)
class FlatTrees:
    """A forest as arrays of nodes; a leaf's children are the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality; every row walks all trees at once."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            rises = rows[row, self.feature[at]] > self.threshold[at]
            at = np.where(rises, self.high[at], self.low[at])
        return sigmoid(self.start + self.value[at].sum(axis=1))


def fit_trees(rows: np.ndarray, good: np.ndarray, monotone: Sequence[int], trees: int = 40,
              depth: int = 3, rate: float = 0.2, bins: int = 48, smallest_leaf: float = 2.0,
              shrink: float = 1.0) -> FlatTrees:
    """Boost trees for the log-odds of ``good``.

    A split on a constrained feature must order its two sides the given way, and
    both subtrees stay on their side of the middle between them.  This makes the
    whole forest monotone in that feature.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows)
            else np.empty(0) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], axis=1)
    nodes: list[list[float]] = []
    roots = []
    score = np.full(len(rows), start)

    def grow(members: np.ndarray, level: int, floor: float, ceiling: float) -> int:
        own = len(nodes)
        slope, bend = gradient[members], curvature[members]
        value = _leaf(slope.sum(), bend.sum(), shrink, floor, ceiling)
        nodes.append([0, np.inf, own, own, rate * value])
        split = None
        if level < depth:
            split = _best_split(binned[members], slope, bend, monotone, bins, smallest_leaf,
                                shrink, floor, ceiling)
        if split is None:
            score[members] += rate * value
            return own
        feature, cut, left_value, right_value = split
        middle = (left_value + right_value) / 2
        sides = [(floor, ceiling), (floor, ceiling)]
        if monotone[feature] < 0:
            sides = [(middle, ceiling), (floor, middle)]
        elif monotone[feature] > 0:
            sides = [(floor, middle), (middle, ceiling)]
        rises = binned[members, feature] > cut
        low = grow(members[~rises], level + 1, *sides[0])
        high = grow(members[rises], level + 1, *sides[1])
        nodes[own] = [feature, cuts[feature][cut], low, high, 0.0]
        return own

    for _ in range(trees):
        chance = sigmoid(score)
        gradient, curvature = good - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    table = np.array(nodes, dtype=float)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return FlatTrees(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4],
                     np.array(roots), depth, start)


def _leaf(slope, bend, shrink, floor, ceiling):
    return np.clip(slope / (bend + shrink), floor, ceiling)


def _best_split(binned, slope, bend, monotone, bins, smallest_leaf, shrink, floor, ceiling):
    """The best allowed ``(feature, cut, left value, right value)``, or None."""
    best, found = 1e-6, None
    total_slope, total_bend = slope.sum(), bend.sum()
    whole = _gain(total_slope, total_bend, shrink, floor, ceiling)
    for feature in range(binned.shape[1]):
        left_slope = np.bincount(binned[:, feature], slope, bins).cumsum()[:-1]
        left_bend = np.bincount(binned[:, feature], bend, bins).cumsum()[:-1]
        right_slope, right_bend = total_slope - left_slope, total_bend - left_bend
        gain = (_gain(left_slope, left_bend, shrink, floor, ceiling)
                + _gain(right_slope, right_bend, shrink, floor, ceiling) - whole)
        left = _leaf(left_slope, left_bend, shrink, floor, ceiling)
        right = _leaf(right_slope, right_bend, shrink, floor, ceiling)
        allowed = (np.minimum(left_bend, right_bend) >= smallest_leaf) & (
            monotone[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found


def _gain(slope, bend, shrink, floor, ceiling):
    value = _leaf(slope, bend, shrink, floor, ceiling)
    return value * slope - value * value * (bend + shrink) / 2


def with_statistics(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``others`` and the ``COUNTS`` and ``FEATURES`` of every text."""
    names = [*COUNTS, *FEATURES]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([statistics(text) for text in batch["text"]], columns=names,
                                 index=batch.index)
            yield pd.concat([batch[["doc_id", *others]], found.astype(dict.fromkeys(COUNTS, "int64"))], axis=1)

    kept = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", *others))
    kinds = ", ".join([f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in FEATURES])
    return docs.select("doc_id", *others, "text").mapInPandas(read, f"{kept}, {kinds}")


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FlatTrees:
    """Trees fitted on at most ``sample_rows`` documents with a ``quality`` label of 0 or 1.

    Without any label the trees have no split and give every document 1/2.
    """
    sample = labelled_sample(docs, labels, {"good": F.col("quality").cast("double")}, sample_rows)
    rows = with_statistics(sample, "good").select("good", *FEATURES).toPandas()
    return fit_trees(rows[list(FEATURES)].to_numpy(float), rows["good"].to_numpy(float),
                     list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: FlatTrees, least: float = 0.3,
                  fewest_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """Every document's statistics, base rules and verdict.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed`` (fewer than
    ``fewest_words`` words, or over ``most_repeated`` of them in repeated
    windows), ``probability`` of good quality and ``kept``: the base rules hold
    and the probability is ``least`` or more.

    Null and empty texts have no words and fail the base rules.  Repeated rows
    each get a result.  Only ``doc_id`` and ``text`` are read.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = trees.probability(batch[list(FEATURES)].to_numpy(float))
            yield batch[["doc_id", *COUNTS]].assign(probability=chance)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    scored = with_statistics(docs).mapInPandas(score, f"doc_id {kind}, {counts}, probability double")
    failed = (F.col("n_words") < fewest_words) | (
        100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), "probability",
                         (~failed & (F.col("probability") >= least)).alias("kept"))

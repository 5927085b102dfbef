"""Hard negatives for contrastive training, by score bounds along a tree of anchors.

A hard negative of an anchor and a positive is a row of another label that scores
nearly as high with the anchor as the positive does.  Scores are inner products.
Those of one row with two anchors differ by no more than the distance of the
anchors times the row's norm.  So the anchors form a spanning tree of short edges,
and a row's score with an anchor bounds its scores with the anchors below.  Only
where the bounds reach the window that counts is the score itself computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import new_run_dir

# Whole numbers up to here, and their sums, are exact in 64-bit floats.
LARGEST_SCORE = 2.0**53
ROWS_AT_ONCE = 1024


class AnchorTree:
    """A spanning tree of anchors, each joined to the nearest one that was there before it."""

    def __init__(self, vectors: np.ndarray) -> None:
        size = len(vectors)
        self.vectors = vectors
        self.parents = np.zeros(size, np.int64)
        self.edges = np.full(size, np.inf)
        depths = np.zeros(size, np.int64)
        outside = np.ones(size, bool)
        place = 0
        for _ in range(size - 1):
            outside[place] = False
            distances = np.sqrt(((vectors - vectors[place]) ** 2).sum(axis=1))
            nearer = outside & (distances < self.edges)
            self.edges[nearer], self.parents[nearer] = distances[nearer], place
            place = int(np.where(outside, self.edges, np.inf).argmin())
            depths[place] = depths[self.parents[place]] + 1
        self.edges[0] = 0
        self.levels = [np.flatnonzero(depths == depth) for depth in range(depths.max(initial=-1) + 1)]

    def reaching(self, vectors: np.ndarray, least: np.ndarray, most: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, rows and scores of all pairs that score from ``least`` to ``most``.

        These are bounds for each anchor.
        """
        # A little more than the norm makes up for rounding.
        norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-7)
        low = np.full((len(self.vectors), len(vectors)), -np.inf)
        high = np.full_like(low, np.inf)
        found = []
        for level in self.levels:
            if level[0]:
                slack = self.edges[level, None] * norms
                low[level] = low[self.parents[level]] - slack
                high[level] = high[self.parents[level]] + slack
            near, rows = np.nonzero((high[level] >= least[level, None]) & (low[level] <= most[level, None]))
            anchors = level[near]
            if 8 * len(rows) > len(level) * len(vectors):
                scores = (self.vectors[level] @ vectors.T)[near, rows]
            else:
                scores = np.einsum("ij,ij->i", self.vectors[anchors], vectors[rows])
            low[anchors, rows] = high[anchors, rows] = scores
            inside = (scores >= least[anchors]) & (scores <= most[anchors])
            found.append((anchors[inside], rows[inside], scores[inside]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


class Best:
    """The best ``count`` rows for each key: highest scores, then smallest ids."""

    def __init__(self, keys: int, count: int) -> None:
        self.count = count
        self.rows = np.empty((3, 0))
        self.ids = np.empty(0, np.int64)
        #: What a row must score to be among the best of a key.
        self.least = np.full(keys, -np.inf)

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows; one that comes again counts once."""
        keys, scores = np.append(self.rows[0], keys), np.append(self.rows[1], scores)
        ids = np.append(self.ids, ids)
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (np.diff(keys) != 0) | (np.diff(scores) != 0) | (np.diff(ids) != 0)
        keys, scores, ids = keys[new], scores[new], ids[new]
        rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
        kept = rank < self.count
        self.rows, self.ids = np.stack([keys[kept], scores[kept]]), ids[kept]
        last = rank == self.count - 1
        self.least[keys[last].astype(np.int64)] = scores[last]

    def table(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.rows[0].astype(np.int64)), pa.array(self.rows[1].astype(np.int64)),
             pa.array(self.ids)], names=["key", "score", "id"])


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search(rows: DataFrame, keys: int, count: int,
           look: Callable[[Best, np.ndarray, np.ndarray, np.ndarray], None]) -> DataFrame:
    """The best ``count`` rows of all for each key: ``key``, ``rank`` (from 1), ``score``, ``id``.

    ``look`` adds what it finds in some rows, given as ids, labels and vectors, to
    the best that a task has seen so far.  Tasks hand on their best rows only.
    """
    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(keys, count)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                look(best, part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]))
        yield best.table()

    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(best_of_task, "key long, score long, id long").distinct()
    return found.select("key", F.row_number().over(order).alias("rank"), "score", "id").where(
        F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id: str = "vec_id", label: str = "label",
    vector: str = "embedding", positives: int = 5, negatives: int = 5, least_percent: int = 80,
    scale: int = 256, anchors_at_once: int = 2048,
) -> DataFrame:
    """The best rows of other labels that score nearly as high as an anchor's positives.

    Components are rounded down to multiples of ``1 / scale`` and counted in those,
    so scores are whole numbers.  Higher scores come first, then smaller ids.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    The negatives of each are the first ``negatives`` rows of other labels that
    score from ``least_percent`` percent of the positive's score up to all of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors without positives, and
    positives without negatives, have no rows; nor has an empty table.

    Rows without an id or a label, without a vector, or with a component that is
    null or not finite take no part.  A short vector is compared as if it went on
    with zeros.  Repeated rows count once.  Of anchors that share an id, one with
    the least label and vector counts.  Other columns aren't read.

    All rows are compared with ``anchors_at_once`` anchors at a time, which go to
    every executor.  Rows stay where they are, whatever their labels; only each
    task's best ones are shuffled.  Each block's result is written, so a lost
    executor costs no more than its tasks.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & finite)
    width = usable.agg(F.max(F.size(vector))).first()[0] or 0
    usable.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.concat(units, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector))).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    if (rows.agg(F.max(norm)).first()[0] or 0) >= LARGEST_SCORE:
        raise ValueError("the vectors are too long for exact scores; choose a smaller scale")

    anchors = rows.where("is_anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = -(-anchors.count() // anchors_at_once)
    block = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))
    result = "anchor_id long, positive_id long, rank int, negative_id long, " \
             "positive_score long, negative_score long"
    if not blocks or not width:
        return spark.createDataFrame([], result)
    for number in range(blocks):
        some = anchors.where(block == number).orderBy("id").toPandas()
        if len(some):
            negatives_of(rows, some, positives, negatives, least_percent).write.parquet(
                f"{folder}/negatives/block={number}")
    return spark.read.schema(result).parquet(f"{folder}/negatives/block=*")


def negatives_of(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int,
                 least_percent: int) -> DataFrame:
    """The result of :func:`mine_hard_negatives` for some anchors, over all rows."""
    spark = rows.sparkSession
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = np.stack(anchors["vector"].to_numpy())
    same_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    shared = spark.sparkContext.broadcast(
        (AnchorTree(vectors), {label: AnchorTree(vectors[places]) for label, places in same_label.items()}))

    def look_for_positives(best: Best, row_ids, row_labels, row_vectors) -> None:
        for label in np.intersect1d(row_labels, labels):
            places, members = same_label[label], np.flatnonzero(row_labels == label)
            at, near, scores = shared.value[1][label].reaching(
                row_vectors[members], best.least[places], np.full(len(places), np.inf))
            at, near = places[at], members[near]
            others = row_ids[near] != ids[at]
            best.add(at[others], scores[others], row_ids[near][others])

    found = search(rows, len(anchors), positives, look_for_positives).toPandas()
    # What each positive scores, by anchor and rank; NaN where there is none.
    most = np.full((len(anchors), positives), np.nan)
    most[found["key"], found["rank"] - 1] = found["score"]
    least = np.ceil(most * least_percent / 100 - 1e-6)

    def look_for_negatives(best: Best, row_ids, row_labels, row_vectors) -> None:
        enough = np.fmax(least, best.least.reshape(most.shape))
        window = (np.where(np.isnan(most), np.inf, enough).min(axis=1),
                  np.where(np.isnan(most), -np.inf, most).max(axis=1))
        at, near, scores = shared.value[0].reaching(row_vectors, *window)
        others = row_labels[near] != labels[at]
        at, near, scores = at[others], near[others], scores[others]
        pair, nth = np.nonzero((scores[:, None] >= enough[at]) & (scores[:, None] <= most[at])
                               & (100 * scores[:, None] >= least_percent * most[at]))
        best.add(at[pair] * positives + nth, scores[pair], row_ids[near[pair]])

    chosen = search(rows, len(anchors) * positives, negatives, look_for_negatives)
    pairs = spark.createDataFrame(pd.DataFrame({
        "key": found["key"] * positives + found["rank"] - 1, "anchor_id": ids[found["key"]],
        "positive_id": found["id"], "positive_score": found["score"]}),
        "key long, anchor_id long, positive_id long, positive_score long")
    return chosen.join(F.broadcast(pairs), "key").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

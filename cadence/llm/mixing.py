"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import work_dir

WORDS = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text (null: 0)."""
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words the mix should take of it.

    Sources in order of their code points, null last, weigh ``weights`` in turn
    and share ``total_share`` of all words.  A target stops at ``most_copies``
    times its source's size; the excess goes to the others by weight.

    Sources fill up in order of their limit per unit of weight.  A running sum
    tells for each what a unit gets if all before it are full; the first source
    that this doesn't fill sets the level for itself and those after it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so a single task orders them.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.select(
        "source", "source_size",
        F.element_at(turns, (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(most_copies)).alias("limit"))
    everything = Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = (total_share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    unit = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    shared = totals.withColumn("unit", unit)
    first_open = F.min(F.when(
        F.col("unit") * F.col("weight") < F.col("limit"),
        F.struct(F.col("limit") / F.col("weight"), "source", "unit"))).over(everything)
    level = first_open.getField("unit")
    return shared.select(
        "source", "source_size",
        F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most_copies: int,
            tolerance: float = 1e-6, most_steps: int = 60) -> DataFrame:
    """``source`` and ``tilt``, the multiplier of each source's word constraint.

    Among all copy rates between 0 and ``most_copies`` that meet the targets, the
    one of highest entropy is an exponential tilt by document size:
    ``rate = most_copies * sigmoid(tilt * size / mean size - log(most_copies - 1))``,
    which is 1 everywhere without a tilt.  The convex dual has one multiplier for
    each source.  Newton steps solve it for all sources at once; a step that
    leaves the bracket known so far halves the bracket instead.

    Documents of equal size have equal rates, so the steps run over a histogram
    of sizes.  A source without words, or whose target is its limit, needs none.
    """
    work_dir(sizes.sparkSession)
    histogram = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("docs"))
    state = targets.where((F.col("source_size") > 0)
                          & (F.col("target") < most_copies * F.col("source_size") * (1 - 1e-9)))
    means = sizes.groupBy("source").agg(F.avg("size").alias("mean"))
    state = state.join(means, state["source"].eqNullSafe(means["source"])).select(
        state["source"], "target", "mean", F.lit(0.0).alias("tilt"),
        F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"), F.lit(False).alias("done"))
    state, histogram = state.checkpoint(), histogram.checkpoint()
    for _ in range(most_steps):
        if state.where("not done").isEmpty():
            break
        state = _newton_step(state, histogram, most_copies, tolerance).checkpoint()
    return state.select("source", "tilt", "mean")


def _newton_step(state: DataFrame, histogram: DataFrame, most_copies: int,
                 tolerance: float) -> DataFrame:
    rows = histogram.withColumnRenamed("source", "of")
    rows = rows.join(state, rows["of"].eqNullSafe(state["source"]))
    relative = F.col("size") / F.col("mean")
    share = 1 / (1 + (most_copies - 1) * F.exp(-F.col("tilt") * relative))
    words = most_copies * F.col("docs") * F.col("size")
    kept = ("target", "mean", "tilt", "low", "high")
    sums = rows.groupBy("source").agg(
        F.sum(words * share).alias("taken"),
        F.sum(words * share * (1 - share) * relative).alias("slope"),
        *[F.first(name).alias(name) for name in kept])
    over = F.col("taken") > F.col("target")
    sums = sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
    sums = sums.withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
    step = F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))
    # Without a bracket on one side, a long step is cut to one that at most doubles.
    reach = 1 + F.abs("tilt")
    step = F.least(F.greatest(F.coalesce(step, F.col("tilt")), F.col("tilt") - reach),
                   F.col("tilt") + reach)
    inside = (step > F.col("low")) & (step < F.col("high"))
    done = F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target")
    return sums.select(
        "source", "target", "mean",
        F.when(done, F.col("tilt")).when(inside, step)
        .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high",
        done.alias("done"))


def round_rates(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for fractional rates, so that their words add up to the same.

    Largest documents first, each rate goes up or down, whichever keeps the words
    taken so far closer to the words due.  What remains in the end is at most
    about half of the smallest document.
    """
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
        due = rate + owed / size if size else rate
        count = min(max(math.floor(due + 0.5), math.floor(rate)), math.ceil(rate))
        owed += (rate - count) * size
        copies.append(count)
    return group.assign(copies=np.array(copies, dtype=np.int64)).drop(columns=["rate", "part"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                most_copies: int = 2, docs_per_part: int = 10_000) -> DataFrame:
    """How many copies of every document a mix with the given source weights takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the
    mix should take of the source), ``copies`` and ``taken`` (words it takes).

    A null text has size 0 and, like any document without words, one copy.  A
    null source is a source of its own, last in order.  Repeated rows are
    documents of their own.  Only ``doc_id``, ``source`` and ``text`` are read.

    Rates are rounded within parts of about ``docs_per_part`` documents of a
    source, dealt by a hash of their ids, so a large source is many tasks' work
    and reruns agree.
    """
    work_dir(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    targets = source_targets(sizes, weights, total_share, most_copies).checkpoint()
    tilts = balance(sizes, targets, most_copies).withColumnRenamed("source", "of")
    counts = sizes.groupBy(F.col("source").alias("counted")).agg(F.count("*").alias("docs"))
    sources = targets.join(tilts, targets["source"].eqNullSafe(tilts["of"]), "left")
    sources = sources.join(counts, sources["source"].eqNullSafe(counts["counted"])).select(
        F.col("source").alias("named"), "source_size", "target", "tilt", "mean",
        F.ceil(F.col("docs") / docs_per_part).alias("parts")).checkpoint()
    tilted = most_copies / (
        1 + (most_copies - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(tilted, F.lit(float(most_copies))))
    rated = sizes.join(sources, sizes["source"].eqNullSafe(sources["named"])).select(
        "doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
        F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")).alias("part"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("source", "part").applyInPandas(
        round_rates, f"doc_id {kind}, source string, size bigint, source_size bigint, "
                     "target double, copies bigint",
    ).select("doc_id", "size", "source_size", "target", "copies",
             (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the mix: each row as often as :func:`mix_sources` says, or not at all.

    Rows that share a ``doc_id`` and have equally many words share their copies evenly.
    """
    mixed = mix_sources(docs, **options).groupBy("doc_id", "size").agg(
        F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0").checkpoint()
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0))
    # As one column each, the two sides can't have a name in common.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), words.alias("words"))
    taken = rows.join(mixed.select(F.struct("*").alias("mix")), F.col("doc.doc_id").eqNullSafe(F.col("mix.doc_id"))
                      & (F.col("words") == F.col("mix.size")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select("doc.*")

"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.bit_signatures import fingerprint
from cadence.llm.components import connected
from cadence.session import work_dir


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(text, words_per_shingle) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "bits": np.array(bits, dtype=np.uint64).view(np.int64),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(read, f"doc_id {kind}, bits bigint")


def wildcard_variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every fingerprint under 64 keys, each a segment with one bit left out.

    The segments are so few that two fingerprints at most ``max_distance`` bits
    apart have one in which they differ by one bit or none.  They share the key
    that leaves this bit out.
    """
    segments = max_distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    layout = F.array(*[
        F.struct(
            F.lit(bit).alias("bit"),
            F.lit(start).alias("start"),
            F.lit(_signed((1 << stop) - (1 << start))).alias("segment"),
            F.lit(_signed((1 << stop) - (1 << start) - (1 << bit))).alias("others"),
        )
        for start, stop in zip(edges, edges[1:], strict=False) for bit in range(start, stop)
    ])
    return prints.select("bits", F.inline(layout)).select(
        "bits", "bit", "start", "segment", F.col("bits").bitwiseAND(F.col("others")).alias("part"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints at most ``max_distance`` bits apart."""
    variants = wildcard_variants(prints, max_distance)
    left, right = variants.alias("l"), variants.alias("r")
    apart = F.col("l.bits").bitwiseXOR(F.col("r.bits"))
    # Fingerprints with equal segments share all of its keys; they meet at the first.
    once = (apart.bitwiseAND(F.col("l.segment")) != 0) | (F.col("l.bit") == F.col("l.start"))
    return left.join(
        right,
        (F.col("l.bit") == F.col("r.bit")) & (F.col("l.part") == F.col("r.part"))
        & (F.col("l.bits") < F.col("r.bits")) & (F.bit_count(apart) <= max_distance) & once,
    ).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))


def near_copy_groups(docs: DataFrame, words_per_shingle: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """The near-copy group of every document.

    Two documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; a group is everything reachable over links.  Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the group's smallest ``doc_id``.

    Texts that are null, empty or without words share the fingerprint 0.
    Repeated rows give repeated result rows.  A null ``doc_id`` is never a
    ``component_id`` unless the whole group has none.  Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.

    Copies meet as one fingerprint before any join, so a text copied a million
    times adds as much to the join as a text that occurs once.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, words_per_shingle).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(near_links(classes.select("bits"), max_distance))
    roots = roots.withColumnRenamed("key", "bits")
    linked = classes.join(roots, "bits").checkpoint()
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("bits", "component_id")
    labels = classes.join(named, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return prints.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of every near-copy group, the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together; so do
    rows without one.
    """
    groups = near_copy_groups(docs, words_per_shingle, max_distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")

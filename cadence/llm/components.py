"""Connected components of links between keys, as Spark joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import work_dir


def connected(links: DataFrame) -> DataFrame:
    """The component of every key in ``links`` (columns ``a`` and ``b``).

    Returns ``key`` and ``root``, one of the component's own keys.  Links may
    repeat, run in either direction or join a key to itself; those with a null
    end are ignored.

    Every round unites each key with the neighbour that a hash puts first and
    then keeps only the links between different unions.  The hash makes the
    links shrink by a constant share a round, also along chains.
    Every table is checkpointed, so the joins read stored tables and adaptive
    execution can split the one key that has most of the links.
    """
    work_dir(links.sparkSession)
    rest = _between(links).checkpoint()
    rounds = []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("key")).agg(F.min(_order("b")).alias("first"))
        step = first.select(
            "key", F.least("first", _order("key")).getField("key").alias("root")).checkpoint()
        rounds.append(step)
        ends = rest.join(step.select(F.col("key").alias("a"), F.col("root").alias("from")), "a")
        ends = ends.join(step.select(F.col("key").alias("b"), F.col("root").alias("to")), "b")
        rest = _between(ends.select(F.col("from").alias("a"), F.col("to").alias("b"))).checkpoint()
    if not rounds:
        return rest.select(F.col("a").alias("key"), F.col("b").alias("root"))
    roots = rounds[0]
    for step in rounds[1:]:
        later = step.select(F.col("key").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select(
            "key", F.coalesce("next", "root").alias("root"))
    return roots


def _order(key: str) -> Column:
    return F.struct(F.xxhash64(key).alias("hash"), F.col(key).alias("key"))


def _between(links: DataFrame) -> DataFrame:
    """Links between different keys, each once."""
    return links.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

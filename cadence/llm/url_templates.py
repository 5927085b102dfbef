"""URL filters: fixed rules, then a tree of path templates judged by labelled pages."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import new_run_dir

# Shares of bad pages by which branches are told apart.
LEVELS = np.array([0.02, 0.2, 0.5, 0.8, 0.98])


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else null."""
    longest_last = sorted(rules, key=lambda rule: len(rule.host + rule.path))

    def choose(other: Column, rule: Rule) -> Column:
        fits = (F.concat(F.lit("."), F.col(host)).endswith("." + rule.host)
                & F.col(path).startswith(rule.path))
        return F.when(fits, F.struct(
            F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"),
        )).otherwise(other)

    nothing = F.lit(None).cast("struct<name:string,verdict:string>")
    return reduce(choose, longest_last, nothing)


def path_templates(pages: DataFrame, folder: str, fewest: int = 5) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) and the ``template`` of each path.

    A segment stays as it is if at least ``fewest`` pages of its host have it at
    its place in the path; others, such as numbers and titles, become ``*``.
    Neighbouring wildcards become one.
    """
    segments = F.filter(F.split("path", "/"), lambda part: part != "")
    places = pages.withColumn("_row", F.monotonically_increasing_id()).select(
        "*", F.posexplode_outer(segments).alias("_at", "_segment"))
    places.where("_at is not null").groupBy("host", "_at", "_segment").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= fewest).select(
        "host", "_at", "_segment", F.lit(True).alias("_fixed")).write.parquet(f"{folder}/fixed")
    fixed = pages.sparkSession.read.parquet(f"{folder}/fixed")
    general = places.join(fixed, ["host", "_at", "_segment"], "left").withColumn(
        "_part", F.when(F.col("_fixed"), F.col("_segment")).when(F.col("_at").isNotNull(), "*"))
    parts = general.groupBy("_row", *pages.columns).agg(
        F.sort_array(F.collect_list(F.struct("_at", "_part"))).getField("_part").alias("_parts"))
    single = F.filter("_parts", lambda part, at: (part != "*") | (at == 0) | (
        F.get("_parts", at - 1) != "*"))
    return parts.select(*pages.columns, F.concat_ws("/", single).alias("template"))


def level_shares(labelled: np.ndarray, bad: np.ndarray, branches: np.ndarray,
                 steps: int = 30) -> np.ndarray:
    """How branches that lie side by side spread over ``LEVELS`` of bad pages.

    ``branches`` of them have ``bad`` bad pages among ``labelled``.  Expectation
    maximisation tells real differences from chance: branches with one share in
    common end up on one level, however many have a few bad pages more.
    """
    chances = np.exp(np.outer(bad, np.log(LEVELS)) + np.outer(labelled - bad, np.log1p(-LEVELS)))
    shares = np.full(len(LEVELS), 1 / len(LEVELS))
    for _ in range(steps):
        members = chances * shares
        shares = branches @ (members / members.sum(axis=1, keepdims=True)) / branches.sum()
    return shares


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def spread_over_levels(labelled: pd.Series, bad: pd.Series, branches: pd.Series) -> pd.Series:
    return pd.Series([level_shares(*map(np.asarray, row))
                      for row in zip(labelled, bad, branches, strict=True)], dtype=object)


def likeliest_level() -> Column:
    """The level that fits a branch's labelled pages best, given its siblings' ``shares``.

    Of levels that fit equally well, the one with fewer bad pages wins.
    """
    fits = F.array(*[
        F.round(F.log(F.greatest(F.get("shares", F.lit(at)), F.lit(1e-30))) + F.col("bad") * math.log(level)
                + (F.col("labelled") - F.col("bad")) * math.log1p(-level), 6)
        for at, level in enumerate(LEVELS)])
    return F.array_position(fits, F.array_max(fits))


def merge_alike(branches: DataFrame, most: int = 32) -> DataFrame:
    """Every branch with the labelled and bad pages of all siblings on its level.

    Siblings are counted by their labelled and bad pages before they meet.  For
    that count alone, more than ``most`` labelled pages are scaled down to
    ``most``, so a parent has some hundred counts whatever its size.
    """
    parent = ["host", "depth", "parent"]
    scale = F.least(F.lit(1.0), most / F.greatest("labelled", F.lit(1)))
    kinds = branches.groupBy(
        *parent, F.round(F.col("labelled") * scale).alias("some"),
        F.round(F.col("bad") * scale).alias("some_bad")).agg(F.count("*").alias("branches"))
    listed = kinds.groupBy(parent).agg(
        F.sort_array(F.collect_list(F.struct("some", "some_bad", "branches"))).alias("kinds"))
    shares = listed.select(*parent, spread_over_levels(
        "kinds.some", "kinds.some_bad", "kinds.branches").alias("shares"))
    levelled = branches.join(shares, parent).withColumn("level", likeliest_level())
    merged = levelled.groupBy(*parent, "level").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    return levelled.select(*parent, "branch", "level").join(merged, [*parent, "level"])


def template_purity(templated: DataFrame, folder: str, weight: float = 10.0) -> DataFrame:
    """The smoothed share of bad pages for every ``host`` and ``template``.

    ``bad`` is 1 or 0 for labelled pages and null for others.  The templates of a
    host form a tree, in which branches of one parent with like shares of bad
    pages are merged.  The share starts from the pages of all other hosts.  On
    the way down to the template, each merged branch adds its pages outside the
    next one, smoothed as if ``weight`` more pages had the share so far.  Every
    page thus counts once for a template.
    """
    spark = templated.sparkSession
    leaves = templated.groupBy("host", "template").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # An empty last part sets pages that end at a branch apart from those below it.
    parts = F.split(F.concat("template", F.lit("/")), "/")

    def first_parts(size: Column) -> Column:
        return F.concat_ws("/", F.slice(parts, F.lit(1), size))

    steps = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda size: F.struct(
        size.alias("depth"), first_parts(F.greatest(size - 1, F.lit(0))).alias("parent"),
        first_parts(size).alias("branch")))
    leaves.select("*", F.inline(steps)).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    paths.groupBy("host", "depth", "parent", "branch").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).write.parquet(
        f"{folder}/branches")
    merged = merge_alike(spark.read.parquet(f"{folder}/branches"))
    chains = paths.select("host", "template", "depth", "branch").join(
        merged.select("host", "depth", "branch", "labelled", "bad"), ["host", "depth", "branch"],
    ).groupBy("host", "template").agg(
        F.sort_array(F.collect_list(F.struct("depth", "labelled", "bad"))).alias("chain"))

    def outside_next(name: str) -> Column:
        counts = F.col("chain").getField(name)
        return F.transform(counts, lambda count, at: count - F.coalesce(F.get(counts, at + 1), F.lit(0)))

    host = F.get("chain", F.lit(0))
    others = (F.col("all_bad") - host["bad"] + 1) / (F.col("all_labelled") - host["labelled"] + 2)
    purity = F.aggregate(
        F.arrays_zip(outside_next("labelled").alias("labelled"), outside_next("bad").alias("bad")),
        others, lambda share, own: (own["bad"] + weight * share) / (own["labelled"] + weight))
    totals = leaves.agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    # One row with two numbers joins every template.
    return chains.join(F.broadcast(totals)).select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], bad: Column,
               most_bad: float = 0.5) -> DataFrame:
    """The verdict on every page's url.

    ``bad`` labels pages with 1 or 0, null where nothing is known.  Returns
    ``page_id``, ``host``, ``path``, ``template``, ``rule``, ``purity`` (the
    smoothed share of bad pages in the template) and ``verdict``: the longest
    fitting rule's, else ``block`` for templates with a share over ``most_bad``
    and ``allow`` for others.

    A null url and one without ``://`` have an empty host and path, as a host of
    their own.  Repeated rows each get a verdict and each count.
    """
    folder = new_run_dir(pages.sparkSession, "url-templates")
    located = pages.select("page_id", url_host().alias("host"), url_path().alias("path"),
                           bad.cast("long").alias("bad"))
    located.write.parquet(f"{folder}/located")
    located = pages.sparkSession.read.parquet(f"{folder}/located")
    path_templates(located, folder).write.parquet(f"{folder}/templated")
    templated = pages.sparkSession.read.parquet(f"{folder}/templated")
    template_purity(templated, folder).write.parquet(f"{folder}/purity")
    purity = pages.sparkSession.read.parquet(f"{folder}/purity")
    judged = templated.join(purity, ["host", "template"]).withColumn("_rule", matching_rule(rules))
    return judged.select(
        "page_id", "host", "path", "template", F.col("_rule.name").alias("rule"), "purity",
        F.coalesce("_rule.verdict", F.when(F.col("purity") > most_bad, "block").otherwise("allow"))
        .alias("verdict"))

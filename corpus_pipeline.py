"""From raw documents to a mixed, encoded training corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import digest_index, graded_quality, jobs, mixing, near_copies, tokens
from cadence.session import new_run_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = graded_quality.fit_grades(docs, jobs.read(spark, sf_dir, "labels"))
    return graded_quality.drop_poor(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    path = new_run_dir(spark, "digest-index")
    index = digest_index.DigestIndex(spark, path, digest_index.buckets_for(docs))
    return digest_index.drop_exact_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids, with the text that the ids decode to."""
    return tokens.encode_and_decode(docs.select("doc_id", "source", "text"), jobs.rank_file()).select(
        "doc_id", "source", tokens.token_count().alias("n_tokens"), "ids",
        F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

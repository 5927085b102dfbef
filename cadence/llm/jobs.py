"""Corpus jobs over the tables ``documents``, ``labels`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (
    alignment,
    boosted_rules,
    digest_index,
    fuzzy_lines,
    graded_quality,
    mixing,
    near_copies,
    sentence_pieces,
    tokens,
    toxicity,
    url_templates,
)
from cadence.session import new_run_dir

URL_RULES = (
    url_templates.Rule("block", "net"),
    url_templates.Rule("allow", "example.net", "/en/"),
    url_templates.Rule("block", "example.com", "/de/"),
    url_templates.Rule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    """The multilingual merge ranks."""
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, base rules and the boosted trees' verdict for every document."""
    docs = read(spark, folder, "documents")
    trees = boosted_rules.fit_rules(docs, read(spark, folder, "labels"))
    return boosted_rules.judge_quality(docs, trees)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, tail probability and selection for every document."""
    docs = read(spark, folder, "documents")
    model = graded_quality.fit_grades(docs, read(spark, folder, "labels"))
    return graded_quality.grade_documents(docs, model).select(
        "doc_id", "expected_grade", "chance", "accepted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix with source weights 3, 1 and 2 in turn takes of every document."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    docs = read(spark, folder, "documents").select("text")
    return tokens.length_histogram(tokens.count_tokens(docs, rank_file()).select("n_tokens"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a new digest index keeps, and which of them stand for the rest."""
    docs = read(spark, folder, "documents")
    path = new_run_dir(spark, "digest-index")
    return digest_index.DigestIndex(spark, path, digest_index.buckets_for(docs)).add(docs)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return tokens.encode_and_decode(docs, rank_file()).select(
        "doc_id", tokens.token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url.

    Pages with a run of three equal symbols for every 400 characters or fewer
    are known to be bad.
    """
    pages = read(spark, folder, "pages")
    runs = F.regexp_count("html", F.lit(r"([#*$%])\1\1"))
    return url_templates.judge_urls(pages, URL_RULES, 400 * runs > F.char_length("html"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity categories of every document."""
    docs = read(spark, folder, "documents")
    return toxicity.judge_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, folder, "labels")))


def near_equal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that nearly repeat a line kept elsewhere."""
    return fuzzy_lines.near_equal_lines(read(spark, folder, "documents"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_and_decode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level BPE tokens and SentencePiece tokens of every document correspond."""
    return alignment.align_documents(
        read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"))

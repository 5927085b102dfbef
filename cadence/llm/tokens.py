"""Token ids, decoded texts and token counts of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructField, StructType

from cadence.llm.byte_pairs import share_ranks, shared_encoder
from cadence.session import work_dir


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids``, the BPE ids of each whole text.

    Ids are packed as little-endian unsigned 32-bit integers.  A null text is
    encoded like an empty one, to no ids.  Special tokens' strings are ordinary
    text.  ``ids`` replaces a column of that name; rows keep their other columns.
    """
    name = share_ranks(docs.sparkSession, ranks_path)

    @pandas_udf("binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            encoder = shared_encoder(name)
            yield pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

    return docs.withColumn("ids", encode("text"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``ids`` stand for."""
    name = share_ranks(encoded.sparkSession, ranks_path)

    @pandas_udf("binary")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in parts:
            yield pd.Series([shared_encoder(name).decode(row or b"") for row in ids], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, ranks_path: str, rows_at_once: int = 64) -> DataFrame:
    """``docs`` with the ``ids`` of each whole text and the ``decoded`` bytes they stand for.

    The columns are those of :func:`encode_documents` and :func:`decode_documents`.
    Both are made in one Python worker a task, where the two functions in a row
    need two, each with its own copy of the merge ranks.  The worker sends its
    results on after every ``rows_at_once`` rows, so it never holds those of a
    whole Arrow batch.
    """
    name = share_ranks(docs.sparkSession, ranks_path)
    docs = docs.drop("ids", "decoded")
    schema = StructType([*docs.schema, StructField("ids", BinaryType()),
                         StructField("decoded", BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = shared_encoder(name)
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                decoded = [encoder.decode(row) for row in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=[*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(convert, schema)


def token_count(packed: str = "ids") -> Column:
    return (F.octet_length(packed) / 4).cast("long")


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the encoded length of each whole text (null: 0)."""
    name = share_ranks(docs.sparkSession, ranks_path)

    @pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            encoder = shared_encoder(name)
            yield pd.Series([len(encoder.encode(text or "")) // 4 for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def length_histogram(counted: DataFrame, lengths_per_block: int = 1024) -> DataFrame:
    """The exact histogram of ``n_tokens``, with what it says about every context limit.

    One row per length that occurs:

    * ``context``: the length, read as a context limit
    * ``documents``, ``tokens``: documents of just this length, and their tokens
    * ``documents_over``, ``tokens_over``: the same for all longer documents
    * ``truncated_tokens``: tokens left when every document is cut at the limit
    * ``quantile``: the share of documents that fit within the limit

    For a limit between two lengths, take the row below it: ``truncated_tokens``
    grows by ``documents_over`` a token.  An empty table gives no rows.

    Documents are counted by length before the shuffle.  Sums over longer lengths
    add up blocks of lengths first, so no task sorts the whole histogram.
    """
    work_dir(counted.sparkSession)
    # Kept on shared storage, so that texts are encoded once for both uses below.
    lengths = counted.groupBy(F.col("n_tokens").alias("context")).agg(
        F.count("*").alias("documents")).select(
        "context", "documents", (F.col("context") * F.col("documents")).alias("tokens"),
        F.floor(F.col("context") / lengths_per_block).alias("block")).checkpoint()
    blocks = lengths.groupBy("block").agg(
        F.sum("documents").alias("docs"), F.sum("tokens").alias("words"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block", F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("words").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("words").over(everything).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("context")).rowsBetween(
        Window.unboundedPreceding, -1)
    over = lengths.join(blocks, "block").select(
        "context", "documents", "tokens", "all_docs", "all_tokens",
        (F.col("docs_above") + F.coalesce(F.sum("documents").over(inside), F.lit(0))).alias("documents_over"),
        (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("tokens_over"))
    return over.select(
        "context", "documents", "tokens", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over")
         + F.col("context") * F.col("documents_over")).alias("truncated_tokens"),
        (1 - F.col("documents_over") / F.col("all_docs")).alias("quantile"))

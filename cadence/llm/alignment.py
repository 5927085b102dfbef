"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Where a token of each tokenizer ends at the same byte, a text can be cut.  The
tokens between two cuts form a group, and all tokens of one side are linked to all
of the other.  The number of documents that hold a link tells how common it is.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cadence.session import new_run_dir

# Up to this many different links are sent to every executor, about 40 bytes each.
MOST_BROADCAST_LINKS = 4_000_000

ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
    T.StructField("n_groups", T.LongType()), T.StructField("n_links", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("links_a", T.ArrayType(T.IntegerType())),
    T.StructField("links_b", T.ArrayType(T.IntegerType())),
    T.StructField("times", T.ArrayType(T.LongType())),
])


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {
        chr(0x100 + place): value for place, value in enumerate(others)}


class Aligner(dict):
    """Aligns a byte-level BPE tokenizer (a) with a SentencePiece model (b).

    As a dict it maps words to their packed ids of both sides, or to None if the
    tokens of one side don't spell the word.  Both tokenizers start anew at a space
    after another character, so words don't affect each other.  It starts afresh
    when it holds ``most_kept`` words, so its memory stays bounded.
    """

    # No cut after what either tokenizer may take for white space, nor before a last space.
    words = re.compile(r"(?<=\S)(?= .)", re.DOTALL).split

    def __init__(self, file_a: str, file_b: str, most_kept: int = 400_000) -> None:
        super().__init__()
        self.most_kept = most_kept
        self.a = Tokenizer.from_file(file_a)
        if not isinstance(self.a.pre_tokenizer, ByteLevel) or self.a.normalizer:
            raise ValueError("the first tokenizer must be a byte-level one that leaves texts unchanged")
        self.a.encode_special_tokens = True
        values = byte_level_values()
        tokens = sorted((number, token) for token, number in self.a.get_vocab().items())
        self.bytes_a = [bytes([values[char] for char in token if char in values]) for _, token in tokens]
        self.b = SentencePieceProcessor(model_file=file_b)
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.lengths_a, self.lengths_b = (
            np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        self.written = [f"{number}{mark}" for number in range(max(len(self.bytes_a), len(self.bytes_b)))
                        for mark in ",|;"]

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, which start with a space, in one call of each tokenizer."""
        encoded_a = self.a.encode_batch_fast(words, add_special_tokens=False)
        encoded_b = self.b.encode([word[1:] for word in words], num_threads=1)
        for word, side_a, b in zip(words, encoded_a, encoded_b, strict=True):
            a, spelt = side_a.ids, word.encode()
            self[word] = (
                (pack(f"<{len(a)}i", *a), pack(f"<{len(b)}i", *b))
                if b"".join(map(self.bytes_a.__getitem__, a)) == spelt
                and b"".join(map(self.bytes_b.__getitem__, b)) == spelt else None)

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """The columns of ``ALIGNED`` for each text."""
        split = [self.words(" " + text) if text else [] for text in texts]
        missing = {word for words in split for word in words if word not in self}
        if len(self) + len(missing) > self.most_kept:
            self.clear()
            missing = {word for words in split for word in words}
        self.learn(list(missing))
        for words in split:
            found = list(map(self.__getitem__, words))
            if found and None not in found:
                yield self.align(*(np.frombuffer(b"".join(side), "<i4") for side in zip(*found, strict=True)))
            else:
                yield 0, 0, 0, 0, "", [], [], []

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple:
        """The columns of ``ALIGNED`` for the ids that both sides give one text."""
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        last_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        last_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        until_a, until_b = np.cumsum(sizes_a), np.cumsum(sizes_b)

        # Each group's tokens of the first side stand before those of the second.
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + (until_b - sizes_b)[group_a]] = 3 * a + last_a
        marks[np.arange(len(b)) + until_a[group_b]] = 3 * b + 2 * last_b
        groups = "".join(map(self.written.__getitem__, marks.tolist()))[:-1]

        per_group = sizes_a * sizes_b
        short = (per_group <= 4096)[group_a]
        partners = sizes_b[group_a[short]]
        nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        theirs = b[np.repeat((until_b - sizes_b)[group_a[short]], partners) + nth]
        links, times = np.unique(np.repeat(a[short].astype(np.int64), partners) << 32 | theirs,
                                 return_counts=True)
        if not short.all():
            links, times = add_long_groups(links, times, [
                (a[group_a == group], b[group_b == group]) for group in np.flatnonzero(per_group > 4096)])
        return (len(a), len(b), len(per_group), int(per_group.sum()), groups,
                (links >> 32).astype(np.int32), (links & 0xFFFFFFFF).astype(np.int32), times)


def add_long_groups(links: np.ndarray, times: np.ndarray,
                    groups: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links and how often each occurs, with those of ``groups`` of many but few different tokens."""
    total = Counter(dict(zip(links.tolist(), times.tolist(), strict=True)))
    for ours, theirs in groups:
        often_a, often_b = Counter(ours.tolist()), Counter(theirs.tolist())
        for i, x in often_a.items():
            for j, y in often_b.items():
                total[i << 32 | j] += x * y
    return np.array(list(total), np.int64), np.array(list(total.values()), np.int64)


@cache
def shared_aligner(name_a: str, name_b: str) -> Aligner:
    """The aligner of two shared files, kept by each Python worker between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(SparkFiles.get(name_a), SparkFiles.get(name_b))


def align_texts(texts: DataFrame, file_a: str, file_b: str, rows_at_once: int = 32) -> DataFrame:
    """``texts`` with the alignment of each row's whole ``text``.

    A space goes before the text, as the second tokenizer adds one.  New columns:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of either side, groups, links
    * ``groups``: ids of both sides, as in ``a1,a2|b1;a3|b2,b3``
    * ``links_a``, ``links_b``, ``times``: the different links and how often each occurs

    Texts that are null or empty, or that one tokenizer can't spell, have no tokens.
    """
    context = texts.sparkSession.sparkContext
    for path in (file_a, file_b):
        context.addFile(path)
    names = os.path.basename(file_a), os.path.basename(file_b)
    texts = texts.drop(*ALIGNED.names)
    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                                pa.list_(pa.int64())]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aligner = shared_aligner(*names)
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                columns = zip(*aligner.texts(part["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                    names=[*part.schema.names, *ALIGNED.names])

    return texts.mapInArrow(convert, T.StructType([*texts.schema, *ALIGNED]))


def align_documents(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``file_a`` is a byte-level BPE tokenizer's JSON file, ``file_b`` a SentencePiece
    model.  Returns one row for every input row: ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` of :func:`align_texts`, and

    * ``n_best``: links that are the most common ones of their first token
    * ``count_sum``: the sum, over links, of how many documents hold the same one
    * ``groups_sha256``: the digest of ``groups``, '' without tokens

    Texts that are null or empty, or that one tokenizer can't spell, have zeros.
    Repeated rows count as documents of their own.  Other columns aren't read.

    Equal texts meet as one in a shuffle by full text, so each is encoded and
    aligned once and counts with its number of copies.  Results go back to the
    documents by the text's digest.  Links are counted within each task before they
    are shuffled.  The counts are sent to every executor only while there are few
    enough; beyond that, they are joined by a shuffle.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored("texts", align_texts(texts, file_a, file_b).select(
        F.monotonically_increasing_id().alias("text_id"), F.sha2("text", 256).alias("digest"), "copies",
        "n_a", "n_b", "n_groups", "n_links", "links_a", "links_b", "times",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")))
    link = F.explode(F.arrays_zip("links_a", "links_b", "times")).alias("link")

    counts = aligned.select("copies", link).groupBy("link.links_a", "link.links_b").agg(
        F.sum("copies").alias("documents"))
    # A token has at most as many links as the other vocabulary has tokens.
    most = F.max("documents").over(Window.partitionBy("links_a"))
    counts = stored("counts", counts.withColumn("is_best", F.col("documents") == most))
    if counts.count() <= MOST_BROADCAST_LINKS:
        counts = F.broadcast(counts)

    measures = aligned.select("text_id", link).select("text_id", "link.*").join(
        counts, ["links_a", "links_b"]).groupBy("text_id").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    results = stored("results", aligned.join(measures, "text_id", "left").select(
        "digest", *numbers, "groups_sha256"))
    rows = stored("rows", docs.select("doc_id", F.sha2("text", 256).alias("digest")))
    return rows.join(results, "digest", "left").select(
        "doc_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))

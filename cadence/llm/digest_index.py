"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from hashlib import md5
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import new_run_dir


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text without its ASCII white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def buckets_for(docs: DataFrame, texts_per_bucket: int = 4_000_000) -> int:
    """A number of buckets for an index that starts with ``docs`` and may grow tenfold."""
    return max(64, -(-10 * docs.count() // texts_per_bucket))


class DigestIndex:
    """Digests of every text seen so far, bucketed and sorted by digest.

    The index is a Parquet table at ``path`` on shared storage.  A later session
    that names the same path and bucket count goes on with it.  New batches meet
    it in a sort-merge anti-join: the index is read bucket by bucket without a
    shuffle, only the new digests move.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.table = f"digests_{md5(f'{self.path} {buckets}'.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{self.path}'")

    def read(self) -> DataFrame:
        """``digest``, ``keep_id``, the document that stayed, and the ``batch`` it came with."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Deduplicate ``docs`` against the index and itself, and append what is new.

        A job that may stop before it has saved the result names its ``batch``.  When
        it adds the same documents under that name again, they have the same
        verdicts and the index grows no further.

        Returns one row for every input row: ``doc_id``, ``keep_id`` (the document
        that stays), ``group_size`` (rows of this batch with the same text),
        ``kept`` and ``text_sha256``.

        Of equal texts in a batch, the one with most characters in its original
        form stays, then the smallest ``doc_id``, a null one last.  A text that
        the index already holds stays with the document it came with.  Rows equal
        in ``doc_id`` and text are one document and have one verdict.  An empty
        batch appends nothing.  Columns other than ``doc_id`` and ``text`` are
        not read.

        Each text is read once and cut down to its digest.  Copies are counted
        before the shuffle.  The last join reads two stored tables, so adaptive
        execution can split a text that holds a large share of all rows.
        """
        run, batch = new_run_dir(self.spark, "digests"), batch or uuid4().hex
        docs.select(
            "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("length"),
            text_digest().alias("digest"),
        ).write.parquet(f"{run}/rows")
        rows = self.spark.read.parquet(f"{run}/rows")
        best = F.struct((-F.col("length")).alias("less"), F.col("doc_id").isNull().alias("unnamed"),
                        F.col("doc_id").alias("doc_id"))
        rows.groupBy("digest").agg(
            F.min(best).getField("doc_id").alias("best_id"), F.count("*").alias("group_size"),
        ).write.parquet(f"{run}/texts")
        texts = self.spark.read.parquet(f"{run}/texts")

        known = self.read()
        known.join(texts.hint("merge"), "digest", "left_semi").write.parquet(f"{run}/known")
        seen = self.spark.read.parquet(f"{run}/known").where(F.col("batch") != batch).select(
            "digest", F.col("keep_id").alias("seen_id"), F.lit(True).alias("seen"))
        fresh = texts.join(known.hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("best_id").cast("bigint").alias("keep_id"), F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest")
         .write.bucketBy(self.buckets, "digest").sortBy("digest")
         .format("parquet").mode("append").saveAsTable(self.table))

        texts.join(seen, "digest", "left").select(
            "digest", "group_size", F.coalesce("seen", F.lit(False)).alias("seen"),
            F.when(F.col("seen"), F.col("seen_id")).otherwise(F.col("best_id")).alias("keep_id"),
        ).write.parquet(f"{run}/verdicts")
        verdicts = self.spark.read.parquet(f"{run}/verdicts")
        return rows.join(verdicts, "digest").select(
            "doc_id", "keep_id", "group_size",
            (~F.col("seen") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """``docs`` without texts that the index holds or that occur again in ``docs``.

    Of rows equal in ``doc_id`` and text one stays.  ``batch`` is that of ``index.add``.
    """
    kept = index.add(docs, batch).where("kept").groupBy("doc_id", "text_sha256").agg(
        F.count("*").alias("rows")).checkpoint()
    named = docs.withColumn("_digest", text_digest())

    def matching(wanted: DataFrame) -> DataFrame:
        wanted = wanted.select(F.col("doc_id").alias("_id"), "text_sha256")
        return named.join(
            wanted, named["doc_id"].eqNullSafe(wanted["_id"])
            & (named["_digest"] == wanted["text_sha256"]), "left_semi")

    single, repeated = kept.where("rows = 1"), kept.where("rows > 1")
    result = matching(single)
    if not repeated.isEmpty():
        result = result.unionByName(matching(repeated).dropDuplicates(["doc_id", "_digest"]))
    return result.drop("_digest")

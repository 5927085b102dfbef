"""Near-equal lines across documents, by MinHash over character shingles.

Everything here is DataFrame functions: texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected
from cadence.session import new_run_dir

# Up to this many candidate lines (8 bytes each) are sent to every executor.
MOST_BROADCAST_ROWS = 4_000_000


def shingle_hashes(line: str, size: int = 5) -> Column:
    """Different hashes of the ``size`` characters from each character of a line on, up to its last one.

    In UTF-32 every character has four bytes, so a shingle is cut out without
    reading the line up to it.
    """
    width = 4 * size

    def hashes(code: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(code) - (width - 1), F.lit(4))
        none = F.array_repeat(F.lit(0).cast("long"), 0)
        return F.when(F.length(code) >= width, F.transform(
            starts, lambda at: F.xxhash64(F.substring(code, at, F.lit(width))))).otherwise(none)

    # As the element of an array, the line is encoded once and not again for each shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-32")), hashes)))


def bitmap(shingles: str, words: int = 4) -> Column:
    """A set of hashes as ``words`` 64-bit numbers: each hash sets one bit."""
    def word(number: int) -> Column:
        bits = F.transform(
            F.filter(shingles, lambda value: F.pmod(value, F.lit(words)) == number),
            lambda value: F.call_function("shiftleft", F.lit(1).cast("long"),
                                          F.shiftright(value, 8).bitwiseAND(63).cast("int")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, bit: all_bits.bitwiseOR(bit))

    return F.array(*[word(number) for number in range(words)])


def may_be_similar(a: str, b: str, least: float, words: int = 4) -> Column:
    """False only for sets that can't reach a Jaccard similarity of ``least``.

    Two sets differ in at least as many hashes as their bitmaps differ in bits,
    and they share no more than the smaller one has.
    """
    apart = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
                for i in range(words))
    smaller, larger = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (smaller >= least * larger - 1e-6) & (
        apart * (1 + least) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (1 - least) + 1e-6)


def band_keys(hashes: str, bands_log2: int = 4, rows: int = 5) -> Column:
    """Keys that lines with much the same sorted shingle ``hashes`` are likely to share.

    The range of hashes has ``2**bands_log2`` equal parts.  In each that has
    hashes, the key is made of the ``rows`` hashes from its first one on, going
    round at the end.  Like ``rows`` MinHashes, they agree between two lines with
    a chance of their similarity to the power of ``rows``.
    """
    column = F.col(hashes)

    def key(value: Column, at: Column) -> Column:
        part = F.shiftright(value, 64 - bands_log2)
        before = F.shiftright(F.get(column, at - 1), 64 - bands_log2)
        following = [F.get(column, F.pmod(at + i, F.size(column))) for i in range(1, rows)]
        return F.when((at == 0) | (part != before), F.xxhash64(value, *following))

    return F.filter(F.transform(column, key), lambda value: value.isNotNull())


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` and ``line_id`` of all lines.

    Lines of white space alone, such as the rest of a ``\\r\\n``, have no
    ``line_id``.  A null text is one line that is null.
    """
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line_id", F.when(F.col("line").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("line")))


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` whose lines have a Jaccard similarity of ``least``.

    ``pairs`` has ``a``, ``b`` and ``sizes``, the sum of their numbers of shingles.
    Lines are joined as text, an eighth of the size of their hashes.
    """
    left = texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b"))
    common = F.size(F.array_intersect(shingle_hashes("line_a"), shingle_hashes("line_b")))
    similar = common * (1 + least) >= F.col("sizes") * least - 1e-6
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def near_equal_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Which lines of every document repeat a line that stays elsewhere.

    Lines are linked if the Jaccard similarity of their character shingles is
    ``least`` or more.  Of all lines reachable over links, copies included, the
    first stays: smallest ``doc_id``, then earliest.  Returns one row for each
    document: ``doc_id``, ``n_lines`` and ``dropped_lines``, the numbers (from 0)
    of the lines that go.

    Lines too short for a shingle are linked only if they are equal.  Blank lines
    part paragraphs and stay.  A null text has no lines.  Rows that share a
    ``doc_id`` count as one document, null included.  Only ``doc_id`` and ``text``
    are read.

    Equal lines meet as one before any join.  Within a band, each line is first
    compared with one other only.  All pairs that are still in different
    components afterwards follow, so no link is lost and a group of thousands of
    near copies costs thousands of comparisons, not millions.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fuzzy-lines")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    hashes = split_lines(docs).withColumn("hashes", F.when(
        F.col("line_id").isNotNull(), F.sort_array(shingle_hashes("line"))))
    lines = stored("lines", hashes.select(
        "doc_id", "line_no", F.col("line").isNotNull().alias("is_line"), "line_id",
        band_keys("hashes").alias("keys")))

    place = F.struct("doc_id", "line_no")
    distinct = stored("distinct", lines.where("line_id is not null").groupBy("line_id").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.first("keys").alias("keys")))
    keyed = distinct.select("line_id", "copies", F.explode("keys").alias("key"))
    # The line with most copies is the likeliest origin of the others.
    most_copied = F.max(F.struct("copies", "line_id")).getField("line_id")
    shared = stored("shared", keyed.groupBy("key").agg(
        most_copied.alias("head"), F.min("line_id").alias("low"), F.max("line_id").alias("high"),
    ).where("low != high"))
    members = stored("members", keyed.select("line_id", "key").join(
        shared.select("key", "head"), "key"))

    wanted = members.select("line_id").distinct().checkpoint()
    if wanted.count() <= MOST_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = split_lines(docs).select("line_id", "line").join(wanted, "line_id", "left_semi")
    texts = stored("texts", texts.dropDuplicates(["line_id"]))
    outlines = stored("outlines", texts.select(
        "line_id", F.sort_array(shingle_hashes("line")).alias("hashes")).select(
        "line_id", bitmap("hashes").alias("bits"), F.size("hashes").alias("size"),
        band_keys("hashes").alias("keys")))

    sizes = (F.col("l.size") + F.col("r.size")).alias("sizes")
    outline = F.struct("bits", "size")
    heads = members.where("line_id != head").select(
        F.col("line_id").alias("a"), F.col("head").alias("b")).distinct()
    heads = heads.join(outlines.select(F.col("line_id").alias("a"), outline.alias("l")), "a").join(
        outlines.select(F.col("line_id").alias("b"), outline.alias("r")), "b").where(
        may_be_similar("l", "r", least)).select("a", "b", sizes)
    links = stored("head-links", similar_pairs(heads, texts, least))
    roots = stored("head-roots", connected(links))
    rooted = members.join(roots.withColumnRenamed("key", "line_id"), "line_id", "left").select(
        "key", "line_id", F.coalesce("root", "line_id").alias("root"))
    open_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    rooted = stored("open", rooted.join(open_keys.where("low != high").select("key"), "key").join(
        outlines, "line_id"))
    left, right = rooted.alias("l"), rooted.alias("r")
    others = left.join(right, (F.col("l.key") == F.col("r.key"))
                       & (F.col("l.root") < F.col("r.root")) & may_be_similar("l", "r", least)
                       # Lines that share several keys meet at the least of them.
                       & (F.array_min(F.array_intersect("l.keys", "r.keys")) == F.col("l.key")))
    others = others.select(F.col("l.line_id").alias("a"), F.col("r.line_id").alias("b"), sizes).distinct()
    rest = stored("other-links", similar_pairs(others, texts, least))
    if not rest.isEmpty():
        roots = stored("roots", connected(links.unionByName(rest)))

    groups = distinct.where("copies > 1").select("line_id").unionByName(
        roots.select(F.col("key").alias("line_id"))).distinct()
    groups = distinct.join(groups, "line_id").join(
        roots.withColumnRenamed("key", "line_id"), "line_id", "left").select(
        "line_id", "first", F.coalesce("root", "line_id").alias("root"))
    stays = groups.groupBy("root").agg(F.min("first").alias("stays"))
    stays = stored("stays", groups.join(stays, "root").select(
        F.col("line_id").alias("of"), "stays"))
    judged = lines.join(stays, lines["line_id"] == stays["of"], "left")
    goes = F.col("stays").isNotNull() & ~place.eqNullSafe(F.col("stays"))
    return judged.groupBy("doc_id").agg(
        F.count_if("is_line").alias("n_lines"),
        F.sort_array(F.collect_set(F.when(goes, F.col("line_no")))).alias("dropped_lines"))


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the ``dropped_lines`` of each document cut out of its text."""
    docs = docs.select(F.struct(*docs.columns).alias("doc"))
    dropped = dropped.select(F.struct("doc_id", "dropped_lines").alias("dropped"))
    joined = docs.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("dropped.doc_id")), "left")
    goes, text = F.col("dropped.dropped_lines"), F.col("doc.text")
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(goes, at))
    cut = F.when(F.size(goes) > 0, F.array_join(kept, "\n")).otherwise(text)
    return joined.select(F.col("doc").withField("text", cut).alias("doc")).select("doc.*")

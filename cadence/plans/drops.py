"""Jobs over landed CSV drops: ingestion, quarantine, profiles and merging
the drops into the purchase log, with the incremental refreshes that follow."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.columns import elapsed_days
from cadence.functions.text import MISSING_TOKENS, is_missing_text
from cadence.operators import scoring
from cadence.operators.ranking import consecutive_numbers
from cadence.plans.histories import Contents, Histories, complete_rows
from cadence.plans.purchase_log import COLS
from cadence.session import new_run_dir
from cadence.sources import drops, models
from cadence.sources.keyed import KeyedTable, partitions_of
from cadence.sources.tables import PURCHASES_SCHEMA, read_table

# Accepted lines whose time is more than this many whole days before their
# file's landing day count as late.
LATE_DAYS = 7

PROGRESS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField(COLS.order, T.LongType()),
])

MERGED_LOG_SCHEMA = T.StructType(
    list(PURCHASES_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.IntegerType()),
        T.StructField("source_date", T.DateType()),
    ]
)
MERGED_COLUMNS = [f.name for f in MERGED_LOG_SCHEMA.fields if f.name != "source_date"]

FEATURES_SCHEMA = T.StructType([
    T.StructField("customer_labels", T.LongType()),
    T.StructField("features", T.ArrayType(T.IntegerType())),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("customer_labels", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.IntegerType()),
])


def drop_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_text")


# --- ingestion -----------------------------------------------------------------

@dataclass
class DropTables:
    """The typed table of accepted lines and the quarantine of rejected ones."""

    accepted: KeyedTable
    quarantine: KeyedTable


def drop_tables(spark: SparkSession, root: str) -> DropTables:
    return DropTables(
        KeyedTable(spark, f"{root}/accepted", drops.ACCEPTED_SCHEMA, drops.KEY, ["landing_date"]),
        KeyedTable(spark, f"{root}/quarantine", drops.QUARANTINE_SCHEMA, drops.KEY, ["landing_date"]),
    )


def ingest(spark: SparkSession, text: DataFrame, root: str) -> DropTables:
    """Parse landed lines into the typed and quarantine tables below ``root``.

    Lines already in either table are skipped, so running the job again, or
    landing a file again, adds nothing.
    """
    tables = drop_tables(spark, root)
    # Parsed once per run; both tables and their key checks reuse it.
    parsed = drops.parse_lines(text).persist()
    tables.accepted.insert_new(drops.accepted_lines(parsed))
    tables.quarantine.insert_new(drops.rejected_lines(parsed))
    parsed.unpersist()
    return tables


def ingest_purchase_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows of every accepted drop line, as written and read back."""
    tables = ingest(spark, drop_text(spark, data_dir), new_run_dir(spark, "drops"))
    return tables.accepted.read().select(*drops.ACCEPTED_COLUMNS)


def quarantined_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected drop lines with the first field that failed and its original text."""
    parsed = drops.parse_lines(drop_text(spark, data_dir))
    return drops.rejected_lines(parsed).select("file_name", "line_no", "reason", "raw_value")


PROFILED_FIELDS = ("customer_labels", "time", "transactions", "store_code")


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per field and spelling of a missing value (every delivered row counts)."""
    text = drop_text(spark, data_dir)
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("raw")) for name in PROFILED_FIELDS
    ]))
    long = text.select(cells.alias("c")).select("c.field", "c.raw")
    return (
        long.filter(is_missing_text("raw"))
        .select("field", F.coalesce(F.trim("raw"), F.lit("(null)")).alias("spelling"))
        .groupBy("field", "spelling")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def drop_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, distinct lines, accepted, rejected and late lines."""
    text = drop_text(spark, data_dir)
    delivered = text.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    parsed = drops.parse_lines(text)
    midnight = F.col("landing_date").cast("timestamp_ntz")
    ok = F.col("reason").isNull()
    late = ok & (elapsed_days(midnight, F.col("time")) > LATE_DAYS)
    per_file = parsed.groupBy("file_name").agg(
        F.first("landing_date").alias("landing_date"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(ok.cast("long")).alias("accepted"),
        F.sum((~ok).cast("long")).alias("rejected"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late_lines"),
    )
    # Both sides hold one row per file.
    return per_file.join(delivered, "file_name", "inner").select(
        "file_name", "landing_date", "lines", "distinct_lines", "accepted", "rejected", "late_lines"
    )


def resent_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines whose content arrived already in an earlier file.

    The earliest line of each content is found by a partial aggregation, so a
    content repeated very often costs no more than any other; the join back
    is on the content, null equal to null.
    """
    accepted = drops.accepted_lines(drops.parse_lines(drop_text(spark, data_dir)))
    content = ["customer_labels", "time", "transactions", "store_code"]
    place = F.struct("landing_date", "file_name", "line_no")
    first = accepted.groupBy(*[F.col(c).alias(f"_{c}") for c in content]).agg(
        F.min(place).alias("_first")
    )
    cond = [accepted[c].eqNullSafe(first[f"_{c}"]) for c in content]
    joined = accepted.join(first, cond, "inner")
    earlier_file = F.struct(F.col("_first.landing_date"), F.col("_first.file_name")) < F.struct(
        F.col("landing_date"), F.col("file_name")
    )
    return joined.filter(earlier_file).select(
        "file_name",
        "line_no",
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
    )


# --- merging into the purchase log ------------------------------------------

def merged_log_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, MERGED_LOG_SCHEMA, ["source_file", "source_line"], ["source_date"],
                      ["source_date", "source_file", "source_line", COLS.order])


def start_log(spark: SparkSession, table: KeyedTable, purchases: DataFrame) -> None:
    """Load the purchase log into an empty merged-log table (once)."""
    if table.batches():
        return
    base = purchases.select(
        *PURCHASES_SCHEMA.names,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("source_line"),
        F.lit(None).cast("date").alias("source_date"),
    )
    table.upsert(base, cluster=False)


def original_rows(log: KeyedTable) -> DataFrame:
    """The merged log's rows that didn't come from a drop."""
    return log.read().where(F.col("source_date").isNull() & F.col("source_file").isNull())


def merged_rows(log: KeyedTable) -> DataFrame:
    """All rows of the merged log, with the folders of the landing days read apart.

    Their many small files would otherwise make Spark plan large inputs, and a few
    tasks would read all of the original log.
    """
    rows = log.read()
    return rows.where(F.col("source_date").isNull()).unionByName(
        rows.where(F.col("source_date").isNotNull()))


def largest_index(table: KeyedTable) -> int:
    top = table.read().agg(F.max(COLS.order)).first()[0]
    return -1 if top is None else top


def merge_drops(spark: SparkSession, table: KeyedTable, accepted: DataFrame,
                top: int | None = None) -> DataFrame:
    """Append accepted drop lines not yet in the log, numbered after its largest index.

    New rows are numbered in order of landing day, file name and line.  Lines
    already merged are skipped, so a rerun or a re-sent file adds nothing; the
    check reads only the log partitions of the landing days being merged.
    Returns the rows this merge adds (empty when nothing is new).
    """
    merged = table.read().filter(
        F.col("source_file").isNotNull() & partitions_of(accepted, "landing_date", "source_date"))
    new = accepted.join(
        merged.select(F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no")),
        ["file_name", "line_no"],
        "left_anti",
    )
    top = largest_index(table) if top is None else top
    start = F.lit(top + 1).cast("long")
    numbered = consecutive_numbers(new, ["landing_date", "file_name"], "line_no", start, COLS.order)
    rows = numbered.select(
        COLS.order,
        COLS.key,
        COLS.time,
        COLS.volume,
        COLS.store,
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_line"),
        F.col("landing_date").alias("source_date"),
    )
    table.upsert(rows)
    return rows


def merge_all(spark: SparkSession, data_dir: str, root: str) -> tuple[KeyedTable, int]:
    """Ingest the drops in ``data_dir`` and merge them into the log kept below ``root``.

    Returns the log table and the largest row index before the merge.
    """
    tables = ingest(spark, drop_text(spark, data_dir), f"{root}/drops")
    log = merged_log_table(spark, f"{root}/purchase_log")
    start_log(spark, log, read_table(spark, data_dir, "purchases"))
    before = largest_index(log)
    merge_drops(spark, log, tables.accepted.read(), before)
    return log, before


def merge_drops_into_purchase_log(spark: SparkSession, data_dir: str,
                                  root: str | None = None) -> DataFrame:
    """The purchase log with every accepted drop line appended exactly once.

    ``root`` names the folder of a log to go on with; by default a new one starts.
    """
    log, _ = merge_all(spark, data_dir, root or new_run_dir(spark, "merge"))
    return merged_rows(log).select(*MERGED_COLUMNS)


# --- incremental refreshes after a merge ----------------------------------------

# Upserted tables are compacted once this many batches would be read together.
COMPACT_AFTER = 32


def feature_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, FEATURES_SCHEMA, [COLS.key], compact_after=COMPACT_AFTER)


class Progress:
    """How far into the merged log the tables kept below ``root`` are up to date.

    A table's mark moves after its refresh is written.  A job that stops between
    the merge and the refresh therefore picks up the same rows when it runs again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.marks = KeyedTable(spark, f"{root}/progress", PROGRESS_SCHEMA, ["table_name"],
                                compact_after=COMPACT_AFTER)

    def of(self, name: str) -> int | None:
        row = self.marks.read(latest_per_key=True).where(F.col("table_name") == name).first()
        return None if row is None else row[COLS.order]

    def move(self, name: str, row_index: int) -> None:
        self.marks.upsert(self.spark.createDataFrame([(name, row_index)], PROGRESS_SCHEMA))


def last_original_row(log: KeyedTable) -> int:
    """The largest row index that didn't come from a drop (-1 if there is none)."""
    top = original_rows(log).agg(F.max(COLS.order)).first()[0]
    return -1 if top is None else top


def refresh_customer_features(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """The keyed feature table after merging the drops, refreshed only where history changed.

    ``root`` names the folder of tables to go on with; by default new ones start.
    A refresh reads the log's new rows and the short histories of their customers,
    not the log.
    """
    root = root or new_run_dir(spark, "refresh_features")
    table, progress = feature_table(spark, f"{root}/features"), Progress(spark, root)
    histories = Histories(spark, f"{root}/feature-histories")
    log, _ = merge_all(spark, data_dir, root)
    done = progress.of("features")
    if done is None:
        histories.add(complete_rows(original_rows(log), None))
        table.upsert(histories.features())
        done = last_original_row(log)
    new = complete_rows(log.read(), done)
    histories.add(new)
    table.upsert(histories.features(new.select(COLS.key).distinct()))
    progress.move("features", largest_index(log))
    return table.read(latest_per_key=True)


def rescore_changed_customers(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """Latest-model scores of the customers whose clean history changed since the last rescore.

    The scores are upserted into a prediction table keyed by customer; the
    rows of this refresh are returned.  ``root`` names the folder of tables to go
    on with; by default new ones start.  New rows are compared with an index of the
    purchases of their months, so repeats change no customer and the log isn't read.
    """
    root = root or new_run_dir(spark, "rescore")
    progress = Progress(spark, root)
    model = models.load_saved_model(spark, data_dir)
    width = model.sequence.period_days
    histories = Histories(spark, f"{root}/score-histories", model.sequence)
    contents = Contents(spark, root)
    log, _ = merge_all(spark, data_dir, root)
    # The first rescore, and the first with another period width, start from the whole log.
    before, kept = progress.of("predictions"), progress.of(f"predictions by {width} days")
    if before is None:
        before = last_original_row(log)
        contents.add(complete_rows(original_rows(log), None))
    new = complete_rows(log.read(), before)
    histories.add(complete_rows(merged_rows(log), kept))
    contents.add(new)
    changed = contents.customers_with_new(new, before)
    predictions = KeyedTable(spark, f"{root}/predictions", PREDICTIONS_SCHEMA, [COLS.key],
                             compact_after=COMPACT_AFTER)
    written = predictions.upsert(scoring.score_features(histories.features(changed), model).select(
        COLS.key, F.lit(model.version).cast("int").alias("version"), "probability", "prediction"))
    for mark in ("predictions", f"predictions by {width} days"):
        progress.move(mark, largest_index(log))
    return predictions.read_batch(written)


# --- reference SQL ---------------------------------------------------------------

def _missing_sql(c: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"({c} IS NULL OR trim({c}) = '' OR trim({c}) IN ({tokens}))"


_PARSED_SQL = f"""
SELECT file_name, line_no, raw_c, raw_t, raw_v, store_code, c, t, v,
       strptime(regexp_extract(file_name, '(\\d{{8}})\\.csv$', 1), '%Y%m%d')::DATE AS landing_date,
       CASE WHEN NOT miss_c AND c IS NULL THEN 'customer_labels'
            WHEN NOT miss_t AND t IS NULL THEN 'time'
            WHEN NOT miss_v AND v IS NULL THEN 'transactions' END AS reason,
       CASE WHEN NOT miss_c AND c IS NULL THEN raw_c
            WHEN NOT miss_t AND t IS NULL THEN raw_t
            WHEN NOT miss_v AND v IS NULL THEN raw_v END AS raw_value
FROM (
  SELECT file_name, line_no, customer_labels AS raw_c, time AS raw_t, transactions AS raw_v,
         CASE WHEN NOT {_missing_sql("store_code")} THEN store_code END AS store_code,
         {_missing_sql("customer_labels")} AS miss_c, {_missing_sql("time")} AS miss_t,
         {_missing_sql("transactions")} AS miss_v,
         CASE WHEN NOT {_missing_sql("customer_labels")}
                   AND regexp_full_match(trim(customer_labels), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(customer_labels) AS BIGINT) END AS c,
         CASE WHEN NOT {_missing_sql("time")} AND regexp_full_match(trim(time),
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?')
              THEN TRY_CAST(trim(time) AS TIMESTAMP) END AS t,
         CASE WHEN NOT {_missing_sql("transactions")} AND regexp_full_match(trim(transactions),
                   '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(transactions) AS DOUBLE) END AS v
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM purchase_text)
)
"""

_ACCEPTED_SQL = f"""
SELECT file_name, line_no, c AS customer_labels, t AS time, v AS transactions, store_code, landing_date
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""

INGEST_PURCHASE_DROPS_SQL = f"""
SELECT file_name, line_no, customer_labels, time, transactions, store_code FROM ({_ACCEPTED_SQL})
"""

QUARANTINED_PURCHASE_LINES_SQL = f"""
SELECT file_name, line_no, reason, raw_value FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL
"""

NULL_TOKEN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, coalesce(trim({f}), '(null)') AS spelling, count(*) AS lines
FROM purchase_text WHERE {_missing_sql(f)} GROUP BY 2"""
    for f in PROFILED_FIELDS
)

DROP_FILE_SUMMARY_SQL = f"""
WITH p AS ({_PARSED_SQL}),
d AS (SELECT file_name, count(*) AS lines FROM purchase_text GROUP BY 1)
SELECT p.file_name, any_value(landing_date) AS landing_date, any_value(d.lines) AS lines,
       count(*) AS distinct_lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND t IS NOT NULL
         AND (epoch_us(landing_date::TIMESTAMP) - epoch_us(t)) // 86400000000 > {LATE_DAYS}) AS late_lines
FROM p JOIN d USING (file_name) GROUP BY p.file_name
"""

RESENT_DROP_LINES_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
f AS (
  SELECT customer_labels, time, transactions, store_code,
         min((landing_date, file_name, line_no)) AS first
  FROM a GROUP BY ALL
)
SELECT a.file_name, a.line_no, f.first[2] AS first_file, f.first[3] AS first_line
FROM a JOIN f ON a.customer_labels IS NOT DISTINCT FROM f.customer_labels
  AND a.time IS NOT DISTINCT FROM f.time AND a.transactions IS NOT DISTINCT FROM f.transactions
  AND a.store_code IS NOT DISTINCT FROM f.store_code
WHERE (f.first[1], f.first[2]) < (a.landing_date, a.file_name)
"""

MERGE_DROPS_INTO_PURCHASE_LOG_SQL = f"""
SELECT row_index, customer_labels, time, transactions, store_code,
       NULL::VARCHAR AS source_file, NULL::INTEGER AS source_line FROM purchases
UNION ALL
SELECT (SELECT max(row_index) FROM purchases)
         + row_number() OVER (ORDER BY landing_date, file_name, line_no) AS row_index,
       customer_labels, time, transactions, store_code, file_name, line_no
FROM ({_ACCEPTED_SQL})
"""

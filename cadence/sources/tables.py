"""Readers for the tables the jobs consume, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.text import is_missing_text, parse_decimal, parse_time, parse_whole_number

PURCHASES_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("customer_labels", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("transactions", T.DoubleType()),
    T.StructField("store_code", T.StringType()),
])

PURCHASE_AMOUNTS_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("amount_cents", T.LongType()),
])

PURCHASE_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("idx", T.StringType()),
    T.StructField("customer_labels", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("transactions", T.StringType()),
    T.StructField("store_code", T.StringType()),
])

SCORE_EVENTS_SCHEMA = T.StructType([
    T.StructField("customer_labels", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
])

MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

MODEL_SETTINGS_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("classes", T.ArrayType(T.IntegerType())),
    T.StructField("max_len", T.IntegerType()),
    T.StructField("period_days", T.IntegerType()),
    T.StructField("padding", T.StringType()),
    T.StructField("truncating", T.StringType()),
    T.StructField("low_sales", T.DoubleType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_amounts": PURCHASE_AMOUNTS_SCHEMA,
    "purchase_text": PURCHASE_TEXT_SCHEMA,
    "score_events": SCORE_EVENTS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "model_settings": MODEL_SETTINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_purchase_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a purchase log exported as CSV, by the names in its header.

    Columns may come in any order.  The leading index, whatever its name, becomes
    ``row_index``; a missing store column is null; other columns follow as text.
    Missing-value tokens become null.  So does a field that does not parse, and
    the cleaning step then drops its row.  ``path`` may be a folder of files that
    share one header.
    """
    raw = spark.read.csv(
        path, header=True, multiLine=multi_line, escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    known = {"customer_labels": parse_whole_number, "time": parse_time,
             "transactions": parse_decimal}
    index = "row_index" if "row_index" in raw.columns else raw.columns[0]
    others = [name for name in raw.columns if name not in {index, *known, "store_code"}]

    def present(name: str) -> Column:
        field = F.col(f"`{name}`")
        return F.when(~is_missing_text(field), field)

    store = present("store_code") if "store_code" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        parse_whole_number(present(index)).alias("row_index"),
        *[parse(present(name)).alias(name) for name, parse in known.items()],
        store.alias("store_code"), *[present(name).alias(name) for name in others],
    )

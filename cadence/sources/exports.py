"""CSV exports whose files differ in their columns, read by the names in each header."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.text import is_missing_text, parse_decimal, parse_time, parse_whole_number

# How the fields of a purchase export are read, and in which order they come out.
# Columns that aren't listed follow as text.
EXPORT_FIELDS: dict[str, Callable[[Column], Column]] = {
    "row_index": parse_whole_number,
    "customer_labels": parse_whole_number,
    "time": parse_time,
    "transactions": parse_decimal,
    "store_code": lambda field: field,
    "amount_cents": parse_whole_number,
}


def export_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder, or the one file, at ``path``; names alone are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return sorted(row.path for row in files.select("path").toLocalIterator())


def read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a file's first line; an empty file has none."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(file)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(name.strip() for name in next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def read_exports(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All rows of CSV exports as text, under the names that each file's own header gives them.

    Files may order their columns differently, and have columns that others lack;
    those are null there.  ``source_file`` tells where a row comes from.  Fields may
    be quoted, with inner quotes doubled, and then hold commas and line breaks.
    Files without such line breaks can be split among tasks with
    ``multi_line=False``.  A header is one line and names no column twice.

    Files with the same header are read together, so the number of scans is that of
    different headers, not of files.
    """
    by_header = defaultdict(list)
    for file in export_files(spark, path):
        if header := read_header(spark, file):
            if len(set(header)) < len(header):
                raise ValueError(f"the header of {file!r} names a column twice")
            by_header[header].append(file)
    if not by_header:
        raise ValueError(f"no CSV file with a header at {path!r}")

    def rows(header: tuple[str, ...], files: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        table = spark.read.schema(schema).csv(
            files, header=True, multiLine=multi_line, escape='"', maxCharsPerColumn=-1,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        return table.withColumn("source_file", F.col("_metadata.file_path"))

    tables = [rows(header, files) for header, files in sorted(by_header.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def parse_exports(text: DataFrame) -> DataFrame:
    """The typed fields of :func:`read_exports`, with what could not be read.

    Missing fields are null: empty or blank text and the usual missing-value tokens.
    ``unreadable`` names the first field with a value that isn't of its type, and
    ``raw_value`` holds its text; both are null if there is none.
    """
    others = [name for name in text.columns if name not in {*EXPORT_FIELDS, "source_file"}]
    fields = {name: parse for name, parse in EXPORT_FIELDS.items() if name in text.columns}
    fields |= {name: lambda field: field for name in others}
    values, bad = [], []
    for name, parse in fields.items():
        raw = F.col(f"`{name}`")
        present = F.when(~is_missing_text(raw), raw)
        values.append(parse(present).alias(name))
        bad.append(F.when(present.isNotNull() & parse(present).isNull(),
                          F.struct(F.lit(name).alias("field"), raw.alias("text"))))
    first = F.coalesce(*bad)
    return text.select(*values, "source_file", first["field"].alias("unreadable"),
                       first["text"].alias("raw_value"))

"""CSV exports whose files differ in their columns."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cadence.plans.exports import load_exports


def write(folder: str, **files: str) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def test_columns_go_by_name_and_unreadable_rows_to_quarantine(spark, scratch):
    # Made-up exports: a store note with quotes, commas and a line break, and values of wrong types.
    path = write(
        f"{scratch}/in",
        a='row_index,customer_labels,time,transactions,store_code\n'
          '1,7,2020-01-02 03:04:05.000006,2.5," S ""x"",\ny"\n'
          '2,7,2020-01-02,NaN,S\n'
          '3,seven,2020-01-02,1,S\n',
        b='row_index,store_code,transactions,time,customer_labels\n'
          '4," S ""x"",\ny",2.5,2020-01-02T03:04:05.000006,7\n'
          '5,S,3,2021-02-30,8\n'
          '6,S,3,2021-02-03,8\n'
          '7,  ,3,2021-02-03,8\n',
        c='')
    log = load_exports(spark, path, f"{scratch}/out")
    assert log.columns == ["row_index", "customer_labels", "time", "transactions", "store_code"]
    assert sorted(map(tuple, log.collect())) == [
        (1, 7, dt.datetime(2020, 1, 2, 3, 4, 5, 6), 2.5, ' S "x",\ny'),
        (6, 8, dt.datetime(2021, 2, 3), 3.0, "S")]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").orderBy("row_index").collect()
    assert [(row.row_index, row.field, row.raw_value) for row in bad] == [
        (3, "customer_labels", "seven"), (5, "time", "2021-02-30")]
    assert bad[0].source_file.endswith("a.csv")


def test_extra_columns_count_when_rows_are_compared(spark, scratch):
    header = "row_index,customer_labels,time,transactions,store_code,till.no"
    path = write(f"{scratch}/in", a=f"{header}\n1,7,2020-01-02,2,S,A\n2,7,2020-01-02,2,S,B\n"
                                    "3,7,2020-01-02,2,S,A\n4,7,2020-01-02,2,S,\n")
    rows = load_exports(spark, path).collect()
    assert sorted((row.row_index, row["till.no"]) for row in rows) == [(1, "A"), (2, "B")]


def test_files_with_either_line_end_load_alike(spark, scratch):
    lines = "row_index,customer_labels,time,transactions,store_code\n1,7,2020-01-02,2,S\n2,7,2020-01-03,2,S\n"
    plain = load_exports(spark, write(f"{scratch}/a", a=lines)).collect()
    other = load_exports(spark, write(f"{scratch}/b", b=lines.replace("\n", "\r\n"))).collect()
    assert sorted(plain) == sorted(other) and len(plain) == 2


def test_unclear_headers_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="names a column twice"):
        load_exports(spark, write(f"{scratch}/in", a="row_index,time,time\n1,2020-01-02,2020-01-03\n"))

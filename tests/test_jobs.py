"""Dataset jobs and streaming jobs on the worked example, with planted faults and versions."""

from __future__ import annotations

import datetime as dt
import csv
import glob
from levyaudit.plans import jobs
from levyaudit.sources.schemas import SCHEMAS
from levyaudit.sources.sinks import export_csv
from levyaudit.sources.tables import read_table


def test_csv_fields_come_back_unchanged(spark, scratch):
    rows = [("a,b", 1), ('say "x"', 2), ("line\nbreak", 3), ("cr\r\nlf", 4), ("", 5), (None, 6), ("  pad ", 7), ("#x", 8)]
    export_csv(spark.createDataFrame(rows, "name string, n int"), f"{scratch}/csv", single_file=True)
    [part] = glob.glob(f"{scratch}/csv/part-*")
    with open(part, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["name", "n"], *([name or "", str(n)] for name, n in rows)]
    assert b'""\r\n' not in open(part, "rb").read() and b"\r\n,5\r\n" in open(part, "rb").read()


def write_part(spark, target, name, rows):
    from levyaudit.sources.schemas import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(target)

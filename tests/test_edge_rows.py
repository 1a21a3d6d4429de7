"""Rows that are easily lost: empty and very long CSV fields, null dates, odd amounts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.numbering import nested_row_number
from ledgerlake.plans import budget_jobs
from ledgerlake.sources.broker import csv_fields
from ledgerlake.sources.tables import Tables
from tests import fixtures


@pytest.mark.parametrize("line, fields", [
    (",2023,2024", [None, "2023", "2024"]),
    ('"",a,,"b,c"', [None, "a", None, "b,c"]),
    ("", [None]),
    ('x,"say ""no""",', ["x", 'say "no"', None]),
    ('"' + "x" * 100_000 + '",1', ["x" * 100_000, "1"]),
    ('"' + '""' * 20_000 + '",1', ['"' * 20_000, "1"]),
])
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_fields(F.col("line"))).first()[0] == fields


def test_null_dates_are_numbered(spark):
    rows = [(1, None, 2), (1, dt.date(2024, 1, 1), 1), (1, None, 1), (2, None, 5)]
    df = spark.createDataFrame(rows, "owner_id int, day date, line int")
    numbered = nested_row_number(df, ["owner_id"], [[("day", True)], [("line", True)]])
    assert sorted(map(tuple, numbered.select("owner_id", "row_no", "line").collect())) == [
        (1, 1, 1), (1, 2, 2), (1, 3, 1), (2, 1, 5)]


def test_budget_update_writes_beside_its_input(spark, tmp_path):
    folder = fixtures.write_tables(spark, str(tmp_path / "tables"))
    before = sorted(map(str, Tables(spark, folder).budget_cells.collect()))
    grid = budget_jobs.run_upsert_budget_year(spark, folder, str(tmp_path / "out"))
    assert grid.count() > 0
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/out/budget_grid").collect())) == sorted(map(str, grid.collect()))
    assert spark.read.parquet(f"{tmp_path}/out/rejected_sheets").columns == ["owner_id", "sheet", "reason"]
    assert sorted(map(str, Tables(spark, folder).budget_cells.collect())) == before

"""Hand-worked results of jobs whose output plain SQL does not state. All rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.money import parse_currency, parse_income_amount
from ledgerlake.operators.expenses import approx_category_thresholds
from ledgerlake.operators.numbering import sorted_row_number
from ledgerlake.plans import budget_jobs
from tests import fixtures


def test_budget_ledger(spark, tmp_path):
    cells = [("Expense", r, c, text) for r, line in enumerate([
        ["Category", "2018", " 2019", "2020", "2021", "2022", "2023", "Notes"],
        ["Food", "1", "2", "", "4.005", "5", "6", "x"], [" ", "9", "9", "9", "9", "9", "9", None],
        ["Rent", None, "20", "n/a", "-40", "5e1", "60", None], ["TOTAL ", "0", "0", "0", "0", "0", "0", None], ["Below", "7", "7", "7", "7", "7", "7", None],
    ], start=1) for c, text in enumerate(line, start=1)] + [("Income", 1, 1, "x"), ("Income", 1, 2, "2023"), ("Income", 2, 1, "Pay"), ("Income", 2, 2, "8")]
    folder = fixtures.write_tables(spark, str(tmp_path), {"budget_cells": spark.createDataFrame(
        [(1, *c) for c in cells], "owner_id long, sheet string, row_no int, col_no int, cell string")})
    rows = {(r.sheet, r.line_no, r.label): ([r[f"year_{i}"] for i in range(1, 6)], [r[f"amount_{i}"] for i in range(1, 6)])
            for r in budget_jobs.budget_ledger(spark, folder).collect()}
    years = [2019, 2020, 2021, 2022, 2023]
    money = lambda *xs: [None if x is None else Decimal(x) for x in xs]
    assert rows == {("Expense", 1, "Food"): (years, money("2", "0", "4.00", "5", "6")),
                    ("Expense", 2, "Rent"): (years, money("20", "0", "-40", "50", "60")),
                    ("Income", 1, "Pay"): ([2023, None, None, None, None], money("8", None, None, None, None))}


def test_approximate_limits_stay_near_the_exact_ones(spark):
    amounts = spark.range(100_001).select(F.lit(1).alias("owner_id"), F.lit("Food").alias("category"), (F.col("id") * -1).cast("decimal(18,2)").alias("amount"))
    types = spark.createDataFrame([(1, "Food", "Expense")], "owner_id int, category string, txn_type string")
    row = approx_category_thresholds(amounts, types).first()
    assert row.txn_count == 100_001 and abs(row.median_abs - 50_000) <= 1000 and row.threshold == 8 * row.median_abs


def test_numbers_too_large_for_their_type(spark):
    df = spark.createDataFrame([("9" * 30,), ("(" + "9" * 60 + ")",), ("$1,000",)], "t string")
    assert [tuple(r) for r in df.select(parse_currency("t"), parse_income_amount("t")).collect()] == [(None, 0), (None, 0), (1000, 1000)]


def test_row_numbers_from_one_sort(spark):
    rows = [(g, v, i) for g, n in ((1, 3000), (2, 1), (None, 40)) for i in range(n) for v in [None if i % 7 == 0 else i * 37 % 11]]
    df = spark.createDataFrame(rows, "g int, v int, i int").repartition(5)
    found = {(r.g, r.i): r.row_no for r in sorted_row_number(df, ["g"], [("v", False), ("i", True)]).collect()}
    expected = {}
    for group in (1, 2, None):
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected |= {(group, r[2]): k for k, r in enumerate(ordered, start=1)}
    assert found == expected

"""Column expressions and the row numbering helper."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import (accounting_dollars, dollars, parse_cell_number,
                                        parse_currency, parse_income_amount, signed_dollars,
                                        signed_percent)
from ledgerlake.functions.text import clean_category, strip_ws, title_label
from ledgerlake.operators.numbering import nested_row_number
from ledgerlake.operators.quantiles import exact_median
from ledgerlake.sources.broker import csv_fields


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_money_parsing(spark):
    raw = ["$1,234.50", "-$5.00", "($5.00)", "-", "$", "--", "N/A", "12%", None, " 7 ", "1e3"]
    cur = _one_column(spark, raw, lambda c: parse_currency(c, "decimal(18,2)").cast("double"))
    assert cur == [1234.5, -5.0, -5.0, 0.0, 0.0, None, None, None, None, 7.0, None]
    inc = _one_column(spark, raw, lambda c: parse_income_amount(c).cast("double"))
    assert inc == [1234.5, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_cell_numbers(spark):
    raw = ["12.345", "1.2e3", " 7 ", "", None, "abc", "NaN", "2.675"]
    got = _one_column(spark, raw, lambda c: parse_cell_number(c).cast("string"))
    assert got == ["12.34", "1200.00", "7.00", "0.00", "0.00", "0.00", "0.00", "2.68"]


def test_text(spark):
    raw = ["\t Groceries  ", "", None, "  ", "Rent"]
    assert _one_column(spark, raw, clean_category) == ["Groceries", "(blank)", "(blank)", "(blank)", "Rent"]
    assert _one_column(spark, ["a b　"], strip_ws) == ["a b"]
    labels = ["us large-cap", " BOND ", "nan", "", "intl equity"]
    assert _one_column(spark, labels, title_label) == ["Us Large-Cap", "Bond", None, None, "Intl Equity"]


def test_csv_fields(spark):
    lines = ['"GLQO","Corp ""A""","","--"', "Work,MMXX**,,$94.44,", 'Z,"$1,115.40", x ']
    got = _one_column(spark, lines, csv_fields)
    assert got == [["GLQO", 'Corp "A"', None, "--"], ["Work", "MMXX**", None, "$94.44", None],
                   ["Z", "$1,115.40", " x "]]


def test_nested_row_number_matches_window(spark):
    rnd = random.Random(7)
    # Made-up rows: one hot group, many days, duplicate dates.
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randint(1, 30), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, d int, line int").withColumn("blk", F.floor(F.col("line") / 100))
    got = nested_row_number(df, ["g"], [[("d", True)], [("blk", True)], [("line", True)]])
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("d", "line")))
    bad = got.join(want, ["g", "d", "line"]).filter(F.col("row_no") != F.col("want")).count()
    assert bad == 0
    desc = nested_row_number(df, ["g"], [[("d", False)], [("line", True)]], out_col="r")
    want_desc = df.withColumn("w", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("d").desc(), "line")))
    assert desc.join(want_desc, ["g", "d", "line"]).filter(F.col("r") != F.col("w")).count() == 0


def test_display_strings(spark):
    df = spark.createDataFrame([("1234.50",), ("-40.00",), ("2.50",), ("0",)], "s string") \
        .selectExpr("cast(s as decimal(18,2)) as x")
    rows = df.select(dollars("x"), signed_dollars("x"), accounting_dollars("x")).collect()
    assert [tuple(r) for r in rows] == [("$1,234", "+$1,234", "$1,234"), ("$-40", "$-40", "($40)"),
                                        ("$2", "+$2", "$2"), ("$0", "+$0", "$0")]
    pct = spark.createDataFrame([(12.345,), (-3.1,), (None,)], "p double")
    assert [r[0] for r in pct.select(signed_percent("p")).collect()] == ["+12.35%", "-3.10%", None]


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(11)
    # Made-up values: one hot group with many repeats, small and single-row groups.
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(5000)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.5), ("nulls", None), ("nulls", 4.0)]
    rows += [("odd", float(rnd.random())) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", splits=16).collect()}
    want = {r.g: (r.n, r.m) for r in df.groupBy("g").agg(F.count("v").alias("n"),
                                                          F.median("v").alias("m")).collect()}
    assert set(got) == set(want)
    for g, (n, m) in want.items():
        assert got[g][0] == n and abs(got[g][1] - m) < 1e-9, g

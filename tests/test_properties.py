"""Invariants over the small and odd table folders: subtotals add up, money
is neither lost nor doubled between steps, pair tables are symmetric."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.expenses import MONTH_COLS
from ledgerlake.operators.quantiles import median_of_counts
from ledgerlake.plans import budget_jobs, expense_jobs, market_jobs, portfolio_jobs

SCALES = ["sf0.001", "odd"]


def _dir(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_summary_subtotals_add_up(spark, scale):
    s = expense_jobs.monthly_summary(spark, _dir(scale))
    cols = MONTH_COLS + ["year_total"]
    cats = s.filter("level = 'category'").groupBy("owner_id", "txn_type").agg(
        *[F.sum(c).alias(c) for c in cols])
    types = s.filter("level = 'type'").select("owner_id", "txn_type", *cols)
    assert cats.exceptAll(types).count() == 0 and types.exceptAll(cats).count() == 0
    by_type = s.filter("level = 'type'").groupBy("owner_id").agg(*[F.sum(c).alias(c) for c in cols])
    grand = s.filter("level = 'grand'").select("owner_id", *cols)
    assert by_type.exceptAll(grand).count() == 0 and grand.exceptAll(by_type).count() == 0
    per_owner = s.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n"), F.max("row_no").alias("m"),
                                          F.countDistinct("row_no").alias("d"))
    assert per_owner.filter("n <> m or n <> d").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_budget_money_is_routed_or_reported(spark, scale):
    routed = budget_jobs.resolve_budget_line(spark, _dir(scale))
    rollup = budget_jobs.budget_rollup(spark, _dir(scale))
    signed = rollup.select(F.when(F.col("sheet") == "Expense", -F.col("amount"))
                           .otherwise(F.col("amount")).alias("a")).agg(F.sum("a")).first()[0] or Decimal(0)
    with_sheet = routed.join(rollup.select("owner_id").distinct(), "owner_id", "left_semi")
    total_sheet = with_sheet.agg(F.sum("total")).first()[0] or Decimal(0)
    dropped_sheet = with_sheet.filter("route = 'dropped'").agg(F.sum("total")).first()[0] or Decimal(0)
    assert signed == total_sheet - dropped_sheet


@pytest.mark.parametrize("scale", SCALES)
def test_holdings_keep_market_value(spark, scale):
    primary = portfolio_jobs.read_sectioned_positions(spark, _dir(scale)).agg(F.sum("market_value")).first()[0]
    secondary = portfolio_jobs.read_flat_positions(spark, _dir(scale)).agg(F.sum("market_value")).first()[0]
    consolidated = portfolio_jobs.consolidate_holdings(spark, _dir(scale)).agg(F.sum("market_value")).first()[0]
    assert consolidated == (primary or 0) + (secondary or 0)
    income = portfolio_jobs.account_income(spark, _dir(scale))
    attached = portfolio_jobs.attach_income(spark, _dir(scale))
    matched = (income.join(attached.withColumn("account_key", F.translate(F.lower("account_name"), " _", ""))
                           .select("owner_id", "symbol", "account_key").distinct(),
                           ["owner_id", "symbol", "account_key"], "left_semi")
               .agg(F.sum("annual_income")).first()[0] or 0)
    assert attached.agg(F.sum("annual_income")).first()[0] == matched


@pytest.mark.parametrize("scale", SCALES)
def test_pair_tables_are_symmetric(spark, scale):
    cov = market_jobs.return_covariance(spark, _dir(scale))
    a = cov.alias("a").join(cov.alias("b"), (F.col("a.symbol_a") == F.col("b.symbol_b"))
                            & (F.col("a.symbol_b") == F.col("b.symbol_a")))
    assert a.count() == cov.count()
    assert a.filter(~F.col("a.covariance").eqNullSafe(F.col("b.covariance"))
                    | (F.col("a.shared_months") != F.col("b.shared_months"))).count() == 0
    corr = market_jobs.return_correlation(spark, _dir(scale))
    diag = corr.filter(F.col("symbol_a") == F.col("symbol_b"))
    assert diag.filter(F.col("correlation").isNotNull() & (F.col("correlation") != 1.0)).count() == 0
    assert corr.filter(F.abs("correlation") > 1.0 + 1e-12).count() == 0


def test_median_of_counts_matches_sorting(spark):
    """One group holds most rows, another repeats two values, one has a single value, one none."""
    random = np.random.default_rng(3)
    groups = {1: (10 ** random.uniform(0, 7, 20_001)).astype(int).tolist(), 2: [5] * 7 + [99_999] * 7, 3: [0], 4: [None], 5: [0, 1, 10, 1000]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v long").groupBy("g", "v").count()
    found = {r.g: r.median for r in median_of_counts(df, ["g"], "v", "count").collect()}
    assert found == {g: float(np.median(values)) for g, values in groups.items() if g != 4}

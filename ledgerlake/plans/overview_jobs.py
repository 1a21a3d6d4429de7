"""Queries that combine the expense, portfolio and market sides of a
household: the one-row overview and the dividend cross-check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import INCOME, MONEY, QTY
from ledgerlake.operators import dashboard as db
from ledgerlake.operators import expenses as ex
from ledgerlake.operators.expenses import EXPENSE, INCOME as INCOME_TYPE
from ledgerlake.plans.context import Inputs
from ledgerlake.plans.market_jobs import MarketInputs
from ledgerlake.plans.portfolio_jobs import PortfolioInputs
from ledgerlake.sources.broker import CASH


def household_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per household: its report year with Expense and Income
    subtotals, transaction count, alert counts and portfolio totals.

    Every part is a per-owner aggregate joined to the households table, so
    the join sides have one row per owner.
    """
    inp = Inputs(spark, tables_dir).materialize()
    types = inp.summary.filter(F.col("level") == "type")
    sides = (types.groupBy("owner_id", "target_year")
             .agg(F.sum(F.when(F.col("txn_type") == EXPENSE, F.col("year_total"))).alias("_exp"),
                  F.sum(F.when(F.col("txn_type") == INCOME_TYPE, F.col("year_total"))).alias("_inc")))
    exported = inp.target.select("owner_id", "target_year").join(
        sides.drop("target_year"), on="owner_id", how="left")
    counts = inp.current.select("owner_id", F.col("line_count").alias("_rows"))
    unmapped = inp.unmapped.groupBy("owner_id").agg(F.count(F.lit(1)).alias("_unmapped"))
    abnormal = (ex.flagged_rows(inp.transactions, inp.thresholds)
                .groupBy("owner_id").agg(F.count(F.lit(1)).alias("_abnormal")))
    kpis = db.portfolio_kpis(PortfolioInputs(spark, tables_dir).holdings).select(
        "owner_id", "total_value", "total_income")
    has_export = F.col("target_year").isNotNull()
    return (inp.tables.households.select("owner_id")
            .join(exported, "owner_id", "left")
            .join(counts, "owner_id", "left")
            .join(unmapped, "owner_id", "left")
            .join(abnormal, "owner_id", "left")
            .join(kpis, "owner_id", "left")
            .select("owner_id", F.col("target_year").cast("int").alias("target_year"),
                    F.when(has_export, F.coalesce("_exp", F.lit(0))).cast(MONEY).alias("expense_total"),
                    F.when(has_export, F.coalesce("_inc", F.lit(0))).cast(MONEY).alias("income_total"),
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("txn_count"),
                    F.coalesce("_unmapped", F.lit(0)).cast("long").alias("unmapped_count"),
                    F.coalesce("_abnormal", F.lit(0)).cast("long").alias("abnormal_count"),
                    F.col("total_value").cast(MONEY).alias("total_value"),
                    F.col("total_income").cast(INCOME).alias("total_income")))


def dividend_income_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holding symbol's estimated income beside what its quantity
    earned from last year's dividends per share (as of 2026-01-01).

    Per owner and symbol except cash: quantity and estimated income summed
    over accounts; dividends per share from the market side, null when the
    symbol has no usable quote; trailing income rounded half-even to 6 places.
    """
    holdings = PortfolioInputs(spark, tables_dir).holdings.filter(F.col("symbol") != CASH)
    per_symbol = (holdings.groupBy("owner_id", "symbol")
                  .agg(F.sum("quantity").cast(QTY).alias("quantity"),
                       F.sum("annual_income").cast(INCOME).alias("annual_income")))
    dps = MarketInputs(spark, tables_dir).dividends.select(
        "symbol", F.col("dividends").alias("dividend_per_share"))
    return (per_symbol.join(dps, on="symbol", how="left")
            .select("owner_id", "symbol", "quantity", "annual_income",
                    F.col("dividend_per_share").cast(QTY).alias("dividend_per_share"),
                    F.bround(F.col("quantity") * F.col("dividend_per_share"), 6).cast(QTY)
                    .alias("trailing_income")))

"""Plan properties: filters and columns reach the Parquet scan, no window
runs over a single partition, Python runs only where designed, and one
household's rows never change another's results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import budget_jobs, expense_jobs, market_jobs, portfolio_jobs
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    expense_jobs.monthly_summary, expense_jobs.transaction_register,
    expense_jobs.abnormal_transactions, expense_jobs.category_benchmark,
    budget_jobs.cash_flow, budget_jobs.budget_rollup,
    portfolio_jobs.consolidate_holdings, portfolio_jobs.allocation_summary,
    market_jobs.monthly_returns, market_jobs.daily_returns,
])
def test_no_single_partition_exchange_and_no_python(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_price_filters_reach_the_scan(spark, small_dir):
    plan = _plan(market_jobs.select_prices(spark, small_dir))
    assert "PushedFilters: [IsNotNull(trade_date), IsNotNull(close), GreaterThanOrEqual(trade_date" in plan \
        or ("GreaterThanOrEqual(trade_date" in plan and "LessThan(trade_date" in plan)


def test_ledger_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(expense_jobs.monthly_summary(spark, small_dir))
    assert "description" not in plan and "account" not in plan


def test_owners_do_not_affect_each_other(spark, small_dir, tmp_path):
    from ledgerlake.sources.tables import read_table
    tables = {n: read_table(spark, small_dir, n)
              for n in ["households", "ledger_rows", "lookup_rows", "budget_cells", "broker_files",
                        "quotes", "payouts"]}
    owners = [r[0] for r in tables["households"].select("owner_id").orderBy("owner_id").limit(3).collect()]
    subset = {n: (df.filter(F.col("owner_id").isin(owners)) if "owner_id" in df.columns else df)
              for n, df in tables.items()}
    folder = fixtures.write_tables(spark, str(tmp_path / "subset"), subset)
    for fn in (expense_jobs.monthly_summary, budget_jobs.budget_rollup, portfolio_jobs.consolidate_holdings):
        full = fn(spark, small_dir).filter(F.col("owner_id").isin(owners))
        part = fn(spark, folder)
        assert sorted(full.collect()) == sorted(part.collect())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = sorted(expense_jobs.transaction_register(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(expense_jobs.transaction_register(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after

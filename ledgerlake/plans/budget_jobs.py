"""Budget queries over a folder of tables: each takes ``(spark, tables_dir)``.

The sheet views read ``budget_cells`` only; routing and rollup also read the
current transaction export and the households' lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import budget as bd
from ledgerlake.plans.context import Inputs
from ledgerlake.session import new_run_dir


def read_budget_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every household budget sheet as (line, year, amount) rows."""
    return Inputs(spark, tables_dir).grid


def resolve_budget_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Expense and Income category routed to a budget line, Others, or dropped."""
    return Inputs(spark, tables_dir).resolved


def budget_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual amount per budget line, ready to write into the sheet's target year."""
    return Inputs(spark, tables_dir).rollup


def budget_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that fell to the Others line or out of the budget."""
    return Inputs(spark, tables_dir).unmatched


def budget_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's total per year, recomputed from its lines."""
    return Inputs(spark, tables_dir).budget_totals


def recent_budget_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest years of each budget sheet."""
    return Inputs(spark, tables_dir).recent_years


def budget_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years a household's cash-flow view covers."""
    return bd.budget_years(Inputs(spark, tables_dir).recent_years)


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly income, expense, net and savings rate from the budget sheets."""
    return Inputs(spark, tables_dir).cash_flow


def latest_year_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cash-flow year of each household."""
    return bd.latest_year_review(Inputs(spark, tables_dir).cash_flow)


def budget_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget lines by recent year as a wide table per sheet."""
    inp = Inputs(spark, tables_dir)
    return bd.budget_ledger(inp.grid, inp.recent_years)


def cash_flow_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash flow as one row per household, year and flow (chart data)."""
    return bd.cash_flow_long(Inputs(spark, tables_dir).cash_flow)


def budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned budget value beside the actual rollup for the target year."""
    inp = Inputs(spark, tables_dir)
    return bd.budget_vs_actual(inp.rollup, inp.grid)


def run_upsert_budget_year(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Budget sheets with the target year's column replaced or added.

    Writes the new sheets to ``out_dir``/budget_grid and the sheets rejected
    for lacking a Total row to ``out_dir``/rejected_sheets; the input sheets
    stay as they are. Returns the new sheets as written.
    """
    inp = Inputs(spark, tables_dir)
    inp.upserted.write.parquet(f"{out_dir}/budget_grid")
    bd.rejected_sheets(inp.sheets).write.parquet(f"{out_dir}/rejected_sheets")
    return spark.read.parquet(f"{out_dir}/budget_grid")


def upsert_budget_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The budget update writing into a fresh folder under the shared work folder."""
    return run_upsert_budget_year(spark, tables_dir, new_run_dir(spark, "budget-update"))


def run_cash_flow_dashboard_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Yearly cash flow over recent budget years; the budget ledger, the long
    form and the latest-year review are written under ``out_dir``."""
    inp = Inputs(spark, tables_dir)
    flows = inp.cash_flow
    flows.write.mode("overwrite").parquet(f"{out_dir}/cash_flow")
    bd.budget_ledger(inp.grid, inp.recent_years).write.mode("overwrite").parquet(
        f"{out_dir}/budget_ledger")
    bd.cash_flow_long(flows).write.mode("overwrite").parquet(f"{out_dir}/cash_flow_long")
    bd.latest_year_review(flows).write.mode("overwrite").parquet(f"{out_dir}/latest_year_review")
    return spark.read.parquet(f"{out_dir}/cash_flow")


def cash_flow_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash-flow dashboard job writing into a fresh folder under the shared work folder."""
    return run_cash_flow_dashboard_job(spark, tables_dir, new_run_dir(spark, "cash-flow-dashboard"))


def budget_burn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each Expense budget line spent so far against the share of the year passed."""
    inp = Inputs(spark, tables_dir)
    return bd.budget_burn_rate(bd.budget_vs_actual(inp.year_rollup, inp.grid), inp.transactions, inp.target)

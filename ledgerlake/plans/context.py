"""Shared intermediate DataFrames of the jobs over one folder of tables.

Every job builds its inputs here, so a query plan that needs, say, the
current exports and the month statistics describes them once; Spark then
reuses the identical shuffles within one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import budget as bd
from ledgerlake.operators import expenses as ex
from ledgerlake.session import saved
from ledgerlake.sources import budget_grid, ledger
from ledgerlake.sources.tables import Tables


class Inputs:
    """Lazily built DataFrames for the jobs over ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    def materialize(self) -> "Inputs":
        """Save the current-export table, its rows and their month sums in the
        shared work folder, for jobs that derive several outputs from them:
        later stages read the columns they need there instead of rescanning
        the ledger, and the rows are summed once."""
        self.current = saved(self.current, "current")
        self.transactions = saved(self.transactions, "transactions")
        self.stats = saved(self.stats, "month-stats")
        return self

    def materialize_alerts(self) -> "Inputs":
        """Also save the three small alert tables (unmapped categories,
        budget misses, abnormal rows), each read twice when alerts are
        numbered and rendered."""
        self.materialize()
        self.unmapped = saved(self.unmapped, "unmapped")
        self.unmatched = saved(self.unmatched, "unmatched")
        self.abnormal = saved(self.abnormal, "abnormal")
        return self

    # --- expenses -------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return ledger.latest_export(self.tables.ledger_rows)

    @cached_property
    def transactions(self) -> DataFrame:
        return ledger.read_transactions(self.tables.ledger_rows, self.current)

    @cached_property
    def types(self) -> DataFrame:
        return ex.category_types(self.tables.lookup_rows)

    @cached_property
    def stats(self) -> DataFrame:
        return ex.month_stats(self.transactions)

    @cached_property
    def target(self) -> DataFrame:
        return ex.infer_target_year(self.current, self.stats)

    @cached_property
    def tagged(self) -> DataFrame:
        return ex.tag_transactions(self.transactions, self.types)

    @cached_property
    def pivot(self) -> DataFrame:
        return ex.monthly_category_pivot(self.stats, self.types, self.target)

    @cached_property
    def summary(self) -> DataFrame:
        return ex.monthly_summary(self.pivot)

    @cached_property
    def unmapped(self) -> DataFrame:
        return ex.unmapped_categories(self.stats, self.types)

    @cached_property
    def thresholds(self) -> DataFrame:
        # Small, costly, and read at each step that ranks outliers: saved once.
        return saved(ex.category_thresholds(self.transactions, self.types), "thresholds")

    @cached_property
    def abnormal(self) -> DataFrame:
        return ex.abnormal_transactions(self.transactions, self.thresholds)

    # --- budget ---------------------------------------------------------
    @cached_property
    def sheets(self) -> DataFrame:
        # One small row per sheet, from which lines, years and amounts unfold.
        return saved(budget_grid.budget_sheets(self.tables.budget_cells), "budget-sheets")

    @cached_property
    def lines(self) -> DataFrame:
        return budget_grid.budget_lines(self.sheets)

    @cached_property
    def year_cols(self) -> DataFrame:
        return budget_grid.year_columns(self.sheets)

    @cached_property
    def grid(self) -> DataFrame:
        return budget_grid.read_budget_grid(self.sheets)

    @cached_property
    def resolved(self) -> DataFrame:
        totals = bd.category_totals(self.stats, self.types)
        return bd.resolve_budget_line(totals, bd.budget_aliases(self.tables.lookup_rows), self.lines)

    @cached_property
    def rollup(self) -> DataFrame:
        return bd.budget_rollup(self.resolved, self.lines, self.target)

    @cached_property
    def year_rollup(self) -> DataFrame:
        """The rollup over transactions dated in the target year only."""
        in_year = self.stats.join(self.target.select("owner_id", F.col("target_year").alias("year")),
                                  ["owner_id", "year"], "left_semi")
        resolved = bd.resolve_budget_line(bd.category_totals(in_year, self.types),
                                          bd.budget_aliases(self.tables.lookup_rows), self.lines)
        return bd.budget_rollup(resolved, self.lines, self.target)

    @cached_property
    def unmatched(self) -> DataFrame:
        return bd.budget_unmatched(self.resolved)

    @cached_property
    def budget_totals(self) -> DataFrame:
        return bd.budget_totals(self.grid)

    @cached_property
    def recent_years(self) -> DataFrame:
        return bd.recent_budget_years(self.year_cols)

    @cached_property
    def cash_flow(self) -> DataFrame:
        return bd.cash_flow(self.budget_totals, self.recent_years)

    @cached_property
    def upserted(self) -> DataFrame:
        return bd.upsert_budget_year(self.sheets, self.rollup)

"""Expense queries over a folder of tables: each takes ``(spark, tables_dir)``
and returns a DataFrame, reading ``ledger_rows`` and ``lookup_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import alerts as al
from ledgerlake.operators import budget as bd
from ledgerlake.operators import expenses as ex
from ledgerlake.plans.context import Inputs
from ledgerlake.session import new_run_dir, saved
from ledgerlake.sources import budget_grid, lookups


def latest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's current export: the newest file, the only one used."""
    return Inputs(spark, tables_dir).current


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each household's current export with the category cleaned."""
    return Inputs(spark, tables_dir).transactions


def read_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lookup files as clean key-to-value rows; the last line for a key wins."""
    return lookups.read_lookups(Inputs(spark, tables_dir).tables.lookup_rows)


def tag_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-export rows with their type from the household's own lookup."""
    return Inputs(spark, tables_dir).tagged


def infer_target_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar year each household's current export reports on."""
    return Inputs(spark, tables_dir).target


def monthly_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed sums per type and category for each month of the target year."""
    return Inputs(spark, tables_dir).pivot


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report: categories, type subtotals and a grand total, in order."""
    return Inputs(spark, tables_dir).summary


def unmapped_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories a household has not mapped to a type, with counts and totals."""
    return Inputs(spark, tables_dir).unmapped


def category_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size limit of each Expense or Income category (exact median)."""
    return Inputs(spark, tables_dir).thresholds


def approx_category_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size limits with a bounded-memory approximate median."""
    inp = Inputs(spark, tables_dir)
    return ex.approx_category_thresholds(inp.transactions, inp.types)


def abnormal_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions unusually large for their category, ranked by size."""
    return Inputs(spark, tables_dir).abnormal


def transaction_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged current-export rows numbered in date order."""
    return ex.transaction_register(Inputs(spark, tables_dir).tagged)


def category_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending per category and month across households, with the median household."""
    inp = Inputs(spark, tables_dir)
    return ex.category_benchmark(inp.transactions, inp.types)


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of each household's unmapped, budget and abnormal alerts."""
    inp = Inputs(spark, tables_dir).materialize_alerts()
    return al.alert_feed(inp.unmapped, inp.unmatched, inp.abnormal)


def alert_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's alerts rendered as plain-text log lines."""
    inp = Inputs(spark, tables_dir).materialize_alerts()
    return al.alert_log_text(inp.tables.households, inp.unmapped, inp.unmatched, inp.abnormal)


def parse_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the alert logs, save them, and read the saved logs back into
    section and item rows (the dashboard reads logs, not the alert tables)."""
    path = f"{new_run_dir(spark, 'alert-logs')}/alert_log"
    alert_log_text(spark, tables_dir).write.mode("overwrite").parquet(path)
    return al.parse_alert_log(spark.read.parquet(path))


def run_expense_report_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The household expense report over each owner's newest export.

    Writes under ``out_dir``: the current export per owner, the transaction
    register, the monthly summary, the category lookup sorted by category, the
    alert feed and its text log, the updated budget sheets (as cells, a new location; the input is never
    touched) and the sheets rejected for lacking a Total row. Returns the
    monthly summary as written.

    The current-export rows feed four outputs, so they are checkpointed
    once into the shared work folder: later stages read them back instead
    of rescanning the ledger, and a lost executor does not replay the scan.
    """
    inp = Inputs(spark, tables_dir).materialize_alerts()
    inp.current.write.mode("overwrite").parquet(f"{out_dir}/current_exports")
    ex.transaction_register(inp.tagged).write.mode("overwrite").parquet(f"{out_dir}/register")
    inp.summary.write.mode("overwrite").parquet(f"{out_dir}/monthly_summary")
    by_category = ["owner_id", "category"]
    lookups.lookup_map(inp.tables.lookup_rows, lookups.CATEGORY_TYPE, "category", "txn_type").repartitionByRange(*by_category) \
        .sortWithinPartitions(*by_category).write.mode("overwrite").parquet(f"{out_dir}/category_lookup")
    al.alert_feed(inp.unmapped, inp.unmatched, inp.abnormal).write.mode("overwrite").parquet(
        f"{out_dir}/alert_feed")
    al.alert_log_text(inp.tables.households, inp.unmapped, inp.unmatched, inp.abnormal) \
        .write.mode("overwrite").parquet(f"{out_dir}/alert_log")
    # Saved first, as headings, labels, amounts and totals each read the updated sheets.
    budget_grid.grid_to_cells(saved(inp.upserted, "updated-budget")).write.mode("overwrite").parquet(
        f"{out_dir}/budget_cells")
    bd.rejected_sheets(inp.sheets).write.mode("overwrite").parquet(
        f"{out_dir}/rejected_budget_sheets")
    return spark.read.parquet(f"{out_dir}/monthly_summary")


def expense_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense report job writing into a fresh folder under the shared work folder."""
    return run_expense_report_job(spark, tables_dir, new_run_dir(spark, "expense-report"))


def category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each household's spending per category."""
    inp = Inputs(spark, tables_dir)
    return ex.category_trend(inp.transactions, inp.types)

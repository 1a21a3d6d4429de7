"""Budget: route categories to budget lines, roll up actuals, and build the
multi-year cash-flow views from the budget sheets.

All inputs here are per-category or per-line aggregates (one row per owner
and category, or per sheet line), never raw ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, from_cents
from ledgerlake.functions.text import label_key
from ledgerlake.operators.expenses import EXPENSE, INCOME, with_type
from ledgerlake.sources.budget_grid import SHEET_KEYS
from ledgerlake.sources.lookups import BUDGET_ALIAS, lookup_map

BUDGET_SHEETS = (EXPENSE, INCOME)
OTHERS_LINE = "Others"
RECENT_YEARS = 5


def category_totals(stats: DataFrame, types: DataFrame) -> DataFrame:
    """Signed total over all dates per Expense or Income category (0 if all null)."""
    per_cat = (stats.groupBy("owner_id", "category")
               .agg(from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("total")))
    return (with_type(per_cat, types).filter(F.col("txn_type").isin(*BUDGET_SHEETS))
            .select("owner_id", "txn_type", "category", "total"))


def budget_aliases(lookup_rows: DataFrame) -> DataFrame:
    """Each owner's category-to-budget-line aliases: (owner_id, category, alias)."""
    return lookup_map(lookup_rows, BUDGET_ALIAS, "category", "alias")


def resolve_budget_line(totals: DataFrame, aliases: DataFrame, lines: DataFrame) -> DataFrame:
    """Route each Expense or Income category to a line of the same-named sheet.

    1. an alias: the first line whose label equals the alias ignoring case and
       outer whitespace (route ``alias``), or ``dropped`` when none does;
    2. no alias: the first line equal to the category the same way (``name``);
    3. else the first line labelled exactly ``Others`` (``others``);
    4. else ``dropped``; budget_line and line_no are then null.
    """
    by_key = (lines.groupBy("owner_id", "sheet", label_key("label").alias("match_key"))
              .agg(F.min_by(F.struct("line_no", "label"), "line_no").alias("_m"))
              .select("owner_id", F.col("sheet").alias("txn_type"), "match_key",
                      F.col("_m.line_no").alias("m_line"), F.col("_m.label").alias("m_label")))
    others = (lines.filter(F.col("label") == OTHERS_LINE)
              .groupBy("owner_id", "sheet").agg(F.min("line_no").alias("o_line"))
              .select("owner_id", F.col("sheet").alias("txn_type"), "o_line"))
    routed = (totals.join(aliases, on=["owner_id", "category"], how="left")
              .withColumn("match_key", label_key(F.coalesce(F.col("alias"), F.col("category"))))
              .join(by_key, on=["owner_id", "txn_type", "match_key"], how="left")
              .join(others, on=["owner_id", "txn_type"], how="left"))
    has_alias = F.col("alias").isNotNull()
    matched = F.col("m_line").isNotNull()
    route = (F.when(has_alias, F.when(matched, F.lit("alias")).otherwise(F.lit("dropped")))
             .when(matched, F.lit("name"))
             .when(F.col("o_line").isNotNull(), F.lit("others"))
             .otherwise(F.lit("dropped")))
    return (routed.withColumn("route", route)
            .select("owner_id", "txn_type", "category", "total", "route",
                    F.when(F.col("route").isin("alias", "name"), F.col("m_label"))
                    .when(F.col("route") == "others", F.lit(OTHERS_LINE)).alias("budget_line"),
                    F.when(F.col("route").isin("alias", "name"), F.col("m_line"))
                    .when(F.col("route") == "others", F.col("o_line")).cast("int").alias("line_no")))


def budget_unmatched(resolved: DataFrame) -> DataFrame:
    """Categories that fell to ``Others`` or were dropped, with raw signed totals."""
    return (resolved.filter(F.col("route").isin("others", "dropped"))
            .select("owner_id", "txn_type", "category", "total", "route"))


def budget_rollup(resolved: DataFrame, lines: DataFrame, target: DataFrame) -> DataFrame:
    """Actual amount per budget line for owners with a current export.

    Sums the routed category totals of every date (not only the target year);
    Expense is negated so refunds reduce it. Every kept line of the Expense
    and Income sheets appears, 0 when nothing was routed to it; a repeated
    label only receives amounts on its first line.
    """
    sums = (resolved.filter(F.col("line_no").isNotNull())
            .groupBy("owner_id", F.col("txn_type").alias("sheet"), "line_no")
            .agg(F.sum("total").alias("routed")))
    sheet_lines = lines.filter(F.col("sheet").isin(*BUDGET_SHEETS))
    signed = F.when(F.col("sheet") == EXPENSE, -F.col("routed")).otherwise(F.col("routed"))
    return (sheet_lines.join(target.select("owner_id", "target_year"), on="owner_id", how="inner")
            .join(sums, on=["owner_id", "sheet", "line_no"], how="left")
            .select("owner_id", "sheet", "line_no", "label", "target_year",
                    F.coalesce(signed, F.lit(0)).cast(MONEY).alias("amount")))


def budget_totals(grid: DataFrame) -> DataFrame:
    """Sheet total per year, recomputed from the lines (the Total row is never read)."""
    return (grid.groupBy("owner_id", "sheet", "year")
            .agg(F.sum("amount").cast(MONEY).alias("total")))


def recent_budget_years(year_cols: DataFrame, n: int = RECENT_YEARS) -> DataFrame:
    """The ``n`` latest distinct year columns per sheet; recency 1 is the newest."""
    w = Window.partitionBy(*SHEET_KEYS).orderBy(F.col("year").desc())
    return (year_cols.select(*SHEET_KEYS, "year").distinct()
            .withColumn("recency", F.row_number().over(w).cast("int"))
            .filter(F.col("recency") <= n))


def budget_years(recent: DataFrame) -> DataFrame:
    """Distinct union of the recent Expense and Income years per owner."""
    return (recent.filter(F.col("sheet").isin(*BUDGET_SHEETS))
            .select("owner_id", "year").distinct())


def cash_flow(totals: DataFrame, recent: DataFrame) -> DataFrame:
    """Income, expense, net and savings rate per owner and covered year.

    A side counts only in its own sheet's recent years; otherwise it is 0.
    The savings rate is 100 * net / income when income is positive, else 0.
    """
    def side(sheet: str, name: str) -> DataFrame:
        return (recent.filter(F.col("sheet") == sheet)
                .join(totals, on=["owner_id", "sheet", "year"], how="left")
                .select("owner_id", "year", F.coalesce("total", F.lit(0)).alias(name)))

    years = budget_years(recent)
    flows = (years.join(side(INCOME, "income"), on=["owner_id", "year"], how="left")
             .join(side(EXPENSE, "expense"), on=["owner_id", "year"], how="left")
             .select("owner_id", "year",
                     F.coalesce("income", F.lit(0)).cast(MONEY).alias("income"),
                     F.coalesce("expense", F.lit(0)).cast(MONEY).alias("expense")))
    net = (F.col("income") - F.col("expense")).cast(MONEY)
    rate = F.when(F.col("income") > 0,
                  F.lit(100.0) * F.col("net").cast("double") / F.col("income").cast("double")
                  ).otherwise(F.lit(0.0))
    return (flows.withColumn("net", net)
            .withColumn("savings_rate", rate.cast("double"))
            .select("owner_id", F.col("year").cast("int").alias("year"),
                    "income", "expense", "net", "savings_rate"))


def latest_year_review(flows: DataFrame) -> DataFrame:
    """The newest year's cash-flow row per owner."""
    newest = (flows.groupBy("owner_id")
              .agg(F.max_by(F.struct("year", "income", "expense", "net", "savings_rate"), "year")
                   .alias("_r")))
    return newest.select("owner_id", "_r.year", "_r.income", "_r.expense", "_r.net",
                         "_r.savings_rate")


def cash_flow_long(flows: DataFrame) -> DataFrame:
    """Cash flow melted to (owner_id, year, flow, amount), flow Income or Expense."""
    return (flows.select("owner_id", "year", F.col("income").alias("Income"),
                         F.col("expense").alias("Expense"))
            .unpivot(["owner_id", "year"], ["Income", "Expense"], "flow", "amount")
            .select("owner_id", "year", "flow", F.col("amount").cast(MONEY).alias("amount")))


def budget_ledger(grid: DataFrame, recent: DataFrame, n: int = RECENT_YEARS) -> DataFrame:
    """Budget lines by recent year as a wide table, one row per sheet line in
    sheet order.

    Years differ between households, so the wide columns are positional:
    ``year_1``/``amount_1`` is the oldest of the sheet's recent years and
    ``year_{n}``/``amount_{n}`` the newest slot used; unused slots are null.
    """
    slotted = grid.join(recent, on=["owner_id", "sheet", "year"], how="inner")
    counts = recent.groupBy(*SHEET_KEYS).agg(F.count(F.lit(1)).alias("_k"))
    slotted = (slotted.join(counts, on=SHEET_KEYS)
               .withColumn("slot", (F.col("_k") - F.col("recency") + 1).cast("int")))
    aggs = []
    for i in range(1, n + 1):
        aggs.append(F.max(F.when(F.col("slot") == i, F.col("year"))).alias(f"year_{i}"))
        aggs.append(F.max(F.when(F.col("slot") == i, F.col("amount"))).cast(MONEY).alias(f"amount_{i}"))
    return slotted.groupBy("owner_id", "sheet", "line_no", "label").agg(*aggs)


def budget_vs_actual(rollup: DataFrame, grid: DataFrame) -> DataFrame:
    """The sheet's planned value for the target year beside the actual rollup."""
    planned = grid.select("owner_id", "sheet", "line_no", F.col("year").alias("target_year"),
                          F.col("amount").alias("planned"))
    return (rollup.join(planned, on=["owner_id", "sheet", "line_no", "target_year"], how="left")
            .select("owner_id", "sheet", "line_no", "label", "target_year",
                    F.col("planned").cast(MONEY).alias("planned"),
                    F.col("amount").alias("actual"),
                    (F.col("amount") - F.col("planned")).cast(MONEY).alias("difference")))


def upsert_budget_year(sheets: DataFrame, rollup: DataFrame) -> DataFrame:
    """Replace or add the target year's column of every sheet with the rollup.

    ``sheets`` has one row per sheet (``budget_sheets``), so one join brings
    the new column to it. Sheets without a ``Total`` row are rejected (no
    rows). For owners with a current export every line gets the target year's
    rollup rounded half-even to cents (0 with no activity) and keeps its other
    years; owners without one keep their grid as it is. Of several columns for
    one year the leftmost counts. Applying it to its own output changes
    nothing.
    """
    new = (rollup.groupBy(*SHEET_KEYS).agg(
        F.max("target_year").alias("target_year"),
        F.map_from_entries(F.collect_list(F.struct("line_no", "amount"))).alias("new")))
    valid = sheets.filter(F.col("has_total") & F.col("sheet").isin(*BUDGET_SHEETS)).join(new, SHEET_KEYS, "left")
    all_years = F.array_distinct(F.when(F.col("new").isNull(), F.col("years"))
                                 .otherwise(F.concat("years", F.array("target_year"))))
    cells = (valid.withColumn("all_years", all_years).withColumn("line", F.explode("lines"))
             .withColumn("year", F.explode("all_years")))
    # Position 0 (a year the sheet did not have) would be an error in element_at.
    at = F.nullif(F.array_position("years", F.col("year")), F.lit(0)).cast("int")
    amount = (F.when(F.col("year") == F.col("target_year"), F.bround(F.try_element_at("new", F.col("line.line_no")), 2))
              .otherwise(F.try_element_at("line.amounts", at)))
    return cells.select(*SHEET_KEYS, "line.line_no", "line.label", "year",
                        F.coalesce(amount, F.lit(0)).cast(MONEY).alias("amount"))


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets that cannot be updated because they lack a ``Total`` row."""
    return (sheets.filter(~F.col("has_total"))
            .select(*SHEET_KEYS, F.lit("no Total row").alias("reason")))


def budget_burn_rate(vs_actual: DataFrame, transactions: DataFrame, target: DataFrame) -> DataFrame:
    """How fast each Expense budget line is being spent against the calendar.

    ``as_of`` is the latest transaction date of the owner's current export in
    its target year; ``elapsed_pct`` the share of that year passed by then;
    ``vs_actual`` should hold that year's spending only;
    ``spent_pct`` the actual rollup as a percent of the planned amount (null
    unless planned is positive); ``pace_pct`` their difference (above 0:
    ahead of the calendar). Columns: owner_id, line_no, label, target_year,
    as_of, planned, actual, spent_pct, elapsed_pct, pace_pct.
    """
    as_of = (transactions.join(target.select("owner_id", "target_year"), "owner_id")
             .filter(F.year("txn_date") == F.col("target_year"))
             .groupBy("owner_id").agg(F.max("txn_date").alias("as_of")))
    days_in_year = F.dayofyear(F.make_date(F.col("target_year"), F.lit(12), F.lit(31)))
    elapsed = F.lit(100.0) * F.dayofyear("as_of") / days_in_year
    spent = F.when(F.col("planned") > 0,
                   F.lit(100.0) * F.col("actual").cast("double") / F.col("planned").cast("double"))
    return (vs_actual.filter(F.col("sheet") == EXPENSE)
            .join(as_of, "owner_id", "left")
            .select("owner_id", "line_no", "label", "target_year", "as_of", "planned", "actual",
                    spent.alias("spent_pct"), elapsed.cast("double").alias("elapsed_pct"))
            .withColumn("pace_pct", F.col("spent_pct") - F.col("elapsed_pct")))

"""Expense analysis over each household's current transaction export.

Most reports here only need per-category or per-month sums, so they start
from ``month_stats`` — one row per owner, category and calendar month — and
join the small lookup tables to that aggregate, not to the ledger rows. Only
row-level outputs (the tagged register, outliers) join lookups to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, from_cents, to_cents
from ledgerlake.operators.numbering import sorted_row_number
from ledgerlake.operators.quantiles import exact_median, median_of_counts
from ledgerlake.session import saved
from ledgerlake.sources.lookups import CATEGORY_TYPE, read_lookups

UNMAPPED = "UNMAPPED"
EXPENSE = "Expense"
INCOME = "Income"
TRANSFER = "Transfer"
ABNORMAL_TYPES = (EXPENSE, INCOME)

# Defaults of the outlier rule: a category with at least MIN_CATEGORY_COUNT
# rows is abnormal above MEDIAN_MULTIPLIER times its median absolute amount,
# never below FLOOR_THRESHOLD dollars; thinner categories use the floor.
MEDIAN_MULTIPLIER = 8.0
MIN_CATEGORY_COUNT = 5
FLOOR_THRESHOLD = 2000.0

# File names of the form YYYY-MM-DD_thru_YYYY-MM-DD name the period exported.
PERIOD_FILE_NAME = r"([0-9]{4})-[0-9]{2}-[0-9]{2}_thru_[0-9]{4}-[0-9]{2}-[0-9]{2}"

MONTH_COLS = [f"m{m:02d}" for m in range(1, 13)]


def category_types(lookup_rows: DataFrame) -> DataFrame:
    """Each owner's category-to-type lookup; empty types are left out so that
    they read as unmapped. Columns: owner_id, category, txn_type."""
    return (read_lookups(lookup_rows, CATEGORY_TYPE)
            .filter(F.col("value") != "")
            .select("owner_id", F.col("key").alias("category"), F.col("value").alias("txn_type")))


def with_type(df: DataFrame, types: DataFrame) -> DataFrame:
    """Attach ``txn_type`` by exact, case-sensitive category; unknown is UNMAPPED."""
    return (df.join(types, on=["owner_id", "category"], how="left")
            .withColumn("txn_type", F.coalesce(F.col("txn_type"), F.lit(UNMAPPED))))


def tag_transactions(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Current-export rows with their type from the owner's own lookup."""
    return (with_type(transactions, types)
            .select("owner_id", "export_id", "line_no", "txn_date", "account",
                    "description", "category", "txn_type", "amount"))


def month_stats(transactions: DataFrame, *more_keys: str) -> DataFrame:
    """Signed sum (in whole cents, ``cents``), row count and non-null count
    per owner, category and month, and per ``more_keys`` if given. Null amounts
    add nothing; ``cents`` is null when every amount of the group is null."""
    return (transactions
            .groupBy("owner_id", *more_keys, "category",
                     F.year("txn_date").alias("year"), F.month("txn_date").alias("month"))
            .agg(F.sum(to_cents("amount")).alias("cents"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count("amount").alias("amounts")))


def infer_target_year(current: DataFrame, stats: DataFrame) -> DataFrame:
    """The year each owner's current export reports on.

    The start year of a ``YYYY-MM-DD_thru_YYYY-MM-DD`` file name, else the year
    holding most rows (every row counts), the smallest on a tie.
    Columns: owner_id, export_id, target_year, source.
    """
    by_year = stats.groupBy("owner_id", "year").agg(F.sum("rows").alias("n"))
    mode_year = (by_year.groupBy("owner_id")
                 .agg(F.max_by("year", F.struct(F.col("n"), (-F.col("year")).alias("neg_year")))
                      .alias("data_year")))
    from_name = F.regexp_extract("file_name", PERIOD_FILE_NAME, 1)
    return (current.join(mode_year, on="owner_id", how="left")
            .select("owner_id", "export_id",
                    F.when(from_name != "", from_name.cast("int"))
                    .otherwise(F.col("data_year")).cast("int").alias("target_year"),
                    F.when(from_name != "", F.lit("file_name")).otherwise(F.lit("data"))
                    .alias("source")))


def monthly_category_pivot(stats: DataFrame, types: DataFrame, target: DataFrame) -> DataFrame:
    """Signed monthly sums per owner, type and category for the target year.

    Every category of the current export gets a row, also one seen only in
    other years (all zeros). ``all_years_total`` covers every date and drives
    the report order.
    """
    t = target.select("owner_id", "target_year")
    in_year = F.col("year") == F.col("target_year")
    month_sums = [from_cents(F.coalesce(F.sum(F.when(in_year & (F.col("month") == m), F.col("cents"))),
                                        F.lit(0))).alias(name)
                  for m, name in zip(range(1, 13), MONTH_COLS)]
    per_cat = (stats.join(t, on="owner_id", how="inner")
               .groupBy("owner_id", "target_year", "category")
               .agg(*month_sums,
                    from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("all_years_total")))
    year_total = sum((F.col(c) for c in MONTH_COLS[1:]), F.col(MONTH_COLS[0])).cast(MONEY)
    return (with_type(per_cat, types)
            .select("owner_id", "target_year", "txn_type", "category", *MONTH_COLS,
                    year_total.alias("year_total"), "all_years_total"))


def type_order(col: Column) -> Column:
    """Expense, Income and Transfer first, then other types by name."""
    return (F.when(col == EXPENSE, 0).when(col == INCOME, 1)
            .when(col == TRANSFER, 2).otherwise(3))


def monthly_summary(pivot: DataFrame) -> DataFrame:
    """Category rows, a subtotal per type and a grand total, numbered in
    report order: types Expense, Income, Transfer, then others by name; each
    type row before its categories, which go by absolute all-years total
    (largest first, ties by name); the grand total last.

    The three levels are one ``GROUPING SETS`` aggregate over the pivot, which
    holds one row per category, so the numbering window stays small.
    """
    sums = [F.sum(c).cast(MONEY).alias(c) for c in MONTH_COLS + ["year_total"]]
    grouped = (pivot.groupingSets(
        [["owner_id", "target_year", "txn_type", "category"],
         ["owner_id", "target_year", "txn_type"],
         ["owner_id", "target_year"]],
        "owner_id", "target_year", "txn_type", "category")
        .agg(*sums, F.sum("all_years_total").alias("_all"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("category"))
             .when(F.col("_gid") == 1, F.lit("type")).otherwise(F.lit("grand")))
    w = Window.partitionBy("owner_id").orderBy(
        (F.col("_gid") == 3).asc(),
        type_order(F.col("txn_type")).asc(), F.col("txn_type").asc(),
        (F.col("_gid") == 0).asc(),
        F.abs(F.col("_all")).desc(), F.col("category").asc())
    return (grouped.withColumn("level", level)
            .withColumn("row_no", F.row_number().over(w))
            .select("owner_id", "target_year", "row_no", "level", "txn_type", "category",
                    *MONTH_COLS, "year_total"))


def unmapped_categories(stats: DataFrame, types: DataFrame) -> DataFrame:
    """Categories without a type: rows (null amounts included) and total per
    category, with the owner's category count and overall total repeated."""
    per_cat = (stats.groupBy("owner_id", "category")
               .agg(F.sum("rows").cast("long").alias("txn_count"),
                    from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("total")))
    unmapped = with_type(per_cat, types).filter(F.col("txn_type") == UNMAPPED)
    w = Window.partitionBy("owner_id")
    return unmapped.select(
        "owner_id", "category", "txn_count", "total",
        F.count(F.lit(1)).over(w).cast("long").alias("category_count"),
        F.sum("total").over(w).cast(MONEY).alias("overall_total"))


def size_limit(median_abs: Column, count: Column, multiplier: float = MEDIAN_MULTIPLIER,
               min_count: int = MIN_CATEGORY_COUNT, floor: float = FLOOR_THRESHOLD) -> Column:
    """The amount above which a transaction of a category is abnormal."""
    return (F.when((count >= min_count) & median_abs.isNotNull(),
                   F.greatest(median_abs * F.lit(multiplier), F.lit(floor)))
            .otherwise(F.lit(floor)).cast("double"))


def abnormal_scope(types: DataFrame) -> DataFrame:
    """The owner categories whose transactions can be abnormal (Expense, Income)."""
    return types.filter(F.col("txn_type").isin(*ABNORMAL_TYPES))


def category_thresholds(transactions: DataFrame, types: DataFrame,
                        multiplier: float = MEDIAN_MULTIPLIER,
                        min_count: int = MIN_CATEGORY_COUNT,
                        floor: float = FLOOR_THRESHOLD) -> DataFrame:
    """Size limit per Expense or Income category, over all dates.

    Works on a value-count table (one row per distinct absolute amount):
    partial aggregation collapses a hot category's rows before the shuffle,
    and the exact median orders only the amounts near the middle.
    """
    counts = (transactions
              .groupBy("owner_id", "category", to_cents(F.abs("amount")).alias("cents"))
              .agg(F.count(F.lit(1)).alias("n")))
    scoped = saved(counts.join(abnormal_scope(types), on=["owner_id", "category"], how="inner"), "amount-counts")
    medians = median_of_counts(scoped, ["owner_id", "category"], "cents", "n").withColumn("median_abs", F.col("median") / 100)
    stats = (scoped.groupBy("owner_id", "category", "txn_type").agg(F.sum("n").cast("long").alias("txn_count"))
             .join(medians, on=["owner_id", "category"], how="left"))
    return stats.select("owner_id", "category", "txn_type", "txn_count",
                        F.col("median_abs").cast("double").alias("median_abs"),
                        size_limit(F.col("median_abs"), F.col("txn_count"),
                                   multiplier, min_count, floor).alias("threshold"))


def approx_category_thresholds(transactions: DataFrame, types: DataFrame,
                               multiplier: float = MEDIAN_MULTIPLIER,
                               min_count: int = MIN_CATEGORY_COUNT,
                               floor: float = FLOOR_THRESHOLD,
                               accuracy: int = 10000) -> DataFrame:
    """``category_thresholds`` with a mergeable quantile sketch for the median.

    Memory per group is bounded by ``accuracy`` whatever the number of
    distinct amounts; the median's rank error is at most n / accuracy.
    """
    scoped = transactions.join(abnormal_scope(types), on=["owner_id", "category"], how="inner")
    stats = (scoped.groupBy("owner_id", "category", "txn_type")
             .agg(F.count(F.lit(1)).alias("txn_count"),
                  F.percentile_approx(F.abs("amount").cast("double"), 0.5, accuracy)
                  .alias("median_abs")))
    return stats.select("owner_id", "category", "txn_type",
                        F.col("txn_count").cast("long").alias("txn_count"),
                        F.col("median_abs").cast("double").alias("median_abs"),
                        size_limit(F.col("median_abs"), F.col("txn_count"),
                                   multiplier, min_count, floor).alias("threshold"))


def abnormal_reason(category: Column, threshold: Column) -> Column:
    """``|Amount| exceeds normal range for "CAT" (threshold $N)``, N in whole
    dollars with thousands separators."""
    return F.concat(F.lit('|Amount| exceeds normal range for "'), category,
                    F.lit('" (threshold $'), F.format_number(threshold, 0), F.lit(")"))


def flagged_rows(transactions: DataFrame, thresholds: DataFrame,
                 floor: float = FLOOR_THRESHOLD) -> DataFrame:
    """Rows whose absolute amount is strictly above their category's limit
    (unranked), with ``txn_type`` and ``threshold``.

    Every limit is at least ``floor``, so rows at or below it are dropped
    before the join: the join only sees large transactions.
    """
    big = transactions.filter(F.abs("amount") > F.lit(floor))
    return (big.join(thresholds.select("owner_id", "category", "txn_type", "threshold"),
                     on=["owner_id", "category"], how="inner")
            .filter(F.abs("amount").cast("double") > F.col("threshold")))


def abnormal_transactions(transactions: DataFrame, thresholds: DataFrame,
                          floor: float = FLOOR_THRESHOLD) -> DataFrame:
    """Rows whose absolute amount is strictly above their category's limit,
    ranked per owner by absolute amount (largest first), date, line.

    The few flagged rows are saved before they are sorted, so that the ledger
    is read once; a household with many of them is not ranked in a single task.
    """
    flagged = saved(flagged_rows(transactions, thresholds, floor).withColumn("_abs", F.abs("amount")), "flagged-rows")
    ranked = sorted_row_number(flagged, ["owner_id"], [("_abs", False), ("txn_date", True), ("line_no", True)], "rank")
    return ranked.select(
        "owner_id", F.col("rank").cast("int").alias("rank"), "export_id", "line_no", "txn_date",
        "account", "description", "category", "txn_type", "amount", "threshold",
        abnormal_reason(F.col("category"), F.col("threshold")).alias("reason"))


def transaction_register(tagged: DataFrame) -> DataFrame:
    """All tagged rows numbered per owner by date, then line number.

    The rows are saved first, so that choosing the ranges of the sort does not
    read the ledger again.
    """
    numbered = sorted_row_number(saved(tagged, "tagged-rows"), ["owner_id"], [("txn_date", True), ("line_no", True)])
    return numbered.select("owner_id", F.col("row_no").cast("long").alias("row_no"),
                           "txn_date", "account", "description", "category", "txn_type", "amount")


def category_benchmark(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Spending per category and month across households.

    A household's spend is the negated sum of its Expense amounts in that
    category and month. Per category and month: how many households spend,
    their total, and the exact median household spend. Households are
    aggregated first, so the cross-household step sees one row per household;
    the median uses ``exact_median``, which never holds a whole category-month
    in one aggregation buffer.
    """
    spend = (transactions.filter(F.col("amount").isNotNull())
             .groupBy("owner_id", "category", F.trunc("txn_date", "month").alias("month_start"))
             .agg((-F.sum("amount")).alias("spend")))
    expense = spend.join(types.filter(F.col("txn_type") == EXPENSE),
                         on=["owner_id", "category"], how="inner")
    group = ["category", "month_start"]
    totals = (expense.groupBy(*group)
              .agg(F.count(F.lit(1)).cast("long").alias("households"),
                   F.sum("spend").cast(MONEY).alias("total_spend")))
    medians = exact_median(expense, group, "spend").select(*group, F.col("median").alias("median_spend"))
    return totals.join(medians, on=group, how="inner")


def category_trend(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Month-over-month spending per household and Expense category.

    Spend is the negated sum of a month's non-null amounts. Every calendar
    month from the category's first to its last month with spending gets a
    row (0 in between); ``change`` is the difference to the previous month
    and ``change_pct`` that difference as a percent of a positive previous
    spend. Windows run per household and category, over its months only.
    Columns: owner_id, category, month_start, spend, prev_spend, change,
    change_pct.
    """
    monthly = (transactions.filter(F.col("amount").isNotNull())
               .groupBy("owner_id", "category", F.trunc("txn_date", "month").alias("month_start"))
               .agg(F.sum(to_cents("amount")).alias("cents")))
    expense = monthly.join(types.filter(F.col("txn_type") == EXPENSE),
                           on=["owner_id", "category"], how="left_semi")
    spans = expense.groupBy("owner_id", "category").agg(F.min("month_start").alias("first"),
                                                        F.max("month_start").alias("last"))
    months = spans.select("owner_id", "category", F.explode(
        F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    filled = (months.join(expense, on=["owner_id", "category", "month_start"], how="left")
              .withColumn("spend", from_cents(-F.coalesce(F.col("cents"), F.lit(0)))))
    w = Window.partitionBy("owner_id", "category").orderBy("month_start")
    prev = F.lag("spend").over(w)
    return (filled.withColumn("prev_spend", prev)
            .select("owner_id", "category", "month_start", "spend", "prev_spend",
                    (F.col("spend") - F.col("prev_spend")).cast(MONEY).alias("change"),
                    F.when(F.col("prev_spend") > 0,
                           F.lit(100.0) * (F.col("spend") - F.col("prev_spend")).cast("double")
                           / F.col("prev_spend").cast("double")).alias("change_pct")))

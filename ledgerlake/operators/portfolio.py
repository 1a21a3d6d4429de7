"""Holdings: one consolidated table from two brokers' positions, with account
type, asset class and estimated annual income.

Positions are few per household (one row per account and symbol), so every
window here is bounded by one household's accounts; joins go on
``owner_id`` plus symbol or account so one household's data never meets
another's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import INCOME, MONEY, QTY, parse_currency
from ledgerlake.functions.text import account_key, title_label
from ledgerlake.sources import broker
from ledgerlake.sources.broker import CASH
from ledgerlake.sources.lookups import ALLOCATION, read_lookups

# The money-market fund whose yield stands in for cash, and the yield used
# when a household holds none of it.
CASH_PROXY = "SWVXX"
CASH_FALLBACK_YIELD = 0.03

# Account classes by name: the first rule whose text the lower-cased account
# name contains wins; no match is Investment.
ACCOUNT_TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("ira", "IRA"),
    ("roth", "Roth"),
    ("pension", "IRA"),
)
DEFAULT_ACCOUNT_TYPE = "Investment"

CASH_ALLOCATION = "Bond"
UNMAPPED_ALLOCATION = "Other/Unmapped"

HOLDING_KEYS = ["owner_id", "symbol", "account_name", "description"]


def account_income(income: DataFrame) -> DataFrame:
    """Expected income per owner, symbol and unified account spelling.

    Rows with a null or empty symbol or account are dropped; every date counts.
    Columns: owner_id, symbol, account_key, annual_income.
    """
    rows = income.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")
                         & F.col("account_name").isNotNull() & (F.col("account_name") != ""))
    return (rows.groupBy("owner_id", "symbol", account_key("account_name").alias("account_key"))
            .agg(F.sum("amount").cast(MONEY).alias("annual_income")))


def attach_income(positions: DataFrame, acct_income: DataFrame) -> DataFrame:
    """Each primary position with its expected annual income.

    The account's total for the symbol goes to the owner's position row with
    the smallest line number for that symbol and account spelling; other rows
    and unmatched rows get 0, and income without a position is dropped.
    Keeps every position column and adds ``annual_income``.
    """
    keyed = positions.withColumn("account_key", account_key("account_name"))
    w = Window.partitionBy("owner_id", "symbol", "account_key")
    keyed = keyed.withColumn("_first", F.col("line_no") == F.min("line_no").over(w))
    joined = keyed.join(acct_income.withColumnRenamed("annual_income", "_income"),
                        on=["owner_id", "symbol", "account_key"], how="left")
    income = F.when(F.col("_first"), F.coalesce(F.col("_income"), F.lit(0))).otherwise(F.lit(0))
    return joined.withColumn("annual_income", income.cast(INCOME)).drop("_first", "_income", "account_key")


def implied_yields(attached: DataFrame) -> DataFrame:
    """Per owner and symbol across primary accounts: income over market value
    (0 unless the value is positive). Columns: owner_id, symbol, market_value,
    annual_income, yield."""
    sums = (attached.groupBy("owner_id", "symbol")
            .agg(F.sum("market_value").cast(MONEY).alias("market_value"),
                 F.sum("annual_income").cast(INCOME).alias("annual_income")))
    y = F.when(F.col("market_value") > 0,
               F.col("annual_income").cast("double") / F.col("market_value").cast("double")
               ).otherwise(F.lit(0.0))
    return sums.withColumn("yield", y.cast("double"))


def estimate_income(secondary: DataFrame, yields: DataFrame, proxy: str = CASH_PROXY,
                    fallback_yield: float = CASH_FALLBACK_YIELD) -> DataFrame:
    """Secondary positions' income from the same owner's primary yields.

    ``annual_income = market_value * y`` rounded half-even to 6 places, with
    ``y`` the owner's yield for the symbol; cash uses the proxy fund's yield,
    or ``fallback_yield`` when the owner has no such fund; unknown symbols 0.
    Keeps every position column and adds ``annual_income``.
    """
    y = yields.select("owner_id", F.col("symbol").alias("_ysym"), F.col("yield").alias("_y"))
    lookup_symbol = F.when(F.col("symbol") == CASH, F.lit(proxy)).otherwise(F.col("symbol"))
    joined = (secondary.withColumn("_ysym", lookup_symbol)
              .join(y, on=["owner_id", "_ysym"], how="left"))
    rate = (F.when(F.col("_y").isNotNull(), F.col("_y"))
            .when(F.col("symbol") == CASH, F.lit(fallback_yield))
            .otherwise(F.lit(0.0)))
    income = F.bround(F.col("market_value").cast("double") * rate, 6).cast(INCOME)
    return joined.withColumn("annual_income", income).drop("_ysym", "_y")


def consolidate_holdings(primary_with_income: DataFrame, secondary_with_income: DataFrame) -> DataFrame:
    """Both brokers' positions summed per owner, symbol, account and description.

    A null cost basis becomes the row's market value first (a zero stays
    zero); a null description is ''. Duplicate rows are summed.
    Columns: owner_id, symbol, account_name, description, quantity,
    market_value, cost_basis, annual_income.
    """
    cols = ["owner_id", "symbol", "account_name", "description", "quantity", "market_value",
            "cost_basis", "annual_income"]
    stacked = primary_with_income.select(*cols).unionByName(secondary_with_income.select(*cols))
    stacked = (stacked.withColumn("cost_basis", F.coalesce("cost_basis", "market_value"))
               .withColumn("description", F.coalesce("description", F.lit(""))))
    return (stacked.groupBy(*HOLDING_KEYS)
            .agg(F.sum("quantity").cast(QTY).alias("quantity"),
                 F.sum("market_value").cast(MONEY).alias("market_value"),
                 F.sum("cost_basis").cast(MONEY).alias("cost_basis"),
                 F.sum("annual_income").cast(INCOME).alias("annual_income")))


def account_type(name: Column, rules: Sequence[tuple[str, str]] = ACCOUNT_TYPE_RULES,
                 default: str = DEFAULT_ACCOUNT_TYPE) -> Column:
    """Class of an account by the first rule whose text the lower-cased name contains."""
    lowered = F.lower(name)
    expr = None
    for needle, label in rules:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def classify_account_type(holdings: DataFrame,
                          rules: Sequence[tuple[str, str]] = ACCOUNT_TYPE_RULES) -> DataFrame:
    """Each distinct owner account with its class. Columns: owner_id,
    account_name, account_type."""
    return (holdings.select("owner_id", "account_name").distinct()
            .withColumn("account_type", account_type(F.col("account_name"), rules)))


def allocation_labels(lookup_rows: DataFrame) -> DataFrame:
    """Each owner's asset-class labels, title-cased; ``Nan`` or empty is null.
    Columns: owner_id, symbol, raw, label."""
    return (read_lookups(lookup_rows, ALLOCATION)
            .select("owner_id", F.col("key").alias("symbol"), F.col("value").alias("raw"),
                    title_label(F.col("value")).alias("label")))


def attach_allocation(holdings: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``allocation``: Bond for cash, else the owner's label for the exact
    symbol, else ``Other/Unmapped``."""
    lab = labels.select("owner_id", "symbol", F.col("label").alias("_label"))
    allocation = (F.when(F.col("symbol") == CASH, F.lit(CASH_ALLOCATION))
                  .otherwise(F.coalesce(F.col("_label"), F.lit(UNMAPPED_ALLOCATION))))
    return (holdings.join(lab, on=["owner_id", "symbol"], how="left")
            .withColumn("allocation", allocation).drop("_label"))


def holdings_table(primary: DataFrame, secondary: DataFrame, income: DataFrame,
                   labels: DataFrame, required_owners: DataFrame | None = None,
                   proxy: str = CASH_PROXY, fallback_yield: float = CASH_FALLBACK_YIELD) -> DataFrame:
    """The consolidated holdings with account type, allocation and income.

    ``required_owners`` (one ``owner_id`` column), when given, restricts the
    result to those households, e.g. the ones having every required feed.
    Columns: owner_id, symbol, description, allocation, account_name,
    account_type, quantity, market_value, cost_basis, annual_income.
    """
    attached = attach_income(primary, account_income(income))
    estimated = estimate_income(secondary, implied_yields(attached), proxy, fallback_yield)
    holdings = consolidate_holdings(attached, estimated)
    if required_owners is not None:
        holdings = holdings.join(required_owners, on="owner_id", how="left_semi")
    with_alloc = attach_allocation(holdings, labels)
    return with_alloc.select(
        "owner_id", "symbol", "description", "allocation", "account_name",
        account_type(F.col("account_name")).alias("account_type"),
        "quantity", "market_value", "cost_basis", "annual_income")


def holdings_drift(broker_files: DataFrame) -> DataFrame:
    """What changed between each household's two newest primary positions
    snapshots, per symbol and account.

    Quantities and values are summed per snapshot (0 when absent there);
    ``status`` is ``new``, ``closed``, ``changed`` or ``same``. Households
    with a single snapshot have no rows. Only file metadata is ranked; the
    two chosen files are parsed like any positions file.
    Columns: owner_id, symbol, account_name, prev_quantity, quantity,
    prev_market_value, market_value, quantity_change, value_change, status.
    """
    primary = broker_files.filter(F.col("feed") == broker.PRIMARY_POSITIONS)
    meta = primary.select("owner_id", "file_id", "file_name", "modified_at")
    w = Window.partitionBy("owner_id").orderBy(
        F.col("modified_at").desc(), F.col("file_name").asc(), F.col("file_id").asc())
    ranked = meta.withColumn("snap", F.row_number().over(w)).filter(F.col("snap") <= 2)
    two = ranked.groupBy("owner_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 2)
    chosen = ranked.join(two.select("owner_id"), "owner_id", "left_semi").select("file_id", "snap")
    files = primary.join(chosen, "file_id", "left_semi")
    rows = broker.sectioned_rows(broker.file_rows(files)).join(chosen, "file_id", "inner")
    rows = rows.filter(F.col("symbol").isNull() | (F.col("symbol") != broker.PRIMARY_TOTAL_SYMBOL))
    symbol = (F.when(F.col("symbol") == broker.PRIMARY_CASH_SYMBOL, F.lit(CASH))
              .otherwise(F.col("symbol")))
    qty = F.coalesce(parse_currency("quantity_raw", QTY), F.lit(0))
    value = F.coalesce(parse_currency("market_value_raw", MONEY), F.lit(0))

    def in_snap(col: Column, snap: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("snap") == snap, col)), F.lit(0))

    sums = (rows.groupBy("owner_id", symbol.alias("symbol"), "account_name")
            .agg(in_snap(qty, 2).cast(QTY).alias("prev_quantity"),
                 in_snap(qty, 1).cast(QTY).alias("quantity"),
                 in_snap(value, 2).cast(MONEY).alias("prev_market_value"),
                 in_snap(value, 1).cast(MONEY).alias("market_value"),
                 F.max((F.col("snap") == 2).cast("int")).alias("_in_prev"),
                 F.max((F.col("snap") == 1).cast("int")).alias("_in_new")))
    status = (F.when(F.col("_in_prev") == 0, F.lit("new"))
              .when(F.col("_in_new") == 0, F.lit("closed"))
              .when((F.col("quantity") != F.col("prev_quantity"))
                    | (F.col("market_value") != F.col("prev_market_value")), F.lit("changed"))
              .otherwise(F.lit("same")))
    return sums.select("owner_id", "symbol", "account_name", "prev_quantity", "quantity",
                       "prev_market_value", "market_value",
                       (F.col("quantity") - F.col("prev_quantity")).cast(QTY).alias("quantity_change"),
                       (F.col("market_value") - F.col("prev_market_value")).cast(MONEY).alias("value_change"),
                       status.alias("status"))

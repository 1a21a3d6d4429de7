"""Portfolio queries and jobs over a folder of tables: each query takes
``(spark, tables_dir)`` and reads ``broker_files``, ``households`` and
``lookup_rows`` as needed."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import dashboard as db
from ledgerlake.operators import portfolio as pf
from ledgerlake.session import new_run_dir, saved
from ledgerlake.sources import broker, holdings_store
from ledgerlake.sources.tables import Tables

SNAPSHOT_DATE = dt.date(2026, 1, 1)
REQUIRED_FEEDS = (broker.PRIMARY_POSITIONS, broker.PRIMARY_INCOME)


class PortfolioInputs:
    """Lazily built portfolio DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def files(self) -> DataFrame:
        return self.tables.broker_files

    @cached_property
    def rows(self) -> DataFrame:
        # All feeds are parsed in one pass; every step below reads these rows.
        return saved(broker.newest_rows(self.files), "broker-rows")

    @cached_property
    def primary(self) -> DataFrame:
        return broker.sectioned_positions(self.rows)

    @cached_property
    def secondary(self) -> DataFrame:
        return broker.flat_positions(self.rows, self.tables.households)

    @cached_property
    def income(self) -> DataFrame:
        return broker.income_payments(self.rows)

    @cached_property
    def attached(self) -> DataFrame:
        return pf.attach_income(self.primary, pf.account_income(self.income))

    @cached_property
    def yields(self) -> DataFrame:
        return pf.implied_yields(self.attached)

    @cached_property
    def estimated(self) -> DataFrame:
        return pf.estimate_income(self.secondary, self.yields)

    @cached_property
    def consolidated(self) -> DataFrame:
        return pf.consolidate_holdings(self.attached, self.estimated)

    @cached_property
    def labels(self) -> DataFrame:
        return pf.allocation_labels(self.tables.lookup_rows)

    @cached_property
    def owners_with_required_feeds(self) -> DataFrame:
        newest = broker.latest_broker_files(self.files).filter(F.col("feed").isin(*REQUIRED_FEEDS))
        return (newest.groupBy("owner_id").agg(F.countDistinct("feed").alias("n"))
                .filter(F.col("n") == len(REQUIRED_FEEDS)).select("owner_id"))

    @cached_property
    def skipped_owners(self) -> DataFrame:
        """Households lacking a required feed, with the feeds they lack."""
        have = (broker.latest_broker_files(self.files)
                .groupBy("owner_id").agg(F.collect_set("feed").alias("feeds")))
        required = F.array(*[F.lit(f) for f in REQUIRED_FEEDS])
        owners = self.tables.households.select("owner_id").unionByName(
            self.files.select("owner_id")).distinct()
        missing = F.array_except(required, F.coalesce(F.col("feeds"), F.array().cast("array<string>")))
        return (owners.join(have, on="owner_id", how="left")
                .select("owner_id", missing.alias("missing_feeds"))
                .filter(F.size("missing_feeds") > 0))

    @cached_property
    def holdings(self) -> DataFrame:
        return pf.holdings_table(self.primary, self.secondary, self.income, self.labels,
                                 required_owners=self.owners_with_required_feeds)


# --- readers ---------------------------------------------------------------

def latest_broker_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest brokerage file per household and feed."""
    return broker.latest_broker_files(Tables(spark, tables_dir).broker_files)


def read_sectioned_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of each household's newest primary positions file."""
    return broker.read_sectioned_positions(Tables(spark, tables_dir).broker_files)


def read_flat_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of each household's newest secondary positions file (allowed accounts)."""
    tables = Tables(spark, tables_dir)
    return broker.read_flat_positions(tables.broker_files, tables.households)


def read_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows of each household's newest expected-income file."""
    return broker.read_income(Tables(spark, tables_dir).broker_files)


def parse_money_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every money field of every positions file, raw beside parsed."""
    return broker.parse_money_fields(Tables(spark, tables_dir).broker_files)


def parse_income_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount of every income file, unreadable as zero."""
    return broker.parse_income_amounts(Tables(spark, tables_dir).broker_files)


def allowed_secondary_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary accounts and whether each household's allow-list keeps them."""
    t = Tables(spark, tables_dir)
    return broker.allowed_secondary_accounts(t.broker_files, t.households)


# --- holdings steps ----------------------------------------------------------

def account_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected income per household, symbol and unified account."""
    return pf.account_income(broker.read_income(Tables(spark, tables_dir).broker_files))


def attach_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary positions with their expected annual income."""
    return PortfolioInputs(spark, tables_dir).attached.select(
        "owner_id", "file_id", "line_no", "account_name", "symbol", "market_value", "annual_income")


def implied_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income over market value per household and symbol (primary accounts)."""
    return PortfolioInputs(spark, tables_dir).yields


def estimate_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary positions' income estimated from primary yields."""
    return PortfolioInputs(spark, tables_dir).estimated.select(
        "owner_id", "file_id", "line_no", "account_name", "symbol", "market_value", "annual_income")


def consolidate_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both brokers' positions summed per symbol, account and description."""
    return PortfolioInputs(spark, tables_dir).consolidated


def classify_account_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household account classed as IRA, Roth or Investment."""
    return pf.classify_account_type(PortfolioInputs(spark, tables_dir).consolidated)


def allocation_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized asset-class labels of each household's allocation lookup."""
    return pf.allocation_labels(Tables(spark, tables_dir).lookup_rows)


def attach_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated holdings with their asset class."""
    inp = PortfolioInputs(spark, tables_dir)
    return pf.attach_allocation(inp.consolidated, inp.labels).select(
        "owner_id", "symbol", "account_name", "description", "allocation")


def holdings_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between each household's two newest primary positions snapshots."""
    return pf.holdings_drift(Tables(spark, tables_dir).broker_files)


# --- dashboard figures -------------------------------------------------------

def holding_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrealized gain of each holding."""
    return db.holding_gain(PortfolioInputs(spark, tables_dir).holdings)


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals per household portfolio."""
    return db.portfolio_kpis(PortfolioInputs(spark, tables_dir).holdings)


def allocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value, gain, income, dividend rate and share per asset class, plus total."""
    return db.allocation_summary(PortfolioInputs(spark, tables_dir).holdings)


def account_allocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same measures per account type and asset class."""
    return db.account_allocation_summary(PortfolioInputs(spark, tables_dir).holdings)


def allocation_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's share of value and of income (donut chart data)."""
    return db.allocation_shares(db.allocation_summary(PortfolioInputs(spark, tables_dir).holdings))


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display strings of the headline figures."""
    return db.format_kpis(db.portfolio_kpis(PortfolioInputs(spark, tables_dir).holdings))


# --- jobs --------------------------------------------------------------------

def run_portfolio_holdings_job(spark: SparkSession, tables_dir: str, out_dir: str,
                               snapshot_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Build holdings from each household's newest files, write them as the
    ``snapshot_date`` partition of ``out_dir/holdings`` (replacing a rerun's
    partition) and the households skipped for a missing feed to
    ``out_dir/skipped_owners``; return the saved holdings."""
    inp = PortfolioInputs(spark, tables_dir)
    holdings_path = f"{out_dir}/holdings"
    holdings_store.write_holdings_snapshot(inp.holdings, holdings_path, snapshot_date)
    inp.skipped_owners.write.mode("overwrite").parquet(f"{out_dir}/skipped_owners")
    return holdings_store.read_holdings_snapshot(spark, holdings_path, snapshot_date).drop(
        holdings_store.SNAPSHOT_COLUMN)


def portfolio_holdings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holdings job writing into a fresh folder under the shared work folder."""
    return run_portfolio_holdings_job(spark, tables_dir, new_run_dir(spark, "portfolio-holdings"))


def run_portfolio_dashboard_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Headline totals per household; the allocation summary, the account-type
    breakdown and the chart shares are written under ``out_dir``."""
    holdings = saved(PortfolioInputs(spark, tables_dir).holdings, "holdings")
    summary = db.allocation_summary(holdings)
    summary.write.mode("overwrite").parquet(f"{out_dir}/allocation_summary")
    db.account_allocation_summary(holdings).write.mode("overwrite").parquet(
        f"{out_dir}/account_allocation_summary")
    db.allocation_shares(summary).write.mode("overwrite").parquet(f"{out_dir}/allocation_shares")
    return db.portfolio_kpis(holdings)


def portfolio_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard job writing into a fresh folder under the shared work folder."""
    return run_portfolio_dashboard_job(spark, tables_dir, new_run_dir(spark, "portfolio-dashboard"))


def write_holdings_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save holdings as the 2026-01-01 partition (twice, to show a rerun
    replaces it) and read that partition back."""
    path = f"{new_run_dir(spark, 'holdings-snapshot')}/holdings"
    holdings = PortfolioInputs(spark, tables_dir).holdings
    holdings_store.write_holdings_snapshot(holdings, path, SNAPSHOT_DATE)
    holdings_store.write_holdings_snapshot(holdings, path, SNAPSHOT_DATE)
    return holdings_store.read_holdings_snapshot(spark, path, SNAPSHOT_DATE)


def read_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save holdings as a CSV snapshot and reload it with repairs and gain."""
    path = f"{new_run_dir(spark, 'holdings-csv')}/holdings"
    holdings_store.write_holdings_snapshot(PortfolioInputs(spark, tables_dir).holdings, path,
                                           SNAPSHOT_DATE, fmt="csv")
    return holdings_store.read_holdings(spark, path, SNAPSHOT_DATE, fmt="csv")

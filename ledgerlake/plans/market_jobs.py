"""Market queries and the market statistics job over a folder of tables:
each query takes ``(spark, tables_dir)`` and reads ``quotes`` and
``payouts``. Defaults: all symbols, start 2002-01-01, as-of 2026-01-01
(exclusive)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import market as mk
from ledgerlake.operators import pairwise as pw
from ledgerlake.session import new_run_dir, saved
from ledgerlake.sources.tables import Tables


class MarketInputs:
    """Lazily built market DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def prices(self) -> DataFrame:
        return mk.select_prices(self.tables.quotes)

    @cached_property
    def month_end(self) -> DataFrame:
        return mk.month_end_prices(self.prices)

    @cached_property
    def monthly(self) -> DataFrame:
        return mk.monthly_returns(self.month_end)

    @cached_property
    def growth(self) -> DataFrame:
        return mk.cumulative_returns(self.monthly)

    @cached_property
    def dividends(self) -> DataFrame:
        return mk.prior_year_dividends(self.prices, self.tables.payouts)


def select_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable daily closes, one per symbol and day."""
    return MarketInputs(spark, tables_dir).prices


def month_end_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One close per symbol and calendar month, gaps carried forward."""
    return MarketInputs(spark, tables_dir).month_end


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change per symbol on the shared trading calendar."""
    return mk.daily_returns(MarketInputs(spark, tables_dir).prices)


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month return per symbol."""
    return MarketInputs(spark, tables_dir).monthly


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth factor of each symbol since its first month."""
    return MarketInputs(spark, tables_dir).growth


def return_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average monthly return per symbol."""
    return mk.return_moments(MarketInputs(spark, tables_dir).monthly).select("symbol", "mean_return")


def return_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of monthly returns per symbol."""
    return mk.return_moments(MarketInputs(spark, tables_dir).monthly).select("symbol", "std_return")


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of monthly returns for every symbol pair."""
    return pw.return_correlation(pw.pair_statistics(MarketInputs(spark, tables_dir).monthly))


def return_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of monthly returns for every symbol pair."""
    return pw.return_covariance(pw.pair_statistics(MarketInputs(spark, tables_dir).monthly))


def correlation_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each symbol pair up to a year ago and now."""
    return pw.correlation_shift(saved(MarketInputs(spark, tables_dir).monthly, "monthly-returns"))


def prior_year_dividends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends per share paid in the year before the as-of date."""
    return MarketInputs(spark, tables_dir).dividends


def series_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of all symbols in the first two and last two months."""
    return mk.series_head_tail(MarketInputs(spark, tables_dir).growth)


def recent_dividends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each symbol's last six dividend payments, and half of it."""
    return mk.recent_dividends(Tables(spark, tables_dir).payouts)


def run_market_stats_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Per-symbol return count, mean, deviation and prior-year dividends;
    writes those, the correlation and covariance pair tables and the
    dividends under ``out_dir``. Monthly returns are saved once and
    shared by every output."""
    inp = MarketInputs(spark, tables_dir)
    monthly = saved(inp.monthly, "monthly-returns")
    stats = (mk.return_moments(monthly)
             .join(inp.dividends.select("symbol", "dividends"), on="symbol", how="inner")
             .select("symbol", "months", "mean_return", "std_return",
                     inp.dividends["dividends"].alias("dividends_prior_year")))
    stats.write.mode("overwrite").parquet(f"{out_dir}/return_stats")
    pairs = saved(pw.pair_statistics(monthly), "pair-statistics")
    pw.return_correlation(pairs).write.mode("overwrite").parquet(f"{out_dir}/return_correlation")
    pw.return_covariance(pairs).write.mode("overwrite").parquet(f"{out_dir}/return_covariance")
    inp.dividends.write.mode("overwrite").parquet(f"{out_dir}/prior_year_dividends")
    return spark.read.parquet(f"{out_dir}/return_stats")


def market_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market statistics job writing into a fresh folder under the shared work folder."""
    return run_market_stats_job(spark, tables_dir, new_run_dir(spark, "market-stats"))

"""Market statistics from daily closes and dividends: month-end prices,
returns, growth, per-symbol mean and volatility, and dividend sums.

Prices are a long table ``(symbol, trade_date, close)``. Every window is
partitioned by symbol and ordered by date, so a window holds one symbol's
calendar (bounded by the number of trading days), never all symbols.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import QTY

DEFAULT_START = dt.date(2002, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 1, 1)
HEAD_TAIL_MONTHS = 2
RECENT_PAYMENTS = 6


def select_prices(quotes: DataFrame, symbols: Sequence[str] | None = None,
                  start: dt.date = DEFAULT_START, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Usable daily closes in ``[start, as_of)``: one per symbol and day, the
    largest non-null close of that day. The date range and symbol list are
    plain filters, so they reach the Parquet scan."""
    q = quotes.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(as_of))
                      & F.col("close").isNotNull())
    if symbols is not None:
        q = q.filter(F.col("symbol").isin(list(symbols)))
    return q.groupBy("symbol", "trade_date").agg(F.max("close").alias("close"))


def _max_date(df: DataFrame, col: str) -> dt.date | None:
    """The largest value of a date column: a one-row aggregate."""
    return df.agg(F.max(col)).first()[0]


def _carry_forward(col: str) -> Column:
    w = (Window.partitionBy("symbol").orderBy("_t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.last(F.col(col), ignorenulls=True).over(w)


def month_end_prices(prices: DataFrame) -> DataFrame:
    """One close per symbol and calendar month, from the symbol's first month
    to the last month of the whole selection; a month without quotes carries
    the previous close (``carried`` true). ``month_end`` is the month's last
    calendar day. Columns: symbol, month_end, close, carried."""
    monthly = (prices.groupBy("symbol", F.trunc("trade_date", "month").alias("month"))
               .agg(F.max_by("close", "trade_date").alias("month_close")))
    last = _max_date(prices, "trade_date")
    last_month = F.trunc(F.lit(last), "month") if last is not None else F.lit(None).cast("date")
    firsts = monthly.groupBy("symbol").agg(F.min("month").alias("first_month"))
    months = firsts.select("symbol", F.explode(
        F.sequence("first_month", last_month, F.expr("interval 1 month"))).alias("month"))
    filled = (months.join(monthly, on=["symbol", "month"], how="left")
              .withColumn("_t", F.col("month")))
    return filled.select(
        "symbol", F.last_day("month").alias("month_end"),
        _carry_forward("month_close").alias("close"),
        F.col("month_close").isNull().alias("carried"))


def _pct_change(value: str, order: str) -> Column:
    prev = F.lag(value).over(Window.partitionBy("symbol").orderBy(order))
    return F.try_divide(F.col(value), prev) - F.lit(1.0)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Daily change per symbol on the calendar of all trading dates.

    Each symbol gets every calendar date from its first quote on; a date
    without its own quote takes its latest earlier close (return 0). The
    calendar is broadcast: it has at most one row per day of the range, a
    bound that does not grow with the number of symbols or quotes.
    Columns: symbol, trade_date, daily_return.
    """
    calendar = prices.select("trade_date").distinct()
    last = _max_date(prices, "trade_date")
    firsts = prices.groupBy("symbol").agg(F.min("trade_date").alias("first_date"))
    days = firsts.select("symbol", F.explode(
        F.sequence("first_date", F.lit(last).cast("date"))).alias("trade_date"))
    grid = days.join(F.broadcast(calendar), on="trade_date", how="inner")
    filled = (grid.join(prices, on=["symbol", "trade_date"], how="left")
              .withColumn("_t", F.col("trade_date"))
              .withColumn("close_filled", _carry_forward("close")))
    return filled.select("symbol", "trade_date",
                         _pct_change("close_filled", "trade_date").alias("daily_return"))


def monthly_returns(month_end: DataFrame) -> DataFrame:
    """Month-over-month change of the month-end close; null for the first
    month, 0 for a carried month. Columns: symbol, month_end, monthly_return."""
    return month_end.select("symbol", "month_end",
                            _pct_change("close", "month_end").alias("monthly_return"))


def cumulative_returns(monthly: DataFrame) -> DataFrame:
    """Running product of ``1 + monthly_return`` per symbol (a growth factor),
    null where the month's return is null. Columns: symbol, month_end, growth."""
    w = (Window.partitionBy("symbol").orderBy("month_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.product(F.lit(1.0) + F.col("monthly_return")).over(w)
    return monthly.select("symbol", "month_end",
                          F.when(F.col("monthly_return").isNull(), F.lit(None).cast("double"))
                          .otherwise(running).alias("growth"))


def return_moments(monthly: DataFrame) -> DataFrame:
    """Per symbol: count, mean and sample standard deviation of its non-null
    monthly returns. Columns: symbol, months, mean_return, std_return."""
    return (monthly.groupBy("symbol")
            .agg(F.count("monthly_return").cast("long").alias("months"),
                 F.avg("monthly_return").alias("mean_return"),
                 F.stddev_samp("monthly_return").alias("std_return")))


def prior_year_dividends(prices: DataFrame, payouts: DataFrame,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dividends per share paid in the calendar year before ``as_of``, for
    every symbol with a usable close (0 when none; every payout row counts).
    Columns: symbol, year, dividends."""
    year = as_of.year - 1
    paid = (payouts.filter((F.col("pay_date") >= F.lit(dt.date(year, 1, 1)))
                           & (F.col("pay_date") < F.lit(dt.date(year + 1, 1, 1))))
            .groupBy("symbol").agg(F.sum("amount").alias("paid")))
    symbols = prices.select("symbol").distinct()
    return (symbols.join(paid, on="symbol", how="left")
            .select("symbol", F.lit(year).cast("int").alias("year"),
                    F.coalesce("paid", F.lit(0)).cast(QTY).alias("dividends")))


def series_head_tail(growth: DataFrame, n: int = HEAD_TAIL_MONTHS) -> DataFrame:
    """Growth of every symbol in the ``n`` earliest (``head``) and ``n`` latest
    (``tail``) months of the shared calendar. The month lists are top-n
    results (at most ``n`` rows each), so joining them back is a broadcast.
    Columns: position, month_end, symbol, growth."""
    months = growth.select("month_end").distinct()
    head = months.orderBy(F.col("month_end").asc()).limit(n).withColumn("position", F.lit("head"))
    tail = months.orderBy(F.col("month_end").desc()).limit(n).withColumn("position", F.lit("tail"))
    picks = head.unionByName(tail)
    return (growth.join(F.broadcast(picks), on="month_end", how="inner")
            .select("position", "month_end", "symbol", "growth"))


def recent_dividends(payouts: DataFrame, n: int = RECENT_PAYMENTS) -> DataFrame:
    """Sum of each symbol's last ``n`` payments (newest first, larger amount
    first on the same day) and half of it. Columns: symbol, payments,
    last6_total, half_total."""
    w = Window.partitionBy("symbol").orderBy(F.col("pay_date").desc(), F.col("amount").desc())
    recent = payouts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    sums = recent.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("payments"),
                                        F.sum("amount").cast(QTY).alias("last6_total"))
    return sums.withColumn("half_total", (F.col("last6_total") / F.lit(2)).cast("decimal(18,7)"))

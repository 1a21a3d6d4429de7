"""Pairwise correlation and covariance of monthly returns.

Every ordered pair of symbols gets statistics over exactly the months both
have. Joining the returns to themselves on the month would emit
symbols x symbols rows for every month before aggregating. Instead symbols
are hashed into blocks of about ``block_size``; each task receives the
returns of two blocks (a block of rows is sent to every block pair it is
part of) and computes all their pairs at once with numpy, two-pass per pair
like a textbook Pearson coefficient. Shuffle volume is returns x blocks,
and the output is the pair table itself.

Tasks return counts, means and sums of squared and crossed deviations. Those of
different months can be merged, so a new month updates a stored table without
reading the months before.
"""

from __future__ import annotations

import math
import sys
import warnings

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import saved

# The task function below is shipped to executors by value, so they need
# numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = ("symbol_a string, symbol_b string, shared_months long, mean_a double, mean_b double, "
               "squares_a double, squares_b double, products double, "
               "least_a double, most_a double, least_b double, most_b double")


def _pair_block(pdf: pd.DataFrame) -> pd.DataFrame:
    lo, hi = int(pdf["pair_lo"].iloc[0]), int(pdf["pair_hi"].iloc[0])
    wide = pdf.pivot_table(index="month_end", columns="symbol", values="r", aggfunc="first")
    block_of = pdf.groupby("symbol")["block"].first()
    left = sorted(s for s in wide.columns if block_of[s] == lo)
    right = sorted(s for s in wide.columns if block_of[s] == hi)
    if not left or not right:
        return pd.DataFrame(columns=[field.split()[0] for field in PAIR_SCHEMA.split(", ")])
    x = wide[left].to_numpy(dtype=float)            # months x a
    y = wide[right].to_numpy(dtype=float)           # months x b
    shared = ~np.isnan(x)[:, :, None] & ~np.isnan(y)[:, None, :]   # months x a x b
    n = shared.sum(axis=0)
    xs = np.where(shared, x[:, :, None], np.nan)
    ys = np.where(shared, y[:, None, :], np.nan)
    with np.errstate(invalid="ignore", divide="ignore"), warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        mx = np.nansum(xs, axis=0) / n
        my = np.nansum(ys, axis=0) / n
        dx = np.where(shared, xs - mx, 0.0)
        dy = np.where(shared, ys - my, 0.0)
        measures = {"shared_months": n, "mean_a": mx, "mean_b": my, "squares_a": (dx * dx).sum(axis=0),
                    "squares_b": (dy * dy).sum(axis=0), "products": (dx * dy).sum(axis=0),
                    "least_a": np.nanmin(xs, axis=0), "most_a": np.nanmax(xs, axis=0),
                    "least_b": np.nanmin(ys, axis=0), "most_b": np.nanmax(ys, axis=0)}
    ia, ib = np.nonzero(n > 0)
    out = pd.DataFrame({"symbol_a": np.asarray(left, dtype=object)[ia], "symbol_b": np.asarray(right, dtype=object)[ib],
                        **{name: values[ia, ib] for name, values in measures.items()}})
    if lo != hi:
        swapped = {c: c[:-1] + {"a": "b", "b": "a"}[c[-1]] for c in out.columns if c.endswith(("_a", "_b"))}
        out = pd.concat([out, out.rename(columns=swapped)[out.columns]], ignore_index=True)
    return out


def pair_moments(monthly: DataFrame, block_size: int = 64) -> DataFrame:
    """Counts, means and deviations for every ordered pair of symbols with at
    least one shared non-null month.

    Columns: symbol_a, symbol_b, shared_months, then for both sides the mean,
    the sum of squared deviations, least and greatest return, and the sum of
    the products of deviations.
    """
    returns = (monthly.filter(F.col("monthly_return").isNotNull())
               .select("symbol", "month_end", F.col("monthly_return").alias("r")))
    n_symbols = returns.select("symbol").distinct().count()
    n_blocks = max(1, math.ceil(n_symbols / block_size))
    blocked = returns.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int"))
    partners = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    fanned = (blocked.select("*", partners)
              .select("symbol", "month_end", "r", "block",
                      F.least("block", "other").alias("pair_lo"),
                      F.greatest("block", "other").alias("pair_hi")))
    return fanned.groupBy("pair_lo", "pair_hi").applyInPandas(_pair_block, PAIR_SCHEMA)


def merge_pair_moments(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``pair_moments`` of all months from those of two sets of months without a common one."""
    keys = ["symbol_a", "symbol_b"]
    both = earlier.alias("x").join(later.alias("y"), keys, "full")
    part = lambda side, name: F.coalesce(F.col(f"{side}.{name}"), F.lit(0))
    n_x, n_y = part("x", "shared_months"), part("y", "shared_months")
    n = n_x + n_y
    gap = {s: part("y", f"mean_{s}") - part("x", f"mean_{s}") for s in "ab"}
    mean = lambda s: (part("x", f"mean_{s}") * n_x + part("y", f"mean_{s}") * n_y) / n
    total = lambda name, s, t: part("x", name) + part("y", name) + gap[s] * gap[t] * n_x * n_y / n
    bound = lambda pick, name: pick(F.col(f"x.{name}"), F.col(f"y.{name}")).alias(name)
    return both.select(
        *keys, n.alias("shared_months"), mean("a").alias("mean_a"), mean("b").alias("mean_b"),
        total("squares_a", "a", "a").alias("squares_a"), total("squares_b", "b", "b").alias("squares_b"),
        total("products", "a", "b").alias("products"), bound(F.least, "least_a"), bound(F.greatest, "most_a"),
        bound(F.least, "least_b"), bound(F.greatest, "most_b"))


def statistics_of_moments(moments: DataFrame) -> DataFrame:
    """Sample covariance and Pearson correlation of each pair.

    Correlation is null below 2 shared months or when either series is
    constant on them; the diagonal is 1 or null; covariance is null below 2.
    Columns: symbol_a, symbol_b, shared_months, covariance, correlation.
    """
    enough = F.col("shared_months") >= 2
    varied = (F.col("least_a") != F.col("most_a")) & (F.col("least_b") != F.col("most_b"))
    correlation = (F.when(F.col("symbol_a") == F.col("symbol_b"), 1.0)
                   .otherwise(F.try_divide("products", F.sqrt(F.col("squares_a") * F.col("squares_b")))))
    return moments.select("symbol_a", "symbol_b", "shared_months",
                          F.when(enough, F.col("products") / (F.col("shared_months") - 1)).alias("covariance"),
                          F.when(enough & varied, correlation).alias("correlation"))


def pair_statistics(monthly: DataFrame, block_size: int = 64) -> DataFrame:
    """Shared months, covariance and correlation for every ordered pair of symbols (see ``statistics_of_moments``)."""
    return statistics_of_moments(pair_moments(monthly, block_size))


def correlation_shift(monthly: DataFrame, months: int = 12) -> DataFrame:
    """How the newest months changed the correlation of each pair of symbols.

    The ``months`` last months of the table are set apart; both parts are read
    once and merged. Columns: symbol_a, symbol_b (after symbol_a by name),
    months_before, correlation_before, shared_months, correlation, change
    (null where either is).
    """
    border = monthly.agg(F.add_months(F.max("month_end"), -months).alias("border"))
    dated = monthly.join(F.broadcast(border)).withColumn("new", F.trunc("month_end", "month") > F.trunc("border", "month"))
    earlier = saved(pair_moments(dated.filter(~F.col("new"))), "pair-moments")
    now = merge_pair_moments(earlier, pair_moments(dated.filter("new")))
    before = statistics_of_moments(earlier).select(
        "symbol_a", "symbol_b", F.col("shared_months").alias("months_before"), F.col("correlation").alias("correlation_before"))
    return (statistics_of_moments(now).filter(F.col("symbol_a") < F.col("symbol_b")).join(before, ["symbol_a", "symbol_b"], "left")
            .select("symbol_a", "symbol_b", F.coalesce("months_before", F.lit(0)).alias("months_before"), "correlation_before",
                    "shared_months", "correlation", (F.col("correlation") - F.col("correlation_before")).alias("change")))


def return_correlation(pairs: DataFrame) -> DataFrame:
    """Columns: symbol_a, symbol_b, shared_months, correlation."""
    return pairs.select("symbol_a", "symbol_b", "shared_months", "correlation")


def return_covariance(pairs: DataFrame) -> DataFrame:
    """Columns: symbol_a, symbol_b, shared_months, covariance."""
    return pairs.select("symbol_a", "symbol_b", "shared_months", "covariance")

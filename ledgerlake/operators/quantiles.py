"""Exact medians of very large groups without holding a group in one task.

``median`` / ``percentile`` keep every distinct value of a group in one
aggregation buffer. When a group has millions of distinct values (say, the
spend of every household in one category and month), that buffer is the
bottleneck. ``exact_median`` instead:

1. collapses repeated values into (value, count) rows (map-side combined);
2. cuts each group's value range at split points from a bounded quantile
   sketch (``percentile_approx``); any split points keep the result exact,
   good ones only keep the buckets small;
3. counts rows per bucket and runs a cumulative sum over the bucket table
   (at most ``splits`` rows per group) to find the buckets holding the
   middle ranks;
4. orders only the values of those buckets to read off the middle values.

The result equals the textbook median: the middle value, or the mean of the
two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import saved


def exact_median(values: DataFrame, group_cols: Sequence[str], value_col: str,
                 splits: int = 32, accuracy: int = 1000) -> DataFrame:
    """Exact median of ``value_col`` per group, nulls ignored.

    Columns: the group columns, ``n`` (non-null values), ``median`` (double).
    """
    g = list(group_cols)
    # Read three times below: save it once instead of recomputing the input.
    counted = saved(values.filter(F.col(value_col).isNotNull())
                    .groupBy(*g, F.col(value_col).alias("_v"))
                    .agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    fractions = [i / splits for i in range(1, splits)]
    bounds = counted.groupBy(*g).agg(
        F.sum("_c").alias("n"),
        F.percentile_approx("_v", fractions, accuracy).alias("_bounds"))
    bucketed = (counted.join(bounds, on=g, how="inner")
                .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                .drop("_bounds"))
    per_bucket = bucketed.groupBy(*g, "_b", "n").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bucket.withColumn("_before", F.coalesce(F.sum("_bc").over(w), F.lit(0)))
    k_lo = ((F.col("n") + 1) / 2).cast("long")
    k_hi = (F.col("n") / 2).cast("long") + 1

    def in_bucket(k):
        return (F.col("_before") < k) & (k <= F.col("_before") + F.col("_bc"))

    wanted = ranked.filter(in_bucket(k_lo) | in_bucket(k_hi)).select(*g, "_b", "_before")
    candidates = bucketed.join(wanted, on=g + ["_b"], how="inner")
    w_val = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    located = candidates.withColumn(
        "_lo", F.col("_before") + F.coalesce(F.sum("_c").over(w_val), F.lit(0)))

    def covers(k):
        return (F.col("_lo") < k) & (k <= F.col("_lo") + F.col("_c"))

    picked = (located.filter(covers(k_lo) | covers(k_hi))
              .groupBy(*g, "n")
              .agg(F.min(F.when(covers(k_lo), F.col("_v"))).alias("_v1"),
                   F.max(F.when(covers(k_hi), F.col("_v"))).alias("_v2")))
    return picked.select(*g, F.col("n").cast("long").alias("n"),
                         ((F.col("_v1").cast("double") + F.col("_v2").cast("double")) / 2).alias("median"))


def leading_digits(number: Column, digits: int = 3) -> Column:
    """Whole numbers (0 or more) cut to their leading digits, in the same order as the numbers."""
    rest = F.pow(F.lit(10), F.greatest(F.length(number.cast("string")) - digits, F.lit(0))).cast("long")
    return number - number % rest


def median_of_counts(counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str) -> DataFrame:
    """Exact median per group of whole numbers (0 or more) given with their counts.

    The numbers are first counted by their leading digits, which gives under a
    thousand buckets for each power of ten. Only the buckets with the middle
    ranks are then ordered, so no buffer or window holds a group.
    Columns: the group columns and ``median`` (double); groups without values
    are left out.
    """
    g = list(group_cols)
    values = counts.filter(F.col(value_col).isNotNull()).select(
        *g, F.col(value_col).alias("_v"), F.col(count_col).alias("_c"), leading_digits(F.col(value_col)).alias("_b"))
    group, so_far = Window.partitionBy(*g), (Window.unboundedPreceding, 0)
    ranked = values.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc")).select(
        *g, "_b", "_bc", F.sum("_bc").over(group).alias("_n"), F.sum("_bc").over(group.orderBy("_b").rowsBetween(*so_far)).alias("_upto"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_bc")
    middle = ranked.filter((F.col("_upto") >= low) & (before < high)).select(*g, "_b", "_n", before.alias("_before"))
    at = F.col("_before") + F.sum("_c").over(Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(*so_far))
    placed = values.join(middle, [*g, "_b"]).withColumn("_at", at)
    value_at = lambda rank: F.min(F.when(F.col("_at") >= rank, F.col("_v")))
    return placed.groupBy(*g).agg(((value_at(low) + value_at(high)) / 2).cast("double").alias("median"))

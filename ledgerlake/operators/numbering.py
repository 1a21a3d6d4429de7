"""Exact row numbers inside very large groups.

``row_number().over(Window.partitionBy(owner))`` sends every row of an owner
to one task. One household login can hold a large share of all ledger rows,
so numbering its rows that way does not scale. ``nested_row_number`` gets the
same numbers from counts instead:

- the ordering is split into levels, e.g. ``[txn_date] / [line block] /
  [line_no]``;
- for every level but the last, rows are counted per key prefix with a
  grouped aggregate (map-side combined, so a hot key costs nothing extra)
  and turned into offsets with a running sum over the *counts* table, whose
  size is bounded by the number of distinct keys of that level, not by rows;
- only the last level uses ``row_number`` over the raw rows, inside groups
  that the earlier levels keep small.

The number of a row is the sum of its offsets plus its number in the last
level. Ties at the last level are broken arbitrarily, as with ``row_number``.

``sorted_row_number`` needs no levels: it sorts all rows once over all tasks,
splitting a large group like any other range of rows, and adds up how many
rows of the group lie in the partitions before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import saved


def nested_row_number(df: DataFrame, group_cols: Sequence[str],
                      levels: Sequence[Sequence[tuple[str, bool]]],
                      out_col: str = "row_no") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``group_cols``.

    ``levels`` is a list of levels; each level is a list of ``(column,
    ascending)`` pairs. The full ordering is the concatenation of the levels.
    Nulls are values like any other: first in ascending order, last in
    descending order.
    """
    group_cols = list(group_cols)
    result = df
    offset_cols: list[str] = []
    prefix: list[str] = []
    for i, level in enumerate(levels[:-1]):
        level_cols = [c for c, _ in level]
        keys = group_cols + prefix + level_cols
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        order = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()
                 for c, asc in level]
        w = (Window.partitionBy(*(group_cols + prefix)).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
        off_name = f"_off{i}"
        offsets = counts.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                                F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(off_name))
        same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
        result = result.join(offsets, on=same, how="inner").drop(*[f"_key_{k}" for k in keys])
        offset_cols.append(off_name)
        prefix += level_cols
    last = levels[-1]
    order = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in last]
    w_last = Window.partitionBy(*(group_cols + prefix)).orderBy(*order)
    total = F.row_number().over(w_last).cast("long")
    for name in offset_cols:
        total = total + F.col(name)
    return result.withColumn(out_col, total).drop(*offset_cols)


def line_block(col: str, size: int = 65536) -> Column:
    """Coarse block of a line number, used as an ordering level that bounds
    the size of the final ``row_number`` groups."""
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def sorted_row_number(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str, bool]],
                      out_col: str = "row_no") -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``group_cols``, from one sort of all rows.

    ``order`` lists ``(column, ascending)`` pairs. Nulls are values like any
    other: first in ascending order, last in descending order. The rows are
    range-partitioned by group and order, sorted and saved with their place in
    the partition; how many rows of a group earlier partitions hold comes from
    a table with one row per group and partition. Give an order without ties,
    or rows that tie may be numbered either way.
    """
    group_cols = list(group_cols)
    by = [F.col(c).asc_nulls_first() for c in group_cols] + [
        F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last() for c, ascending in order]
    at = F.monotonically_increasing_id()
    placed = saved(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumns(
        {"_part": F.shiftright(at, 33), "_at": at.bitwiseAND(F.lit((1 << 33) - 1))}), "sorted-rows")
    parts = placed.groupBy(*group_cols, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*[F.col(c).alias(f"_key_{c}") for c in group_cols], F.col("_part").alias("_key_part"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in group_cols] + [F.col("_part") == F.col("_key_part")]
    return placed.join(offsets, same).withColumn(out_col, F.col("_at") + F.col("_offset")).select(*df.columns, out_col)

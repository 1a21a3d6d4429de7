"""Stored results that new data updates, and how often jobs read their input."""

import re

import numpy as np
import pandas as pd

from ledgerlake.operators import pairwise as pw
from ledgerlake.session import saved
from ledgerlake.sources import broker, budget_grid
from ledgerlake.sources.tables import Tables


def scans(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan|Scan parquet", plan))


def test_brokerage_files_and_budget_cells_are_read_once_for_all_steps(spark, small_dir):
    tables = Tables(spark, small_dir)
    assert scans(broker.newest_rows(tables.broker_files)) == 2          # file names, then texts
    sheets = budget_grid.budget_sheets(tables.budget_cells)
    assert scans(sheets) == 1 and sheets._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_new_months_update_pair_statistics(spark):
    rng = np.random.default_rng(7)
    rows = [(s, pd.Timestamp(2020 + m // 12, m % 12 + 1, 28).date(), None if rng.random() < 0.2 else float(0.0 if s == "FLAT" else rng.normal(3, 0.1)))
            for s, first in (("A", 0), ("B", 0), ("FLAT", 0), ("LATE", 20), ("NEWEST", 23)) for m in range(first, 24)]
    monthly = saved(spark.createDataFrame(rows, "symbol string, month_end date, monthly_return double"), "monthly")
    whole = {(r.symbol_a, r.symbol_b): r for r in pw.pair_statistics(monthly).collect()}
    earlier, later = monthly.filter("month_end < '2021-11-01'"), monthly.filter("month_end >= '2021-11-01'")
    merged = pw.merge_pair_moments(pw.pair_moments(earlier), pw.pair_moments(later))
    updated = {(r.symbol_a, r.symbol_b): r for r in pw.statistics_of_moments(merged).collect()}
    assert whole.keys() == updated.keys() and whole["A", "B"].correlation is not None and whole["A", "FLAT"].correlation is None
    for key, r in whole.items():
        assert r.shared_months == updated[key].shared_months
        for a, b in ((r.covariance, updated[key].covariance), (r.correlation, updated[key].correlation)):
            assert (a is None and b is None) or abs(a - b) < 1e-12, key
    wide = pd.DataFrame(rows, columns=["s", "m", "r"]).pivot(index="m", columns="s", values="r").astype(float)
    shift = {(r.symbol_a, r.symbol_b): r for r in pw.correlation_shift(monthly, months=2).collect()}
    assert all(a < b for a, b in shift)
    assert abs(shift["A", "B"].correlation_before - wide[:-2].corr()["A"]["B"]) < 1e-9
    assert abs(shift["A", "B"].correlation - wide.corr()["A"]["B"]) < 1e-9

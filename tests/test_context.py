"""Inputs that several outputs share are computed once."""

from __future__ import annotations

from ledgerlake.plans.context import Inputs


def test_month_sums_are_saved(spark, small_dir):
    stats = Inputs(spark, small_dir).stats
    kept = Inputs(spark, small_dir).materialize().stats
    assert all("/month-stats-" in path for path in kept.inputFiles())
    assert kept.exceptAll(stats).count() == stats.exceptAll(kept).count() == 0

"""Hand-worked cases for one household: expenses, budget, holdings, market."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import market as mk
from ledgerlake.operators import pairwise as pw
from ledgerlake.plans import budget_jobs, expense_jobs, portfolio_jobs
from ledgerlake.sources.tables import Tables
from tests import fixtures


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fixtures.write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_monthly_summary_in_report_order(spark, folder):
    rows = sorted(expense_jobs.monthly_summary(spark, folder).collect(), key=lambda r: r.row_no)
    labels = [(r.level, r.txn_type, r.category) for r in rows]
    assert labels == [
        ("type", "Expense", None), ("category", "Expense", "Groceries"),
        ("category", "Expense", "Restaurants"), ("category", "Expense", "Hobbies"),
        ("type", "Income", None), ("category", "Income", "Paychecks"),
        ("category", "Income", "Rebates"),
        ("type", "Transfer", None), ("category", "Transfer", "Transfers"),
        ("type", "UNMAPPED", None), ("category", "UNMAPPED", "Mystery"),
        ("grand", None, None)]
    months = {r.row_no: (r.m01, r.m02, r.m03, r.year_total) for r in rows}
    assert months[1] == (Decimal("-400.00"), Decimal("-410.00"), Decimal("-2525.00"), Decimal("-3335.00"))
    assert months[2] == (Decimal("-400.00"), Decimal("-350.00"), Decimal("-2500.00"), Decimal("-3250.00"))
    assert months[5] == (Decimal("2000.00"), Decimal("2000.01"), Decimal("15.00"), Decimal("4015.01"))
    assert months[12] == (Decimal("1600.00"), Decimal("1590.01"), Decimal("-11517.00"), Decimal("-8326.99"))
    assert all(r.m04 == 0 and r.m12 == 0 for r in rows)
    assert {r.target_year for r in rows} == {2025}


def test_unmapped_and_outliers(spark, folder):
    unmapped = expense_jobs.unmapped_categories(spark, folder).collect()
    assert [(r.category, r.txn_count, r.total) for r in unmapped] == [("Mystery", 1, Decimal("-7.00"))]
    thresholds = _by(expense_jobs.category_thresholds(spark, folder), "category")
    assert thresholds["Groceries"].median_abs == 300.0
    assert thresholds["Groceries"].threshold == 2400.0
    assert thresholds["Paychecks"].threshold == 2000.0
    flagged = sorted(expense_jobs.abnormal_transactions(spark, folder).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.category, r.amount) for r in flagged] == [
        (1, "Groceries", Decimal("-2500.00")), (2, "Paychecks", Decimal("2000.01"))]
    assert flagged[0].reason == '|Amount| exceeds normal range for "Groceries" (threshold $2,400)'


def test_budget_routing_and_rollup(spark, folder):
    routes = _by(budget_jobs.resolve_budget_line(spark, folder), "category")
    assert (routes["Restaurants"].route, routes["Restaurants"].budget_line) == ("alias", "Dining")
    assert (routes["Groceries"].route, routes["Groceries"].budget_line) == ("name", "groceries")
    assert routes["Hobbies"].route == "others"
    assert routes["Rebates"].route == "dropped" and routes["Rebates"].line_no is None
    rollup = _by(budget_jobs.budget_rollup(spark, folder), "sheet", "label")
    assert rollup[("Expense", "groceries")].amount == Decimal("3250.00")
    assert rollup[("Expense", "Dining")].amount == Decimal("100.00")
    assert rollup[("Expense", "Others")].amount == Decimal("25.00")
    assert rollup[("Expense", "Rent")].amount == Decimal("0.00")
    assert rollup[("Income", "Salary")].amount == Decimal("4000.01")
    unmatched = {(r.category, r.route, r.total) for r in budget_jobs.budget_unmatched(spark, folder).collect()}
    assert unmatched == {("Hobbies", "others", Decimal("-25.00")), ("Rebates", "dropped", Decimal("15.00"))}


def test_upsert_then_cash_flow(spark, folder, tmp_path):
    from ledgerlake.sources.budget_grid import grid_to_cells
    upserted = budget_jobs.upsert_budget_year(spark, folder)
    cells = grid_to_cells(upserted)
    new_folder = fixtures.write_tables(spark, str(tmp_path / "after"), {"budget_cells": cells})
    flows = _by(budget_jobs.cash_flow(spark, new_folder), "year")
    row = flows[2025]
    assert (row.income, row.expense, row.net) == (Decimal("4000.01"), Decimal("3375.00"), Decimal("625.01"))
    assert row.savings_rate == pytest.approx(15.625211, abs=1e-6)
    assert flows[2024].income == Decimal("200.00")
    again = budget_jobs.upsert_budget_year(spark, new_folder)
    assert sorted(again.collect()) == sorted(upserted.collect())


def test_holdings(spark, folder):
    holdings = _by(portfolio_jobs.portfolio_holdings_job(spark, folder), "symbol", "account_name")
    expected = {
        ("AAA", "Joint_Brokerage"): ("Alpha Fund", "Us Large-Cap", "Investment", "10", "1000", "800", "20"),
        ("AAA", "Roth IRA"): ("Alpha Fund", "Us Large-Cap", "IRA", "30", "3000", "0", "80"),
        ("AAA", "Work Pension"): ("Alpha Fund", "Us Large-Cap", "IRA", "20", "2000", "2100", "50"),
        ("BBB", "Work Pension"): ("Beta Corp", "Other/Unmapped", "IRA", "5", "400", "400", "0"),
        ("CASH", "Joint_Brokerage"): ("--", "Bond", "Investment", "0", "200", "200", "1"),
        ("CASH", "Work Pension"): ("Sweep", "Bond", "IRA", "0", "300", "300", "12"),
        ("SWVXX", "Joint_Brokerage"): ("Money Fund", "Bond", "Investment", "500", "500", "500", "20"),
    }
    assert set(holdings) == set(expected)
    for key, (desc, alloc, acct_type, qty, mv, cost, income) in expected.items():
        h = holdings[key]
        assert (h.description, h.allocation, h.account_type) == (desc, alloc, acct_type)
        assert (h.quantity, h.market_value, h.cost_basis, h.annual_income) == (
            Decimal(qty), Decimal(mv), Decimal(cost), Decimal(income))


def test_portfolio_figures(spark, folder):
    kpi = portfolio_jobs.portfolio_kpis(spark, folder).collect()[0]
    assert (kpi.total_value, kpi.total_gain, kpi.total_income) == (
        Decimal("7400.00"), Decimal("3100.00"), Decimal("183.000000"))
    assert kpi.gain_pct == pytest.approx(72.093023, abs=1e-6)
    assert kpi.yield_pct == pytest.approx(2.472973, abs=1e-6)
    summary = _by(portfolio_jobs.allocation_summary(spark, folder), "allocation")
    assert summary["Bond"].value == Decimal("1000.00") and summary["Bond"].income == Decimal("33")
    assert summary["Bond"].dividend_rate == pytest.approx(3.3)
    assert summary["Bond"].share_pct == pytest.approx(13.513514, abs=1e-6)
    assert summary["Us Large-Cap"].gain == Decimal("3100.00")
    assert summary["Total Portfolio"].share_pct == 100.0
    text = portfolio_jobs.format_kpis(spark, folder).collect()[0]
    assert (text.value_text, text.gain_text, text.gain_delta, text.income_text, text.yield_text) == (
        "$7,400", "+$3,100", "+72.09%", "$183", "2.47% Yield")


def test_market_statistics(spark, folder):
    t = Tables(spark, folder)
    prices = mk.select_prices(t.quotes)
    monthly = mk.monthly_returns(mk.month_end_prices(prices))
    r = _by(monthly, "symbol", "month_end")
    apr = dt.date(2025, 4, 30)
    assert r[("AAA", dt.date(2025, 2, 28))].monthly_return == pytest.approx(0.1)
    assert r[("AAA", apr)].monthly_return == pytest.approx(0.2)
    assert r[("BBB", dt.date(2025, 2, 28))].monthly_return is None
    assert r[("CCC", dt.date(2025, 3, 31))].monthly_return == 0.0
    growth = _by(mk.cumulative_returns(monthly), "symbol", "month_end")
    assert growth[("AAA", apr)].growth == pytest.approx(1.188)
    assert growth[("BBB", apr)].growth == pytest.approx(0.88)
    moments = _by(mk.return_moments(monthly), "symbol")
    assert moments["AAA"].mean_return == pytest.approx(0.066667, abs=1e-6)
    assert moments["AAA"].std_return == pytest.approx(0.152753, abs=1e-6)
    assert moments["BBB"].std_return == pytest.approx(0.212132, abs=1e-6)
    assert moments["CCC"].std_return == 0.0
    pairs = _by(pw.pair_statistics(monthly), "symbol_a", "symbol_b")
    assert pairs[("AAA", "BBB")].correlation == pytest.approx(-1.0)
    assert pairs[("BBB", "AAA")].covariance == pytest.approx(-0.045)
    assert pairs[("AAA", "CCC")].correlation is None
    assert pairs[("AAA", "CCC")].covariance == pytest.approx(0.0)
    assert pairs[("AAA", "AAA")].correlation == 1.0
    divs = _by(mk.prior_year_dividends(prices, t.payouts, as_of=dt.date(2025, 6, 30)), "symbol")
    assert divs["AAA"].dividends == Decimal("0.750000") and divs["BBB"].dividends == 0


def test_holdings_drift_between_snapshots(spark, tmp_path):
    newer = "\n".join([
        '"Positions as of 07/31/2025"',
        "Joint_Brokerage ...111",
        '"Symbol","Description","Qty (Quantity)","Mkt Val (Market Value)","Cost Basis"',
        '"AAA","Alpha Fund","12","$1,300.00","$900.00"',
        '"BBB","Beta Corp","3","$90.00","$80.00"',
        '"Cash & Cash Investments","--","--","$200.00","--"',
        "",
        "Roth IRA ...222",
        '"Symbol","Description","Qty (Quantity)","Cost Basis","Mkt Val (Market Value)"',
        '"AAA","Alpha Fund","30","$0.00","$3,000.00"',
    ])
    base = fixtures.tables(spark)
    extra = spark.createDataFrame(
        [(13, fixtures.OWNER, "positions_primary", "All-Accounts-Positions-2025-07-31.csv",
          dt.datetime(2025, 7, 31, 10), newer)], base["broker_files"].schema)
    folder = fixtures.write_tables(spark, str(tmp_path / "t"),
                                   {"broker_files": base["broker_files"].unionByName(extra)})
    drift = _by(portfolio_jobs.holdings_drift(spark, folder), "symbol", "account_name")
    assert drift[("AAA", "Joint_Brokerage")].status == "changed"
    assert drift[("AAA", "Joint_Brokerage")].quantity_change == Decimal("2")
    assert drift[("AAA", "Joint_Brokerage")].value_change == Decimal("300.00")
    assert drift[("BBB", "Joint_Brokerage")].status == "new"
    assert drift[("SWVXX", "Joint_Brokerage")].status == "closed"
    assert drift[("SWVXX", "Joint_Brokerage")].value_change == Decimal("-500.00")
    assert drift[("CASH", "Joint_Brokerage")].status == "same"
    assert drift[("AAA", "Roth IRA")].status == "same"
    assert portfolio_jobs.holdings_drift(spark, fixtures.write_tables(spark, str(tmp_path / "one"))).count() == 0


def test_alert_log_lines_and_parse(spark, folder):
    lines = [r.line for r in sorted(expense_jobs.alert_log_text(spark, folder).collect(),
                                    key=lambda r: r.line_no)]
    others = "CATEGORIES ROLLED INTO 'OTHERS' (add an alias in budget_category_aliases.csv if one deserves its own row):"
    assert lines == [
        "Alerts - generated 2026-01-01 00:00", "=" * 60, "",
        "UNMAPPED CATEGORIES (add to category_type_mapping.csv):",
        "  - Mystery  (1 txns, $-7.00)", "",
        f"EXPENSE {others}", "  - Hobbies  ($-25.00)", "",
        f"INCOME {others}", "  - Rebates  ($15.00)", "",
        "ABNORMAL TRANSACTIONS (2 flagged):",
        "  - 2025-03-01  Groceries                 $   -2,500.00  Party  (Card)",
        "  - 2025-02-15  Paychecks                 $    2,000.01  Payroll  (Checking)",
        ""]
    parsed = sorted((r.section, r.item_no, r.item, r.run_label)
                    for r in expense_jobs.parse_alert_log(spark, folder).collect())
    assert parsed == [
        ("abnormal", 1, "2025-03-01  Groceries                 $   -2,500.00  Party  (Card)", "2026-01-01 00:00"),
        ("abnormal", 2, "2025-02-15  Paychecks                 $    2,000.01  Payroll  (Checking)", "2026-01-01 00:00"),
        ("others", 1, "Hobbies  ($-25.00)", "2026-01-01 00:00"),
        ("others", 2, "Rebates  ($15.00)", "2026-01-01 00:00"),
        ("unmapped", 1, "Mystery  (1 txns, $-7.00)", "2026-01-01 00:00")]
    feed = sorted((r.seq, r.kind, r.category) for r in expense_jobs.alert_feed(spark, folder).collect())
    assert feed == [(1, "unmapped", "Mystery"), (2, "budget", "Hobbies"), (3, "budget", "Rebates"),
                    (4, "abnormal", "Groceries"), (5, "abnormal", "Paychecks")]

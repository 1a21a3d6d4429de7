"""Small hand-worked input tables (all rows invented for the tests).

``write_tables`` saves them as Parquet files in a folder, the layout the
jobs read, so the tests drive the same code paths as a real run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlake.sources.tables import TABLE_COLUMNS

OWNER = 1
D = dt.date
T = dt.datetime

# (date, account, description, category, amount): one year-to-date export.
TRANSACTIONS = [
    (D(2025, 1, 5), "Card", "Market", "Groceries", "-100.00"),
    (D(2025, 1, 31), "Card", "Market", " Groceries ", "-300.00"),
    (D(2025, 2, 10), "Card", "Market", "Groceries", "-400.00"),
    (D(2025, 2, 20), "Card", "Refund", "Groceries", "50.00"),
    (D(2025, 3, 1), "Card", "Party", "Groceries", "-2500.00"),
    (D(2025, 1, 15), "Checking", "Payroll", "Paychecks", "2000.00"),
    (D(2025, 2, 15), "Checking", "Payroll", "Paychecks", "2000.01"),
    (D(2025, 2, 1), "Card", "Cafe", "Restaurants", "-60.00"),
    (D(2024, 12, 31), "Card", "Cafe", "Restaurants", "-40.00"),
    (D(2025, 3, 3), "Card", "Paint", "Hobbies", "-25.00"),
    (D(2025, 3, 4), "Checking", "Sweep", "Transfers", "-9000.00"),
    (D(2025, 3, 5), "Card", "Unknown", "Mystery", "-7.00"),
    (D(2025, 3, 6), "Checking", "Cashback", "Rebates", "15.00"),
]

CATEGORY_TYPES = [("Groceries", "Expense"), ("Restaurants", "Expense"), ("Rent", "Expense"),
                  ("Travel", "Expense"), ("Hobbies", "Expense"), ("Legal", "Expense"),
                  ("Paychecks", "Income"), ("Interest", "Income"), ("Rebates", "Income"),
                  ("Transfers", "Transfer")]
BUDGET_ALIASES = [("Restaurants", "Dining"), ("Paychecks", "Salary")]
ALLOCATIONS = [("AAA", "us large-cap"), ("SWVXX", "bond")]

EXPENSE_LINES = ["groceries", "Dining", "Rent", "Travel", "Utilities", "Others"]
INCOME_LINES = ["Salary", "Interest"]

PRIMARY_POSITIONS = "\n".join([
    '"Positions as of 06/30/2025"',
    "",
    "Joint_Brokerage ...111",
    '"Symbol","Description","Qty (Quantity)","Mkt Val (Market Value)","Cost Basis"',
    '"AAA","Alpha Fund","10","$1,000.00","$800.00"',
    '"SWVXX","Money Fund","500","$500.00","N/A"',
    '"Cash & Cash Investments","--","--","$200.00","--"',
    '"Positions Total","--","--","$1,700.00","$800.00"',
    "",
    "Roth IRA ...222",
    '"Symbol","Description","Qty (Quantity)","Cost Basis","Mkt Val (Market Value)"',
    '"AAA","Alpha Fund","30","$0.00","$3,000.00"',
])

PRIMARY_INCOME = "\n".join([
    '"Investment income, next 12 months"',
    "Symbol,Account Name,Transaction Amount",
    "AAA,Joint Brokerage,$10.00",
    "AAA,Joint Brokerage,$10.00",
    "AAA,Roth IRA,$80.00",
    "SWVXX,Joint Brokerage,$20.00",
    "NO NUMBER,Joint Brokerage,$1.00",
    "ZZZ,Joint Brokerage,$99.00",
])

SECONDARY_POSITIONS = "\n".join([
    "Account Name,Symbol,Description,Quantity,Current Value,Cost Basis Total",
    'Work Pension,AAA,Alpha Fund,20,"$2,000.00","$2,100.00",',
    "Work Pension,MMXX**,Sweep,,$300.00,,",
    "Work Pension,BBB,Beta Corp,5,$400.00,--,",
    "Work Pension,Pending Activity,,,($50.00),,",
    "Other Plan,AAA,Alpha Fund,1,$100.00,$90.00,",
    'Pension Total,,,,"$2,650.00",,',
])

# (symbol, trade_date, close)
QUOTES = [
    ("AAA", D(2025, 1, 31), 100.0), ("CCC", D(2025, 1, 31), 10.0),
    ("AAA", D(2025, 2, 28), 110.0), ("BBB", D(2025, 2, 28), 50.0), ("CCC", D(2025, 2, 28), 10.0),
    ("AAA", D(2025, 3, 31), 99.0), ("BBB", D(2025, 3, 31), 55.0),
    ("AAA", D(2025, 4, 15), 118.8), ("BBB", D(2025, 4, 15), 44.0), ("CCC", D(2025, 4, 15), 10.0),
]
PAYOUTS = [("AAA", D(2024, 3, 15), "0.50"), ("AAA", D(2024, 12, 31), "0.25"),
           ("AAA", D(2025, 1, 1), "0.40")]


def _budget_cells(sheet: str, lines: list[str], years: list[int]) -> list[tuple]:
    cells = [(OWNER, sheet, 1, 1, "Category")]
    cells += [(OWNER, sheet, 1, 2 + i, str(y)) for i, y in enumerate(years)]
    for r, label in enumerate(lines, start=2):
        cells.append((OWNER, sheet, r, 1, label))
        cells += [(OWNER, sheet, r, 2 + i, "100") for i in range(len(years))]
    total_row = len(lines) + 2
    cells.append((OWNER, sheet, total_row, 1, "Total"))
    return cells


def tables(spark: SparkSession) -> dict:
    """Every input table for one household, as DataFrames."""
    ledger = [(OWNER, 1, "2025-01-01_thru_2025-12-31_transactions.csv", T(2025, 4, 1, 9), i + 1,
               d, acct, desc, cat, Decimal(amt))
              for i, (d, acct, desc, cat, amt) in enumerate(TRANSACTIONS)]
    lookups = ([(OWNER, "category_type", i + 1, k, v) for i, (k, v) in enumerate(CATEGORY_TYPES)]
               + [(OWNER, "budget_alias", i + 1, k, v) for i, (k, v) in enumerate(BUDGET_ALIASES)]
               + [(OWNER, "allocation", i + 1, k, v) for i, (k, v) in enumerate(ALLOCATIONS)])
    cells = (_budget_cells("Expense", EXPENSE_LINES, [2024, 2025])
             + _budget_cells("Income", INCOME_LINES, [2024, 2025]))
    files = [(10, OWNER, "positions_primary", "All-Accounts-Positions-2025-06-30.csv",
              T(2025, 6, 30, 10), PRIMARY_POSITIONS),
             (11, OWNER, "income_primary", "XXXX1_InvestmentIncome_20250630.CSV",
              T(2025, 6, 30, 10, 1), PRIMARY_INCOME),
             (12, OWNER, "positions_secondary", "Portfolio_Positions_2025-06-30.csv",
              T(2025, 6, 30, 11), SECONDARY_POSITIONS)]
    households = [(OWNER, "Household one", D(2020, 1, 1), "NY", ["pension"])]
    data = {
        "households": households, "ledger_rows": ledger, "lookup_rows": lookups,
        "budget_cells": cells, "broker_files": files, "quotes": QUOTES,
        "payouts": [(s, d, Decimal(a)) for s, d, a in PAYOUTS],
    }
    out = {}
    for name, rows in data.items():
        schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name].items())
        out[name] = spark.createDataFrame(rows, schema)
    return out


def write_tables(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write the fixture tables (optionally replaced) as ``folder/NAME.parquet``."""
    dfs = {**tables(spark), **(overrides or {})}
    for name, df in dfs.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

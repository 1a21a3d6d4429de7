"""Typed access to the input tables kept as Parquet files in one folder.

Each table is read with only the columns the jobs use, cast to the types the
operators expect, so that Parquet column pruning and filter pushdown apply and
a schema drift in the files shows up as a clear cast error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QTY = "decimal(18,6)"

# Column name -> Spark SQL type for every input table.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "households": {
        "owner_id": "bigint", "label": "string", "joined_on": "date",
        "state": "string", "secondary_allow": "array<string>",
    },
    "ledger_rows": {
        "owner_id": "bigint", "export_id": "bigint", "file_name": "string",
        "exported_at": "timestamp_ntz", "line_no": "int", "txn_date": "date",
        "account": "string", "description": "string", "category": "string",
        "amount": MONEY,
    },
    "lookup_rows": {
        "owner_id": "bigint", "lookup": "string", "line_no": "int",
        "key_text": "string", "value_text": "string",
    },
    "budget_cells": {
        "owner_id": "bigint", "sheet": "string", "row_no": "int",
        "col_no": "int", "cell": "string",
    },
    "broker_files": {
        "file_id": "bigint", "owner_id": "bigint", "feed": "string",
        "file_name": "string", "modified_at": "timestamp_ntz", "content": "string",
    },
    "quotes": {"symbol": "string", "trade_date": "date", "close": "double"},
    "payouts": {"symbol": "string", "pay_date": "date", "amount": QTY},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the known columns of table ``name`` with their types."""
    cols = TABLE_COLUMNS[name]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols.items()])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with typed columns."""
    return typed(spark.read.parquet(table_path(tables_dir, name)), name)


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, d).ledger_rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, max_report: int = 5) -> None:
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    assert not missing, f"SQL lacks columns {missing}"
    left = sorted(rows_of(spark_df.toPandas(), cols), key=_sort_key)
    right = sorted(rows_of(duck_pdf, cols), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = [(l, r) for l, r in zip(left, right)
           if not all(_close(a, b) for a, b in zip(l, r))]
    assert not bad, f"{len(bad)} rows differ; first: " + "; ".join(
        f"\n spark={l}\n   sql={r}" for l, r in bad[:max_report])

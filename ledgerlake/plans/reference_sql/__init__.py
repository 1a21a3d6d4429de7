"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``NAME.sql`` file computes the rows of query ``NAME`` over the input
tables registered as views under their own names. ``{{OTHER}}`` stands for the
rows of query ``OTHER``. The tests run the Spark query and the SQL side by
side and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL of one query, with the queries it builds on written out."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{reference_sql(other[1])}\n)", text)


def load_reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every .sql file in this folder."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}

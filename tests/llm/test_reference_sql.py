"""Corpus queries against their reference SQL, over generated and deliberately dirty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerlake.llm import corpus_queries
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_root

SQL = Path(corpus_queries.__file__).parent / "reference_sql"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL.glob("*.sql")))
def test_matches_sql(spark, name, folder):
    tables = f"{data_root()}/{folder}"
    expected = duckdb_over(tables).execute((SQL / f"{name}.sql").read_text()).df()
    assert_same_rows(getattr(corpus_queries, name)(spark, tables), expected)

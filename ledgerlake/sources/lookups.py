"""Households' two-column lookup files (category types, budget aliases,
asset allocations), kept as numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_ws

CATEGORY_TYPE = "category_type"
BUDGET_ALIAS = "budget_alias"
ALLOCATION = "allocation"


def read_lookups(lookup_rows: DataFrame, lookup: str | None = None) -> DataFrame:
    """Clean key-to-value lookups where the last line for a key wins.

    Keys and values lose outer whitespace; rows whose key is then empty are
    dropped; an empty value is kept as ``''``. Keys stay case-sensitive.
    ``max_by`` on the line number is a plain grouped aggregate, so repeated
    keys are resolved with map-side combining and no window.

    Columns: owner_id, lookup, key, value, line_no.
    """
    rows = lookup_rows
    if lookup is not None:
        rows = rows.filter(F.col("lookup") == lookup)
    cleaned = (rows.select("owner_id", "lookup", "line_no",
                           strip_ws("key_text").alias("key"),
                           F.coalesce(strip_ws("value_text"), F.lit("")).alias("value"))
               .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    return (cleaned.groupBy("owner_id", "lookup", "key")
            .agg(F.max_by(F.struct("value", "line_no"), "line_no").alias("_last"))
            .select("owner_id", "lookup", "key",
                    F.col("_last.value").alias("value"),
                    F.col("_last.line_no").alias("line_no")))


def lookup_map(lookup_rows: DataFrame, lookup: str, key_name: str, value_name: str) -> DataFrame:
    """One lookup as ``(owner_id, key_name, value_name)``."""
    return (read_lookups(lookup_rows, lookup)
            .select("owner_id", F.col("key").alias(key_name), F.col("value").alias(value_name)))

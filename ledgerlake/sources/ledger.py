"""Transaction exports: pick each household's newest export and read its rows.

Exports are cumulative year to date, so a household's later export repeats
the rows of its earlier ones; only the newest one may be used, or amounts
would be counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_category


def export_files(ledger_rows: DataFrame) -> DataFrame:
    """One row per export file with its line count.

    A grouped count on the file columns: partial aggregation collapses each
    task's rows before the shuffle, so a huge export costs one row per task.
    """
    return (ledger_rows
            .groupBy("owner_id", "export_id", "file_name", "exported_at")
            .agg(F.count(F.lit(1)).alias("line_count")))


def latest_export(ledger_rows: DataFrame) -> DataFrame:
    """The current export of every owner.

    Newest ``exported_at`` wins; ties go to the smallest ``file_name``, then
    the smallest ``export_id``. The ranking runs over the per-file table, which
    has one row per export, never over ledger lines.

    Columns: owner_id, export_id, file_name, exported_at, line_count.
    """
    files = export_files(ledger_rows)
    w = Window.partitionBy("owner_id").orderBy(
        F.col("exported_at").desc(), F.col("file_name").asc(), F.col("export_id").asc())
    return (files.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .select("owner_id", "export_id", "file_name", "exported_at",
                    F.col("line_count").cast("long").alias("line_count")))


def current_rows(ledger_rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Ledger rows of each owner's current export, raw (category not cleaned).

    A semi join on ``(owner_id, export_id)``: the current-export table has one
    row per owner, so adaptive execution broadcasts it when small and splits
    the hot owner's partition when it must shuffle.
    """
    if current is None:
        current = latest_export(ledger_rows)
    keys = current.select("owner_id", "export_id")
    return ledger_rows.join(keys, on=["owner_id", "export_id"], how="left_semi")


def clean_rows(ledger_rows: DataFrame) -> DataFrame:
    """Ledger rows of any exports in the form of ``read_transactions``."""
    return ledger_rows.select("owner_id", "export_id", "line_no", "txn_date", "account",
                              "description", clean_category("category").alias("category"),
                              "amount")


def read_transactions(ledger_rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Rows of each owner's current export with the category cleaned.

    Identical lines are kept (they are genuine repeated purchases). The
    category loses outer whitespace; null or empty becomes ``(blank)``.
    Columns: owner_id, export_id, line_no, txn_date, account, description,
    category, amount.
    """
    return clean_rows(current_rows(ledger_rows, current))

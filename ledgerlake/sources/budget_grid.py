"""Yearly budget sheets, stored cell by cell, read as long tables.

Row 1 of a sheet is the header: column 1 a label heading, then one column per
year whose text is the year. Later rows hold a budget-line label in column 1
and amounts as text. Lines end above the first ``Total`` row (any case); a
sheet without one runs to its last row. A sheet is one small spreadsheet, so
``budget_sheets`` gathers each into one nested row in a single pass over the
cells; all other views only unfold that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, parse_cell_number
from ledgerlake.functions.text import strip_ws

SHEET_KEYS = ["owner_id", "sheet"]


def budget_sheets(budget_cells: DataFrame) -> DataFrame:
    """Each budget sheet as one row.

    Of repeated copies of a cell the greatest text counts. Cells without
    owner, sheet, row or column are left out. ``years`` are the header cells
    that are whole numbers, from left to right. ``lines`` are the labelled
    rows above the first ``Total`` row, numbered from 1; repeated labels stay
    separate lines. An amount is the cell read as a number (exponent form
    allowed), rounded half-even to cents; a missing, empty or non-numeric
    cell is 0.
    Columns: owner_id, sheet, has_total, years (array of int), lines (array
    of line_no, row_no, label and amounts, the latter in the order of years).
    """
    # One shuffle by sheet serves all three groupings.
    placed = budget_cells.dropna(subset=[*SHEET_KEYS, "row_no", "col_no"]).repartition(*SHEET_KEYS)
    cells = placed.groupBy(*SHEET_KEYS, "row_no", "col_no").agg(F.max("cell").alias("cell"))
    rows = cells.groupBy(*SHEET_KEYS, "row_no").agg(
        F.max(F.when(F.col("col_no") == 1, strip_ws("cell"))).alias("label"),
        F.array_sort(F.collect_list(F.when(F.col("col_no") >= 2, F.struct("col_no", "cell")))).alias("cells"))
    sheets = rows.groupBy(*SHEET_KEYS).agg(
        F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("header"),
        F.array_sort(F.collect_list(F.when(F.col("row_no") >= 2, F.struct("row_no", "label", "cells")))).alias("rows"))

    def year_of(cell: Column) -> Column:
        return F.when(strip_ws(cell).rlike("^[0-9]+$"), strip_ws(cell).try_cast("int"))

    dated = F.transform("header", lambda c: F.struct(c["col_no"].alias("col_no"), year_of(c["cell"]).alias("year")))
    totals = F.filter("rows", lambda r: F.lower(r["label"]) == "total")
    sheets = sheets.select(
        *SHEET_KEYS, F.try_element_at(totals, F.lit(1))["row_no"].alias("total_row"),
        F.coalesce(F.filter(dated, lambda c: c["year"].isNotNull()), F.array()).alias("heads"),
        F.transform("rows", lambda r: F.struct(r["row_no"].alias("row_no"), r["label"].alias("label"),
                                               F.map_from_entries(r["cells"]).alias("cells"))).alias("rows"))
    kept = F.filter("rows", lambda r: (r["label"] != "") & (F.col("total_row").isNull() | (r["row_no"] < F.col("total_row"))))
    lines = F.transform(kept, lambda r, i: F.struct(
        (i + 1).alias("line_no"), r["row_no"].alias("row_no"), r["label"].alias("label"),
        F.transform("heads", lambda h: parse_cell_number(F.try_element_at(r["cells"], h["col_no"]), MONEY)).alias("amounts")))
    return sheets.select(*SHEET_KEYS, F.col("total_row").isNotNull().alias("has_total"),
                         F.col("heads.year").alias("years"), lines.alias("lines"))


def year_columns(sheets: DataFrame) -> DataFrame:
    """The years of each sheet's columns: (owner_id, sheet, year)."""
    return sheets.select(*SHEET_KEYS, F.explode("years").alias("year"))


def budget_lines(sheets: DataFrame) -> DataFrame:
    """The lines of each sheet: (owner_id, sheet, line_no, row_no, label)."""
    return (sheets.select(*SHEET_KEYS, F.explode("lines").alias("line"))
            .select(*SHEET_KEYS, "line.line_no", "line.row_no", "line.label"))


def read_budget_grid(sheets: DataFrame) -> DataFrame:
    """One row per line and year column: (owner_id, sheet, line_no, row_no, label, year, amount)."""
    return (sheets.select(*SHEET_KEYS, "years", F.explode("lines").alias("line"))
            .select(*SHEET_KEYS, "line", F.explode(F.arrays_zip("years", F.col("line.amounts").alias("amounts"))).alias("cell"))
            .select(*SHEET_KEYS, "line.line_no", "line.row_no", "line.label",
                    F.col("cell.years").alias("year"), F.col("cell.amounts").alias("amount")))


def grid_to_cells(grid: DataFrame, label_heading: str = "Category",
                  total_label: str = "Total") -> DataFrame:
    """Write a long grid back as sheet cells, the inverse of ``read_budget_grid``.

    The header gets one column per year in ascending order; lines keep their
    order; a ``Total`` row closes each sheet with a SUM formula per column.
    Reading the result again gives the same long rows.
    """
    years = grid.select(*SHEET_KEYS, "year").distinct()
    w_year = Window.partitionBy(*SHEET_KEYS).orderBy("year")
    cols = years.withColumn("col_no", (F.row_number().over(w_year) + 1).cast("int"))
    lines = grid.select(*SHEET_KEYS, "line_no", "label").distinct()
    n_lines = lines.groupBy(*SHEET_KEYS).agg(F.max("line_no").alias("n_lines"))
    header = (cols.select(*SHEET_KEYS, F.lit(1).alias("row_no"), "col_no",
                          F.col("year").cast("string").alias("cell"))
              .unionByName(n_lines.select(*SHEET_KEYS, F.lit(1).alias("row_no"),
                                          F.lit(1).alias("col_no"), F.lit(label_heading).alias("cell"))))
    label_cells = lines.select(*SHEET_KEYS, (F.col("line_no") + 1).alias("row_no"),
                               F.lit(1).alias("col_no"), F.col("label").alias("cell"))
    value_cells = (grid.join(cols, on=SHEET_KEYS + ["year"], how="inner")
                   .select(*SHEET_KEYS, (F.col("line_no") + 1).alias("row_no"), "col_no",
                           F.col("amount").cast("string").alias("cell")))
    total_label_cells = n_lines.select(*SHEET_KEYS, (F.col("n_lines") + 2).alias("row_no"),
                                       F.lit(1).alias("col_no"), F.lit(total_label).alias("cell"))
    # R1C1-style formula text: the sum of the column's line cells.
    total_cells = (cols.join(n_lines, on=SHEET_KEYS)
                   .select(*SHEET_KEYS, (F.col("n_lines") + 2).alias("row_no"), "col_no",
                           F.format_string("=SUM(R2C%d:R%dC%d)", F.col("col_no"),
                                           F.col("n_lines") + 1, F.col("col_no")).alias("cell")))
    return (header.unionByName(label_cells).unionByName(value_cells)
            .unionByName(total_label_cells).unionByName(total_cells)
            .select(*SHEET_KEYS, F.col("row_no").cast("int"), F.col("col_no").cast("int"), "cell"))

"""Size limits over many exports, from one stored sketch per export and category.

An export never changes, so its amounts are sketched once. Limits over several
years merge the stored sketches; only exports that are new need their ledger
rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_cents
from ledgerlake.functions.text import clean_category
from ledgerlake.operators import expenses as ex
from ledgerlake.operators.history import export_years, newest_of_each_year

# Size of a sketch: with 1024 the rank of a quantile is off by about 0.3 %.
SKETCH_SIZE = 1024
SKETCH_COLUMNS = ("owner_id bigint, export_id bigint, file_name string, exported_at timestamp_ntz, report_year int, "
                  "category string, txn_count bigint, amounts binary")


def sketch_exports(ledger_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Sketches of the absolute amounts, in cents, of every export that ``stored`` lacks.

    Columns: those of ``SKETCH_COLUMNS``; ``amounts`` is null where a category
    has no amount, and ``txn_count`` counts rows without one as well.
    """
    key = ["owner_id", "export_id"]
    new = ledger_rows.join(stored.select(*key).distinct(), key, "left_anti")
    cents = to_cents(F.abs("amount"))
    sketches = (new.groupBy(*key, clean_category("category").alias("category"))
                .agg(F.count(F.lit(1)).alias("txn_count"), F.count("amount").alias("n"),
                     F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("amounts")))
    return (sketches.withColumn("amounts", F.when(F.col("n") > 0, F.col("amounts"))).join(export_years(new), key)
            .select(*[column.split()[0] for column in SKETCH_COLUMNS.split(", ")]))


def limits_of_sketches(sketches: DataFrame, types: DataFrame) -> DataFrame:
    """``category_thresholds`` over all years that have an export, the newest one of each year.

    Columns: owner_id, category, txn_type, years (with a row of the category),
    txn_count, median_abs (approximate), threshold.
    """
    files = sketches.select("owner_id", "export_id", "file_name", "exported_at", "report_year").distinct()
    counted = newest_of_each_year(files).select("owner_id", "export_id")
    merged = (sketches.join(counted, ["owner_id", "export_id"], "left_semi").join(ex.abnormal_scope(types), ["owner_id", "category"])
              .groupBy("owner_id", "category", "txn_type")
              .agg(F.count(F.lit(1)).alias("years"), F.sum("txn_count").alias("txn_count"), F.count("amounts").alias("filled"),
                   F.kll_merge_agg_bigint("amounts").alias("amounts")))
    median = F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)) / 100)
    return merged.withColumn("median_abs", median.cast("double")).select(
        "owner_id", "category", "txn_type", "years", "txn_count", "median_abs",
        ex.size_limit(F.col("median_abs"), F.col("txn_count")).alias("threshold"))

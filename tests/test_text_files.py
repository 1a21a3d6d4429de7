"""Many small text files, each under its own name."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.sources.text_files import small_files, write_text_files


def test_each_file_has_its_lines_in_order(spark, tmp_path):
    """300 made-up files, among them one that spans many batches; a second run replaces them."""
    large = F.when(F.col("id") < 30000, 0).otherwise(F.col("id") % 300)
    lines = spark.range(31000).select(F.format_string("owner_id=%d/a %%2F b.txt", large).alias("path"), "id", F.concat(F.lit("é"), "id").alias("line"))
    for _ in range(2):
        write_text_files(lines, str(tmp_path / "out"), ["id"])
    found = {p.parent.name: p.read_text().splitlines() for p in (tmp_path / "out").glob("*/*")}
    assert len(found) == 300 and {p.name for p in (tmp_path / "out").glob("*/*")} == {"a %2F b.txt"}
    assert found["owner_id=0"] == [f"é{i}" for i in range(31000) if i < 30000 or i % 300 == 0]
    assert found["owner_id=7"] == [f"é{i}" for i in range(30000, 31000) if i % 300 == 7]


def test_settings_are_restored(spark):
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    with small_files(spark):
        assert spark.conf.get(key) != before
    assert spark.conf.get(key) == before

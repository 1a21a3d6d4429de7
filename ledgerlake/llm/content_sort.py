"""Exact duplicates found by sorting the texts themselves.

The normalised texts are range-partitioned by sampled splitters and sorted
(externally, with spill) inside each partition, so equal texts end up next to
each other and are compared in full. The splitters are sampled from the texts'
first characters and digests, which keeps the sample small. A text that fills more than its share of
the rows would land in one task; its rows are therefore dealt over several
runs of the sort, and the runs' results are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved, shuffle_partitions

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null becomes empty.

    For pure ASCII text ``lower`` does exactly that and is much faster than
    ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def _rough_key(text: Column) -> Column:
    """A cheap key that equal texts share (and some different ones, too)."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(F.lower(F.substring(text, 1, 64)), F.octet_length(text))


def _crowded_keys(rows: DataFrame, total: int) -> DataFrame:
    """Keys with more than a quarter of a partition's rows, and how many runs to deal them over.

    There can be at most four such keys per shuffle partition, so the table is
    small at any input size.
    """
    share = max(1, total // (4 * shuffle_partitions(rows.sparkSession)))
    return (rows.groupBy("rough").agg(F.count("*").alias("n")).filter(F.col("n") > share)
            .select("rough", F.ceil(F.col("n") / share).alias("runs")))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose texts are identical apart from the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. Null text counts as empty. Rows that repeat an id and its text are
    members like any other; only one of them is kept. A null id never wins
    over another id. An empty table gives an empty result. The columns named in
    ``also`` are carried along.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *also).withColumn(
        "rough", _rough_key(F.col("text")))
    crowded = _crowded_keys(rows, docs.count())
    runs = F.coalesce(F.col("runs"), F.lit(1))
    texts = (rows.join(F.broadcast(crowded), "rough", "left")
             .select("doc_id", *also, lower_ascii(F.col("text")).alias("content"), (runs > 1).alias("split"),
                     F.when(runs > 1, F.pmod(F.xxhash64("doc_id"), runs)).otherwise(F.lit(0)).alias("run"))
             .withColumn("text_sha256", F.sha2("content", 256))
             .withColumn("head", F.concat(F.substring("content", 1, 32), F.col("text_sha256"))))
    newest_first = Window.partitionBy("head", "run", "content").orderBy(F.desc("doc_id"))
    equal = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = saved(
        texts.repartitionByRange("head", "run")
        .select("doc_id", *also, "split", "text_sha256",
                F.max("doc_id").over(equal).alias("run_keep"), F.count("*").over(equal).alias("run_size"),
                F.row_number().over(newest_first).alias("place")),
        "content-sort")
    whole = compared.filter(~F.col("split")).withColumns({"keep_id": F.col("run_keep"), "group_size": F.col("run_size")})
    heads = saved(compared.filter(F.col("split") & (F.col("place") == 1)).groupBy("text_sha256")
                  .agg(F.max("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size")), "content-runs")
    merged = compared.filter("split").join(heads, "text_sha256")
    return whole.unionByName(merged).select(
        "doc_id", "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256", *also)


def _crowded_texts(rows: DataFrame, total: int) -> DataFrame:
    """Digests of texts with more than a quarter of a partition's rows, and the largest id of each; a small table, too."""
    share = max(1, total // (4 * shuffle_partitions(rows.sparkSession)))
    return (rows.groupBy("text_sha256").agg(F.count("*").alias("n"), F.max("doc_id").alias("newest")).filter(F.col("n") > share)
            .select("text_sha256", "newest", F.lit(True).alias("crowded")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that with the largest id; all columns stay. Ids may be null or repeat.

    Of rows that share id and text, any one stays. The rows themselves go
    through the sort, so that they are shuffled once. Of a text that would fill
    its task, only rows with the largest id do.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    crowded = saved(_crowded_texts(rows, docs.count()), "crowded-texts")
    newest = F.col("crowded").isNull() | F.col("doc_id").eqNullSafe(F.col("newest"))
    texts = (rows.join(F.broadcast(crowded), "text_sha256", "left").filter(newest)
             .select("row", "doc_id", F.concat(F.substring("content", 1, 32), F.col("text_sha256")).alias("head")))
    return (texts.repartitionByRange("head").withColumn("content", lower_ascii(F.col("row")[text_col]))
            .withColumn("place", F.row_number().over(Window.partitionBy("head", "content").orderBy(F.desc("doc_id"))))
            .filter(F.col("place") == 1).select("row.*"))

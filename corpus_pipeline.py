"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns
documents with the same columns; the last one returns the pieces of the
packed sequences. Between stages the documents are written as Parquet, so
that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import content_sort, language, near_copies, packing, personal_data
from ledgerlake.llm.corpus_queries import tokenizer_file
from ledgerlake.llm.storage import saved, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in missing languages as far as any document names its own."""
    model = language.fit_language_model(docs)
    if not model.languages:
        return language.with_letters(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = language.identify_language(rows, model).filter(F.col("lang_pred") != language.UNKNOWN)
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of all documents with the same text."""
    return content_sort.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences that mirror the mixture of sources."""
    return packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to whole tables of a table folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import content_sort, language, main_text, near_copies, neighbours, packing, personal_data, quality_rules, toxicity, warc, word_bpe
from ledgerlake.llm.storage import saved, table
from ledgerlake.session import new_run_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a public tokenizer, from ``folder`` or the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives that store repeated payloads once, and read them back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    records = saved(warc.read_archives(spark, path, payloads=False).drop("payload"), "archive-headers")
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all documents with the same text."""
    return content_sort.find_exact_copies(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the personal data in each document, with a digest of the base kinds' spans."""
    base = [k.name for k in personal_data.BASE_KINDS]
    found = table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    of = lambda kinds: F.filter("found", lambda s: s["kind"].isin(kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in base),
                        F.sha2(listed(of(base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never sees the labels of fold 0 of 5."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never sees fold 2 of 4."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(4) == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's word-vocabulary ids and of the text they decode to."""
    encoded = word_bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences that mirror the corpus's mixture of sources."""
    return packing.pack_sequences(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.find_nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.find_near_copies(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it stays."""
    judged = quality_rules.judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = F.array(F.lit("too_short"), F.lit("repeated_passages"))
    return judged.select("doc_id", *counts, F.arrays_overlap("failed_rules", base).alias("base_failed"), "kept", "failed_rules")

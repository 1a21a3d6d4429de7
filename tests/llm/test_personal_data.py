"""Findings against a plain search with Python's ``re``. All data here is made up for the test."""

from __future__ import annotations

import re

from ledgerlake.llm import corpus_queries
from ledgerlake.llm.personal_data import mask_personal_data, personal_data
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_search(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield f"{kind}:{m.start()}:{m.end()}"


TEXTS = [
    "", None, "mail a.b@c.example.com_d@e.example or x@y, é\U0001F600 me@h.example.org.", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559 12 34", "+1 (017) 555-7713 +49 30 1234 +123 tel +1-1",
    "7" * 50_000 + " " + "a" * 50_000 + "@" + "b." * 30_000, "1 " * 60_000, "a@b.c" * 2000, "+1" + " " * 50_000,
    "12, " * 200_000, "é a@b.example, " * 20_000,
]


def found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return {r.i: r.s for r in df.select("i", personal_data(F.col("text")).alias("s")).collect()}


def test_base_kinds_match_a_plain_search(spark):
    for i, spans in found(spark, TEXTS).items():
        ours = [f"{s.kind}:{s.start}:{s.end}" for s in spans if s.kind in PATTERNS]
        assert ours == list(plain_search(TEXTS[i] or "")), TEXTS[i][:80]


def test_table_matches_a_plain_search(spark, medium_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for r in corpus_queries.personal_data_spans(spark, medium_dir).collect():
        plain = list(plain_search(texts[r.doc_id]))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS] == plain
        assert r.n_email == sum(s.startswith("email") for s in plain)


def test_checksums_and_context(spark):
    texts = ["GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33", "my ssn 123-45-6789", "part 123-45-6789",
             "token = " + "0f" * 20, "commit " + "0f" * 20]
    kinds = {i: [s.kind for s in spans] for i, spans in found(spark, texts).items()}
    assert kinds == {0: ["iban"], 1: ["ssn"], 2: [], 3: ["secret"], 4: []}


def test_account_numbers_end_before_capital_words(spark):
    number = "DE89 3704 0044 0532 0130 00"
    texts = [f"{number} BIC COBADEFFXXX", f"{number} 2024 GB82 WEST 1234 5698 7654 32 OK", f"ORDER AB12 {number}", "GB82WEST12345698765432 A"]
    ibans = {i: [s.match for s in spans if s.kind == "iban"] for i, spans in found(spark, texts).items()}
    assert ibans == {0: [number], 1: [number, "GB82 WEST 1234 5698 7654 32"], 2: [number], 3: ["GB82WEST12345698765432"]}


def test_masking(spark):
    df = spark.createDataFrame([("é a@b.example x 1.2.3.4", 1), (None, 2), ("clean", 3), ("+1234567812345670 end", 4)], "text string, found int")
    rows = {r.found: r.text for r in mask_personal_data(df).collect()}
    assert rows == {1: "é <EMAIL> x <IP>", 2: None, 3: "clean", 4: "+<CARD> end"}

from __future__ import annotations

import re

from ledgerlake.llm.content_sort import drop_exact_copies, find_exact_copies

SCHEMA = "doc_id long, text string, keep_id string"


def groups(spark, rows):
    found = find_exact_copies(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found}


def test_case_of_ascii_letters_only(spark):
    assert groups(spark, [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, "")]) == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)}


def test_text_filling_most_rows_is_merged_across_runs(spark):
    rows = [(i, "same text") for i in range(500)] + [(1000 + i, f"own {i}") for i in range(100)]
    found = groups(spark, rows)
    assert {g for g in found if g[0] < 500} == {(i, 499, 500, i == 499) for i in range(500)}
    assert {g for g in found if g[0] >= 1000} == {(i, i, 1, True) for i in range(1000, 1100)}


def test_repeated_rows_keep_one_and_long_texts_are_compared_in_full(spark):
    long = "x" * 300_000
    assert sorted(groups(spark, [(1, long + "a"), (2, long + "b"), (3, long + "A")])) == [
        (1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    found = find_exact_copies(spark.createDataFrame([(7, "t", ""), (7, "t", "")], SCHEMA)).collect()
    assert sorted(r.kept for r in found) == [False, True]


def test_dropping_goes_by_row_where_ids_are_null_or_repeat(spark):
    rows = [(None, "own", "a"), (None, "shared", "b"), (5, "Shared", "c"), (7, "x", "d"), (7, "y", "e"), (8, "X", "f"), (9, "twice", "g"), (9, "twice", "g")]
    kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.keep_id for r in kept) == ["a", "c", "e", "f", "g"]


def test_empty_table_and_dropping(spark):
    assert groups(spark, []) == set()
    docs = spark.createDataFrame([(1, "a", "p"), (2, "A", "q"), (3, "b", "r")], SCHEMA)
    assert sorted(map(tuple, drop_exact_copies(docs).collect())) == [(2, "A", "q"), (3, "b", "r")]


def test_dropping_shuffles_the_rows_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(i, "Same text" if i % 2 else "same text", "") for i in range(500)] + [(1000 + i, f"own {i}", "") for i in range(100)]
        kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]
        assert sorted(r.doc_id for r in kept.collect()) == [499, *range(1000, 1100)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

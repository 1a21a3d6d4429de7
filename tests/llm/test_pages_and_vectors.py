"""Main text of hand-written pages, and neighbours against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.llm import neighbours
from ledgerlake.llm.main_text import extract_main_text, extract_pages
from ledgerlake.llm.neighbours import find_nearest

PAGE = """<body><form><div class="site-menu"><a href=/>Home</a></div><div id=cookie-notice>We use cookies</div>
<div class=wrap><div class=story><h2>Title &amp; more</h2><p>First long paragraph of the story with many words.<p>Second   one,
also <a href=x>rather long</a> and nearly without links.</div><div class="comments"><p>Nice!</p></div></div></form><script>x="</p>"</script>"""


def test_main_text(spark):
    text = "Title & more\nFirst long paragraph of the story with many words.\nSecond one, also rather long and nearly without links."
    assert extract_main_text(PAGE) == text
    assert extract_main_text(PAGE.replace("<form>", "").replace("</form>", "")) == text
    assert extract_main_text(f"<nav>a</nav><article><h1>T</h1><p><b>x<br><p>y</article><footer>z") == "T\nx\ny"
    assert extract_main_text("<div>" * 5000 + "deep text" + "</div>" * 5000) == "deep text"
    rows = extract_pages(spark.createDataFrame([(None, 1), ("", 2), ("<p>", 3), ("plain", 4)], "html string, text int")).collect()
    assert [r.text for r in rows] == ["", "", "", "plain"]


def test_broken_markup_and_deep_nesting():
    assert extract_main_text("<p>one <![foo[x]]> two</p><![CDATA[ three <p>four") == "one two\nfour"
    assert extract_main_text("<p>text</p><!-- no end <p>hidden</p>") == "text"
    assert extract_main_text("<p>a<!-->b<!--->c<!-- x --!>d<![") == "abcd"
    for tags in ("<div>", "<header>", "<p><td><div>", "<ul><li>", "<i>"):
        assert extract_main_text(tags * (100_000 // tags.count("<")) + "deep text").endswith("" if tags == "<header>" else "deep text")


def test_wrappers_and_open_heads_keep_the_text():
    text = "A sentence of the article that is long enough."
    assert extract_main_text(f"<head><title>T</title><body><p>{text}</p>") == text
    page = f"<div class='layout with-sidebar'><div><p>{text}</p><p>{text}</p></div><div class=sidebar>Side</div></div><footer>End</footer>"
    assert extract_main_text(page) == f"{text}\n{text}"


def test_article_elements_are_only_a_hint():
    text = "A sentence of the article that is long enough."
    post = f"<article><h1>Post</h1><p>{text}</p><p>{text}</p></article>"
    comments = f"<section id=comments><article class=comment-body><p>{text * 9}</p></article></section>"
    teaser = "<article><a href=x>Read this next, a rather long title</a></article>"
    assert extract_main_text(f"<main>{post}{comments}{teaser}</main>") == f"Post\n{text}\n{text}"
    assert extract_main_text(f"{post}<article><h2>More</h2><p>{text * 2}</p></article><footer>End</footer>") == f"Post\n{text}\n{text}\nMore\n{text * 2}"


def test_neighbours(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding")
    odd = spark.createDataFrame([(10_000, None), (10_100, [0.0] * 64), (10_200, [float("nan")] * 64), (10_300, [1.0, None]), (10_400, [1.0])], "vec_id long, embedding array<float>")
    found = find_nearest(vectors.unionByName(odd), F.col("vec_id") % 100 == 0).toPandas()
    rows = vectors.toPandas()
    x, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    hits = []
    for q in ids[ids % 100 == 0]:
        distance = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        hits.append(len(set(own.vec_id) & set(ids[order])) / 10)
    assert set(found.query_id) == set(ids[ids % 100 == 0]) and np.mean(hits) >= 0.9


def test_recall_where_leaves_are_skipped(spark, monkeypatch):
    """A query may look at 1,500 of 6,000 vectors at most, over six trees; leaves are split into blocks of 50."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    random = np.random.default_rng(5)
    x = (random.normal(size=(60, 16))[np.arange(6000) % 60] * 4 + random.normal(size=(6000, 16))).astype(np.float32).astype(float)
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(6000), "embedding": list(x)}))
    found = find_nearest(vectors, F.col("vec_id") % 100 == 7, search_share=0.25, least_rows=0, leaf_rows=100).toPandas()
    hits = []
    for q, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert np.allclose(own.score, distance[own.vec_id]) and own.vec_id.is_unique
        hits.append(len(set(own.vec_id) & set(np.argsort(distance)[:10])) / 10)
    assert len(hits) == 60 and np.mean(hits) >= 0.9


def test_leaves_share_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    filled = {(0, -1): 20, (0, -2): 30, (0, -3): 1, (1, -1): 10, (1, -2): 101, (1, -3): 40, (1, -4): 10}
    assert neighbours.leaf_blocks(filled) == {(0, -3): (0, 1), (0, -2): (0, 1), (0, -1): (1, 1), (1, -4): (2, 1), (1, -3): (2, 1), (1, -2): (3, 3), (1, -1): (6, 1)}


def test_ties_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in (0, 3, 2)], schema)
    assert [(r.rank, r.vec_id, r.score) for r in find_nearest(same, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 2, 0.0), (2, 3, 0.0)]
    assert find_nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0

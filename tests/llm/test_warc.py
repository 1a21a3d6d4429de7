from __future__ import annotations

from ledgerlake.llm.warc import read_archives, resolve_revisits, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def test_round_trip_with_awkward_payloads(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    pages = [(5, "http://a.example/x y\n", big, "?"), (3, None, big, "?"), (9, "u", None, "?"),
             (2, "u", "short", "?"), (1, "u", "short", "?"), (8, "u", big, "?")]
    write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    records = read_archives(spark, str(tmp_path / "w"))
    rows = {r.page_id: r for r in records.collect()}
    assert rows[3].payload.decode() == big and rows[9].payload == b"" and rows[2].payload == b"short"
    assert rows[5].payload is None and rows[5].url == "http://a.example/x%20y"
    resolved = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in resolve_revisits(records).collect()}
    size = len(big.encode())
    assert resolved == {3: ("response", None, size), 5: ("revisit", 3, size), 8: ("revisit", 3, size),
                        9: ("response", None, 0), 1: ("response", None, 5), 2: ("response", None, 5)}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert read_archives(spark, str(tmp_path / "w")).count() == 0

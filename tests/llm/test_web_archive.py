"""Web archives: round trips, repeated payloads and foreign archives."""

import base64
import hashlib

from sitefeatures.llm import web_archive as W

PAGE = "page_id long, url string, html string, kind string, digest string"


def plain_captures(rows, least=0):
    last = {}
    for page, _, html, *_ in rows:
        last[html or ""] = max(last.get(html or "", page), page)
    found = set()
    for page, url, html, *_ in rows:
        payload = (html or "").encode()
        first = last[html or ""] if len(payload) >= least else page
        found.add((page, url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                   "response" if first == page else "revisit", None if first == page else first))
    return sorted((p, *rest) for p, _, *rest in found)


# Made up for the test: payloads that imitate records, copies, nulls, and addresses with control characters.
ROWS = [(1, "http://a.example/x?y=1#z", "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n</p>", "k", "d"),
        (2, "http://a.example", "", "k", "d"), (3, None, None, None, None), (4, "odd\r\n url", "same", "k", "d"),
        (9, "http://b.example/", "same", "k", "d"), (5, "http://c.example/", "same", "k", "d"),
        (5, "http://c.example/", "same", "k", "d"), (7, "//", "long " * 100_000, "k", "d")]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    spark.createDataFrame(ROWS, PAGE).write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(tuple(r) for r in W.archive_round_trip(spark, str(tmp_path)).collect())
    assert got == plain_captures(ROWS)


def test_whole_table_comes_back(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    got = sorted(tuple(r) for r in W.archive_round_trip(spark, folder).collect())
    assert got == plain_captures(rows)


def test_captures_hold_whole_payloads_and_requests(spark, tmp_path):
    folder = str(tmp_path / "archive")
    W.write_archive(spark.createDataFrame(ROWS, PAGE), folder, min_bytes=5)
    captures = W.assemble(W.read_archive(spark, folder)).collect()
    assert sorted(bytes(c.response.payload).decode() for c in captures) == sorted({r[0]: r[2] or "" for r in ROWS}.values())
    assert {c.response.kind for c in captures} == {"response"}
    assert sorted(len(c.requests) for c in captures) == [0, 1, 1, 1, 1, 1, 1] and all(len(c.metadata) == 1 for c in captures)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGE).write.parquet(str(tmp_path / "pages.parquet"))
    assert W.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_records_join_in_either_direction(spark):
    # Made up for the test: the response names its request, and metadata names the request too.
    def record(name, kind, *others):
        return (name, kind, None, None, list(others), None, None, 0, None)

    records = [record("r1", "response", "q1"), record("q1", "request"), record("m1", "metadata", "q1"),
               record("q2", "request", "r2"), record("r2", "revisit"), record("q3", "request", "gone"),
               record("w", "warcinfo"), record("q2", "request", "r2")]
    rows = W.assemble(spark.createDataFrame(records, W.RECORD)).collect()
    found = {r.capture_id: (r.response and r.response.kind, [q.record_id for q in r.requests], len(r.metadata)) for r in rows}
    assert found == {"r1": ("response", ["q1"], 1), "r2": ("revisit", ["q2"], 0), "q3": (None, ["q3"], 0)}

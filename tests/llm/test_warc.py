"""WARC archives: round trips, segments, revisits and broken records."""

import gzip
import os
import random

import pytest

from tidewater.llm import queries, warc

SCHEMA = "page_id long, url string, html string, payload string"


def _pages():
    """Made up for the test: odd payloads, among them text that looks like a record."""
    rng = random.Random(4)
    long = "".join(rng.choices("ab \r\né\U0001f600<", k=50_000))
    texts = [None, "", "x", "x", "x", long, long + "!", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "0\r\n\r\n", "\n", "\r"]
    rows = [(i, f"http://a.example/{i}\r\nX: 1", t, "extra") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[3], (None, None, "x", None), (None, None, None, None), (2, None, "other", "")]


@pytest.mark.parametrize("least", [0, 2])
def test_every_page_returns(spark, scratch_dir, least):
    rows = _pages()
    warc.write_warc(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/a", revisit_from=least, segment_bytes=1000)
    found = warc.read_warc(spark, f"{scratch_dir}/a").collect()
    assert len(found) == len(rows) == len({r.record_id for r in found})
    by_id = {r.record_id: r for r in found}
    pages = []
    for r in found:
        assert r.problem is None
        page, shown = r.record_id.split(":")[2], by_id[r.refers_to] if r.refers_to else r
        assert shown.record_type == "response" and r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload_bytes == len(shown.payload) and r.payload_digest == warc.base32_sha1(shown.payload)
        pages.append((page, shown.payload.decode()))
    assert sorted(pages) == sorted(("" if p is None else str(p), t or "") for p, _, t, _ in rows)
    groups = {}
    for page, _, text, _ in rows:
        groups.setdefault(text or "", []).append(-1 if page is None else page)
    responses = sorted((t, p) for t, ps in groups.items() for p in ([max(ps)] if len(t.encode()) >= least else ps))
    assert responses == sorted((r.payload.decode(), int(r.record_id.split(":")[2] or -1)) for r in found if r.record_type == "response")


def test_no_pages(spark, scratch_dir):
    warc.write_warc(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


def _segments(payload):
    row = {"record_id": "urn:page:1:0", "url": None, "sha1": bytes(20), "bytes": 0, "refers_to": None, "payload": payload}
    return [r + b"\n" for r in warc.page_records(row, "2020-01-01T00:00:00Z", 50)]


def test_broken_records_are_named(spark, scratch_dir):
    whole = _segments(b"abc" * 60)
    wrong = [r.replace(b"Total-Length: ", b"Total-Length: 1") for r in whole]
    for name, records, problem in [("sha", whole, "digest"), ("gap", whole[:2] + whole[3:], "missing segment"), ("end", whole[:-1], "missing segment"),
                                   ("start", whole[1:], "missing segment"), ("total", wrong, "total length"), ("twice", whole[::-1] + whole, "digest")]:
        os.mkdir(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/a.warc.gz", "wb") as out:
            out.writelines(gzip.compress(r) for r in records)  # a member for each record, as crawlers write them
        found = warc.read_warc(spark, f"{scratch_dir}/{name}").collect()
        assert [r.problem for r in found] == [problem], name


def test_framing():
    for size in (1, 7, 100):
        assert warc.unchunked(warc.chunked(b"0\r\n\r\nabc" * 5, size)) == b"0\r\n\r\nabc" * 5
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    for bad in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"z\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.unchunked(bad)
    records = b"".join(_segments(b"x" * 300))
    for size in (1, 13, 4000):
        pieces = (records[at:at + size] for at in range(0, len(records), size))
        assert [r["segment"] for r in warc.parse_records(pieces)] == list(range(1, 1 + len(_segments(b"x" * 300))))
    with pytest.raises(ValueError, match="breaks off"):
        list(warc.parse_records(iter([records[:-1]])))


def test_query_columns(spark, sf001):
    found = queries.archived_pages(spark, sf001)
    assert found.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"),
                            ("record_type", "string"), ("refers_to", "bigint")]
    assert found.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()

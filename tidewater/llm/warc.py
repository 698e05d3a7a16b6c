"""WARC archives: pages written as response and revisit records, and records read back whole.

Payloads travel in chunked HTTP framing, and a large record is written in segments. A reader brings
the segments together by the id of their first one, checks that none is missing and takes the
framing off again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize

SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 13
BATCH_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RAW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                  ("digest", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
RAW = "record_id string, record_type string, uri string, refers_to string, digest string, segment int, total long, block binary"
_READ = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
READ = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
        "payload_bytes long, payload binary, problem string")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[at:at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing. Chunk extensions and trailers are skipped; a body
    that breaks off or breaks the framing raises ValueError."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            raise ValueError("chunk size")
        at, length = end + 2, int(size, 16)
        if not length:
            return b"".join(parts)
        if body[at + length:at + length + 2] != b"\r\n":
            raise ValueError("chunk end")
        parts.append(body[at:at + length])
        at += length + 2


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is skipped."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as it stands in the archive, but for the final line feed, which the writer adds."""
    named = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def page_records(row: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response cut into segments."""
    url = row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    digest = "sha1:" + base64.b32encode(row["sha1"]).decode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": digest, "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if row["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": PROFILE}
        yield _record(fields, head + b"Content-Length: %d\r\n\r\n" % row["bytes"])
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"] or b"")
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{row['record_id']}:{number}>", "WARC-Date": date,
                       "WARC-Target-URI": url, "WARC-Segment-Origin-ID": f"<{row['record_id']}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_warc(pages: DataFrame, path: str, revisit_from: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip archives in ``path``.

    Of the rows with equal payloads of at least ``revisit_from`` bytes, that with the largest page_id
    is the response; the others are revisits that refer to it and hold no payload. Smaller payloads
    are all responses. A null html is an empty payload. A repeated row is a record of its own, and so
    are rows with a null id, which count as the smallest. Blocks over ``segment_bytes`` are written in
    segments. Record ids are ``urn:page:<page_id>:<row>``. Other columns are ignored.

    Only digests are compared and matched up; each payload that stays moves once, by its page.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn(
        "content", F.sha2("payload", 256))
    rows = materialize(hashed.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "content",
                                     F.unhex(F.sha1("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("bytes")))
    # kept as a table, so that a payload with very many copies is split when it is joined
    first = materialize(rows.where(F.col("bytes") >= revisit_from).groupBy("content")
                        .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("copies"))
                        .where("copies > 1").drop("copies"))
    name = lambda page, row: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row.cast("string"))
    decided = rows.join(first, "content", "left").select(
        name(F.col("page_id"), F.col("row")).alias("record_id"), "url", "sha1", "bytes", "content",
        F.coalesce("page_id", F.lit(-1)).alias("page"),  # only a place to meet at: the content is compared too
        F.when(F.col("first.row") != F.col("row"), name(F.col("first.page_id"), F.col("first.row"))).alias("refers_to"))
    payloads = hashed.select(F.coalesce("page_id", F.lit(-1)).alias("page"), "content", "payload").dropDuplicates(["page", "content"])
    columns = ["record_id", "url", "sha1", "bytes", "refers_to"]
    records = (decided.where("refers_to IS NULL").join(payloads, ["page", "content"]).select(*columns, "payload")
               .union(decided.where("refers_to IS NOT NULL").select(*columns, F.lit(None).cast("binary"))))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = [r for row in batch.slice(at, 1).to_pylist() for r in page_records(row, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    (records.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[dict]:
    """The records of an archive that comes in pieces of any size. Memory holds a piece and a record."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        at = 0
        while len(held) - at >= max(need, 1):
            end = held.find(b"\r\n\r\n", at)
            if not b"WARC/".startswith(held[at:at + 5]):
                raise ValueError(f"not a WARC record: {bytes(held[at:at + 40])!r}")
            if end < 0:
                break
            fields = _fields(bytes(held[at:end]))
            stop = end + 4 + int(fields["content-length"])
            if len(held) < stop + 4:
                need = stop + 4 - at
                break
            if held[stop:stop + 4] != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('warc-record-id')} has another length than it says")
            need = 0
            bare = lambda key: fields[key].strip("<>") if key in fields else None
            yield {"record_id": bare("warc-segment-origin-id") or bare("warc-record-id"), "record_type": fields["warc-type"],
                   "uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
                   "digest": fields.get("warc-payload-digest"),
                   "segment": int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
                   "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                   "block": bytes(held[end + 4:stop])}
            at = stop + 4
        del held[:at]
    if held:
        raise ValueError("an archive breaks off within a record")


def _batches(rows: Iterator[dict], schema: pa.Schema, body: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row[body] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def open_record(record: dict, problem: str | None = None) -> dict:
    """Take the HTTP head and framing off a record's block. ``problem`` says why there's no payload,
    or that its digest isn't the one on record."""
    head, _, body = record["block"].partition(b"\r\n\r\n")
    fields, digest = _fields(head), (record["digest"] or "").removeprefix("sha1:") or None
    out = {k: record[k] for k in ("record_id", "record_type", "uri", "refers_to")}
    if record["record_type"] == "revisit":
        length = fields.get("content-length", "")
        return out | {"payload_digest": digest, "payload_bytes": int(length) if length.isdigit() else None, "payload": None, "problem": None}
    payload = None
    if problem is None:
        try:
            payload = unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body
        except ValueError as error:
            problem = f"framing: {error}"
    if payload is None:
        return out | {"payload_digest": digest, "payload_bytes": None, "payload": None, "problem": problem}
    found = base32_sha1(payload)
    return out | {"payload_digest": found, "payload_bytes": len(payload), "payload": payload,
                  "problem": "digest" if digest not in (None, found) else None}


def join_segments(rows: list[dict]) -> dict:
    """One record from its segments in order. A segment that is there twice counts once."""
    parts = {r["segment"]: r for r in reversed(rows)}
    first, last = parts.get(1), parts[max(parts)]
    block = b"".join(parts[n]["block"] for n in sorted(parts))
    problem = None
    if first is None or len(parts) != max(parts) or last["total"] is None:
        problem = "missing segment"
    elif last["total"] != len(block):
        problem = "total length"
    return open_record((first or last) | {"block": block, "record_type": first["record_type"] if first else "response"}, problem)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the gzip archives in ``path``: (record_id, record_type, uri,
    refers_to, payload_digest, payload_bytes, payload, problem).

    A revisit has its digest and length, and no payload. ``problem`` is null for a sound record; else
    'missing segment', 'total length', 'framing: ...' or 'digest'. An archive that breaks off fails.

    Archives are read as a stream of lines, one file to a task, so their size doesn't matter. Only
    segments are shuffled; other records are opened where they are read.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path).select(F.col("value").cast("binary"))

    def parse(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = parse_records(b"\n".join(b.column(0).to_pylist()) + b"\n" for b in batches if b.num_rows)
            if segmented:
                yield from _batches((r for r in records if r["segment"]), _RAW, "block")
            else:
                whole = (r for r in records if not r["segment"] and r["record_type"] in ("response", "revisit"))
                yield from _batches(map(open_record, whole), _READ, "payload")
        return run

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for at in range(b.num_rows) for row in b.slice(at, 1).to_pylist())
        yield from _batches((join_segments(list(g)) for _, g in groupby(rows, key=lambda r: r["record_id"])), _READ, "payload")

    segments = lines.mapInArrow(parse(True), RAW).repartition("record_id").sortWithinPartitions("record_id", "segment")
    return lines.mapInArrow(parse(False), READ).union(segments.mapInArrow(assemble, READ))

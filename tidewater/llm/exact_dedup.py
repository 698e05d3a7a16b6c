"""Exact duplicates through a minimal perfect hash over known digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import by_bucket, joined, map_buckets, materialize, mix, partitions

#: Requests that meet one copy of an index bucket.
REQUESTS = 200_000


def _spots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level's bit array has each digest; ``digests`` has four 64-bit words a row."""
    words = digests.view(np.uint64).reshape(-1, 4)
    return (mix(words[:, 1] + np.uint64(level)) ^ words[:, 2]) % np.uint64(size)


def build_hash(digests: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct 32-byte digests: the bit arrays of its levels.

    A digest that alone hits a bit of a level is placed there; the others go on to the next. Its
    number is the count of set bits before its own."""
    levels: list[np.ndarray] = []
    while len(digests):
        size = 2 * len(digests) + 1
        spots = _spots(digests, len(levels), size)
        alone = np.bincount(spots.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[spots]]
    return levels


def look_up(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; for one that isn't in the set -1 or the slot of another."""
    slots, open_, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for number, bits in enumerate(levels):
        if not len(open_):
            break
        spots = _spots(digests[open_], number, len(bits)).astype(np.int64)
        hit = bits[spots]
        slots[open_[hit]] = before + np.cumsum(bits)[spots[hit]] - 1
        open_, before = open_[~hit], before + int(bits.sum())
    return slots


def _digest_array(blobs: list[bytes]) -> np.ndarray:
    return joined(blobs, np.uint8).reshape(-1, 32)


def build_index(digests: DataFrame) -> DataFrame:
    """Index distinct digests: (digest binary of 32 bytes, keep_id long, group_size long).

    One row for each bucket of digests: how many buckets there are, the levels of its hash, and slots that hold the full
    digest, the id that stays and the size of its group. Digests spread evenly, so buckets do."""
    count = partitions(digests.sparkSession)

    def build(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        keys = _digest_array(held["digest"])
        levels = build_hash(keys)
        order = np.argsort(look_up(levels, keys))
        keep = [held["keep_id"][i] for i in order]
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([_bucket_of(keys[:1], count)[0]], pa.int32()),
            "buckets": pa.array([count], pa.int32()),
            "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
            "slots": pa.array([keys[order].tobytes()], pa.binary()),
            "keep_ids": pa.array([keep], pa.list_(pa.int64())),
            "group_sizes": pa.array([np.array(held["group_size"], np.int64)[order].tolist()], pa.list_(pa.int64()))})

    return materialize(map_buckets(
        digests.select(_bucket(F.col("digest"), count).alias("bucket"), "digest", "keep_id", "group_size"), count,
        "bucket int, buckets int, levels array<binary>, sizes array<int>, slots binary, keep_ids array<long>, group_sizes array<long>", build))


def _bucket(digest: Column, count: int) -> Column:
    return (F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long") % count).cast("int")


def _bucket_of(keys: np.ndarray, count: int) -> np.ndarray:
    return keys[:, :4].copy().view(">u4")[:, 0].astype(np.int64) % count


def find_known(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up (doc_id, digest) rows in an index: adds keep_id, group_size and ``known``, true where
    the slot holds the very same 32 bytes.

    A bucket that much is asked of, because of one digest or many, is copied and its requests are
    dealt over the copies by id."""
    built = index.select("buckets").first()  # the session may cut its shuffles otherwise by now
    count = built[0] if built else partitions(requests.sparkSession)
    requests = requests.withColumn("bucket", _bucket(F.col("digest"), count))
    asked = requests.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / REQUESTS).cast("int").alias("copies"))
    asked = F.broadcast(materialize(asked))  # one small row for each shuffle partition at most
    dealt = requests.join(asked, "bucket").withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies").cast("int"))
    copies = index.join(asked, "bucket").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        keys = _digest_array(left.column("digest").to_pylist())
        known = np.zeros(len(keys), bool)
        keep = sizes = pa.nulls(len(keys), pa.int64())
        if right.num_rows:
            row = right.select(["levels", "sizes", "slots", "keep_ids", "group_sizes"]).to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["sizes"])]
            slots = look_up(levels, keys)
            known = (slots >= 0) & (_digest_array([row["slots"]])[slots] == keys).all(1)
            at = pa.array(slots, mask=~known)
            keep, sizes = (pa.array(row[c], pa.int64()).take(at) for c in ("keep_ids", "group_sizes"))
        return pa.table({"doc_id": left.column("doc_id"), "digest": left.column("digest"), "keep_id": keep,
                         "group_size": sizes, "known": pa.array(known)})

    return (dealt.groupBy("bucket", "copy").cogroup(copies.groupBy("bucket", "copy"))
            .applyInArrow(find, "doc_id long, digest binary, keep_id long, group_size long, known boolean")
            .where("digest IS NOT NULL"))


def text_digest(text: Column) -> Column:
    """SHA-256 of the text as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Group documents with identical texts: (doc_id, text_sha256, keep_id, group_size).

    A text in ``history``, an index of earlier batches, keeps the document named there. Without
    one, the index is built from the digests that repeat within ``docs``: each names the largest
    doc_id of its texts. Documents whose text the index doesn't hold form groups of their own, of
    which the largest doc_id stays too. One row returns for each row of ``docs``. Null texts count
    as empty. If all ids of a group are null, so is keep_id.
    """
    digests = materialize(docs.select(F.col("doc_id").cast("long"), F.unhex(text_digest(F.col("text"))).alias("digest")))
    groups = lambda rows: rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    if history is None:
        history = build_index(groups(digests).where("group_size > 1"))
    found = materialize(find_known(digests, history))
    new = found.where("NOT known").select("doc_id", "digest")
    every = found.where("known").select("doc_id", "digest", "keep_id", "group_size").union(
        new.join(groups(new), "digest").select("doc_id", "digest", "keep_id", "group_size"))
    return every.select("doc_id", F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")

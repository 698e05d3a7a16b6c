"""Passages that repeat anywhere in a corpus, found through difference-cover anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import by_bucket, joined, map_buckets, mix, partitions, slices

#: Perfect difference sets by period: each shift between two positions occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
_BASE = 0x9E3779B97F4A7C15
_SCHEMA = "bucket int, keys binary, docs binary, spots binary"


def cover_for(window: int) -> int:
    """The longest period that leaves anchors of two fifths of the window or more."""
    return max(p for p in COVERS if 5 * (window - p + 1) >= 2 * window or p == 1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


class Words:
    """The words of several texts in one array of hashes, with each word's place in its text."""

    def __init__(self, texts: list[str | None], known: _Hashes):
        if len(known) > 1_000_000:
            known.clear()
        split = [t.encode().split() if t else [] for t in texts]
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.fromiter((known[w] for words in split for w in words), np.uint64, int(self.lengths.sum()))
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
        self.place = np.arange(len(self.hashes)) - self.starts[self.text]

    def windows(self, length: int) -> np.ndarray:
        """A 64-bit polynomial hash of the ``length`` words from each word on; those that would
        reach past their text mean nothing."""
        count = len(self.hashes)
        powers = np.full(count + 1, _BASE, np.uint64)
        powers[:1] = 1
        inverse = np.full(count + 1, pow(_BASE, -1, 2**64), np.uint64)
        inverse[:1] = 1
        powers, inverse = np.cumprod(powers), np.cumprod(inverse)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers[:-1])])
        end = np.minimum(np.arange(count) + length, count)
        return mix((sums[end] - sums[:-1]) * inverse[:-1])

    def fits(self, length: int) -> np.ndarray:
        return self.place + length <= self.lengths[self.text]


def _post(keys: np.ndarray, docs: np.ndarray, spots: np.ndarray, count: int) -> pa.RecordBatch:
    """Deal windows to buckets by hash.

    A hash that repeats here is already known to repeat: its windows go on as found, spread over all
    buckets, and only two entries without a place tell its own bucket. So a passage that very many
    documents share adds two entries for each batch."""
    order = np.argsort(keys, kind="stable")
    keys, docs, spots = keys[order], docs[order], spots[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    again = ~new | np.concatenate([~new[1:], [False]]) if len(keys) else new
    heads = keys[new & again]
    single = np.concatenate([keys[~again], heads, heads])
    none = np.zeros(2 * len(heads), np.int64)
    rows = [(b, k, d, s) for b, k, d, s in by_bucket(
        (single % np.uint64(count)).astype(np.int32), single, np.concatenate([docs[~again], none]), np.concatenate([spots[~again], none - 1]))]
    rows += [(b, keys[:0], d, s) for b, d, s in by_bucket((mix(docs[again].view(np.uint64)) % np.uint64(count)).astype(np.int32), docs[again], spots[again])]
    blobs = lambda i, kind: pa.array([r[i].astype(kind).tobytes() for r in rows], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), blobs(1, np.uint64), blobs(2, np.int64), blobs(3, np.int32)],
                                      ["bucket", "keys", "docs", "spots"])


def _repeated(posted: DataFrame, count: int) -> DataFrame:
    """The places whose hash occurs twice or more in all: (key, spots), one row a document."""
    def pick(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        loose = [i for i, k in enumerate(held["keys"]) if not k]
        tied = [i for i, k in enumerate(held["keys"]) if k]
        part = lambda name, rows, kind: joined([held[name][i] for i in rows], kind)
        keys, docs, spots = (part(n, tied, t) for n, t in (("keys", np.uint64), ("docs", np.int64), ("spots", np.int32)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else np.zeros(0, bool)
        found = order[again]
        found = found[spots[found] >= 0]
        docs, spots = np.concatenate([docs[found], part("docs", loose, np.int64)]), np.concatenate([spots[found], part("spots", loose, np.int32)])
        rows = list(by_bucket((mix(docs.view(np.uint64)) % np.uint64(count)).astype(np.int32), docs, spots))
        if rows:
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
                pa.array([r[2].tobytes() for r in rows], pa.binary())], ["bucket", "docs", "spots"])

    def gather(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        rows = list(by_bucket(joined(held["docs"], np.int64), joined(held["spots"], np.int32)))
        for at in range(0, len(rows), 1 << 14):
            keys, spots = zip(*rows[at:at + (1 << 14)])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in spots], pa.binary())], ["key", "spots"])

    found = map_buckets(posted, count, "bucket int, docs binary, spots binary", pick)
    return map_buckets(found, count, "key long, spots binary", gather)


def _marks(words: Words, spots: list[bytes]) -> np.ndarray:
    """True at the words that the lists of places name."""
    out = np.zeros(len(words.hashes), bool)
    for start, places in zip(words.starts.tolist(), spots):
        out[start + np.frombuffer(places, np.int32)] = True
    return out


def _spread(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """True within ``before`` places ahead of a mark or ``after`` places behind it."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    at = np.arange(len(marks))
    return sums[np.minimum(at + before, len(marks) - 1) + 1] > sums[np.maximum(at - after, 0)] if len(marks) else marks


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words whose sequence also starts anywhere
    else in ``docs``, in the same document too: (doc_id, n_words, n_removed, kept_text).

    Anchors, shorter windows, are hashed only at places that a difference cover names. Two equal
    windows hold an equal anchor at the same distance, however they lie to the period. So only
    windows around an anchor that occurs twice are extended to full length, and those are compared
    over the whole corpus. Equality is that of 64-bit hashes: two different windows pass for equal
    with a chance of one in 2^64 a pair.

    Windows are judged on the input, not on what is left. The kept words are joined by one space;
    null and empty texts have no words. Rows that repeat id and text are the same document twice,
    so all of its windows repeat.
    """
    count, period = partitions(docs.sparkSession), cover_for(window)
    anchor, cover = window - period + 1, np.isin(np.arange(period), COVERS[period])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("key", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text").to_pylist(), known)
                at = np.flatnonzero(cover[words.place % period] & words.fits(anchor) & (words.lengths[words.text] >= window))
                yield _post(words.windows(anchor)[at], part.column("key").to_numpy()[words.text[at]], words.place[at], count)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text").to_pylist(), known)
                near = _spread(_marks(words, part.column("spots").to_pylist()), period - 1, 0)
                at = np.flatnonzero(near & words.fits(window))
                yield _post(words.windows(window)[at], part.column("key").to_numpy()[words.text[at]], words.place[at], count)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                gone, kept = [], []
                split = [t.encode().split() if t else [] for t in part.column("text").to_pylist()]
                for words, places in zip(split, part.column("spots").to_pylist()):
                    stays = np.ones(len(words), bool)
                    if places:
                        marks = np.zeros(len(words), bool)
                        marks[np.frombuffer(places, np.int32)] = True
                        stays = ~_spread(marks, 0, window - 1)
                        words = [w for w, stay in zip(words, stays.tolist()) if stay]
                    gone.append(len(stays) - len(words)), kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(w) for w in split], pa.int64()), pa.array(gone, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    shared = _repeated(rows.select("key", "text").mapInArrow(anchors, _SCHEMA), count)
    dealt = rows.repartition(count, "key")  # both joins read this one shuffle of the texts
    near = dealt.join(shared, "key").mapInArrow(extend, _SCHEMA)
    return dealt.join(_repeated(near, count), "key", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")

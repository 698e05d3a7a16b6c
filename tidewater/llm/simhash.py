"""Near duplicates by SimHash fingerprints, found through segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import by_bucket, joined, map_buckets, materialize, mix, partitions, slices
from tidewater.llm.components import connected_components

BLOCKS = 8
_LOW = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats counted: a bit is 1 if over half of the
    shingles' XXH64 values have it. A-Z count as a-z. A text of fewer words is one shingle; one
    without words has fingerprint 0."""
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(line, seed)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(found) - words + 1].tolist()
    ends, digest = ends[words - 1:].tolist(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts, ends)), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def segment_counts(x: np.ndarray) -> np.ndarray:
    """Embed fingerprints as the bit counts of their 32 two-bit segments.

    A count of 0, 1 or 2 is written as 00, 01 or 11, so the Manhattan distance of two embedded
    points is the number of bits in which they differ. It never exceeds the number of bits in
    which the fingerprints differ."""
    high, low = (x >> np.uint64(1)) & _LOW, x & _LOW
    return (high | low) | ((high & low) << np.uint64(1))


def _cells(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The projections that make up the grid, and for each set of agreeing blocks the first
    projection inside it (-1: none).

    The 32 counts form 8 blocks. Points at Manhattan distance ``distance`` or less agree on all
    but ``distance`` blocks, so they meet in a cell of a grid over 8 - ``distance`` of them."""
    chosen = list(combinations(range(BLOCKS), BLOCKS - distance))
    masks = np.array([sum(0xFF << 8 * b for b in c) for c in chosen], np.uint64)
    sets = [sum(1 << b for b in c) for c in chosen]
    first = [next((i for i, s in enumerate(sets) if s & agree == s), -1) for agree in range(256)]
    return masks, np.array(first, np.int16)


def _pairs(x: np.ndarray, grid: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each grid cell: every pair of a small cell, each pair in
    the first cell it shares; of a large cell a spanning forest."""
    masks, first = _cells(distance)
    counts = segment_counts(x)
    cell = counts & masks[grid]
    order = np.lexsort((x, cell, grid))
    x, counts, cell, grid = x[order], counts[order], cell[order], grid[order]
    new = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (grid[1:] != grid[:-1])]))
    sizes = np.diff(np.append(new, len(x)))
    large = sizes > 64
    left, right = [], []
    for start, size in zip(new[large].tolist(), sizes[large].tolist()):
        a, b = _forest(x[start:start + size], distance)
        left.append(a), right.append(b)
    small = np.repeat(~large, sizes)
    x, counts, grid, run = x[small], counts[small], grid[small], np.repeat(np.arange(len(new)), sizes)[small]
    weights = 1 << np.arange(8)
    for step in range(1, int(sizes[~large].max(initial=1))):
        i = np.flatnonzero(run[step:] == run[:-step])
        i = i[np.bitwise_count(counts[i] ^ counts[i + step]) <= distance]  # the lower bound
        i = i[np.bitwise_count(x[i] ^ x[i + step]) <= distance]
        agree = ((counts[i] ^ counts[i + step]).view(np.uint8).reshape(-1, 8) == 0) @ weights
        i = i[first[agree] == grid[i]]
        left.append(x[i]), right.append(x[i + step])
    return np.concatenate([*left, x[:0]]), np.concatenate([*right, x[:0]])


def _forest(x: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct fingerprint beside the first of its component. Every fingerprint is compared
    with those not reached yet, which a dense group leaves few of."""
    rest, left, right = np.unique(x), [], []
    while len(rest) > 1:
        head, rest, waiting = rest[0], rest[1:], [rest[0]]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                waiting.extend(found)
                left.append(found), right.append(np.full(len(found), head))
    return np.concatenate([*left, x[:0]]), np.concatenate([*right, x[:0]])


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``distance`` bits or fewer, directly or over
    others. ``fingerprints`` has one long column of distinct values."""
    if not 0 < distance < BLOCKS:
        raise ValueError(f"the distance must be 1 to {BLOCKS - 1}")
    count, name = partitions(fingerprints.sparkSession), fingerprints.columns[0]
    masks, _ = _cells(distance)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            grid = np.repeat(np.arange(len(masks), dtype=np.uint8), len(x))
            x = np.tile(x, len(masks))
            cell = mix((segment_counts(x) & masks[grid]) + mix(grid.astype(np.uint64)))
            parts = list(by_bucket((cell % np.uint64(count)).astype(np.int32), x, grid))
            yield pa.RecordBatch.from_arrays([
                pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1].tobytes() for p in parts], pa.binary()),
                pa.array([p[2].tobytes() for p in parts], pa.binary())], ["bucket", "x", "grid"])

    def link(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        a, b = _pairs(joined(held["x"], np.uint64), joined(held["grid"], np.uint8), distance)
        for at in range(0, len(a), 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + (1 << 18)].view(np.int64)) for c in (a, b)], ["a", "b"])

    posted = fingerprints.mapInArrow(post, "bucket int, x binary, grid binary")
    return map_buckets(posted, count, "a long, b long", link)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in ``distance`` bits or fewer, directly or
    over other documents.

    Reads ``doc_id`` and ``text``; returns (doc_id, fingerprint long, component_id), one row for
    each row of ``docs``, where component_id is the smallest doc_id of the group. Equal
    fingerprints are one point of the search, so exact copies cost nothing. Null and empty texts
    have fingerprint 0 and group like any other; a null doc_id gets its group's smallest id (null
    if the group has none).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [fingerprint(t, words) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    prints = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(read, "doc_id long, fingerprint long"))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), distance))
    classes = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    heads = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(heads, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Exact top-k search over integer vectors, scored term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import by_bucket, integer_vector, map_buckets, materialize, mix, partitions

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 1 << 16


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Slots of the ``count`` highest scores; of equal ones the first."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:count - len(above)]])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k best candidates of this block, without itself: (query, ids, scores).

    The candidates become one posting list for each term: the slots that have it and their
    weights, or a weight for each slot if most have it. A query adds its terms' postings, one
    after the other, to an array with a score for each slot. Sums that pass 64 bits on the way come out right
    if the score itself fits; one that doesn't raises OverflowError."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    postings, largest = [], np.abs(vectors.astype(float)).max(initial=0)
    for weights in np.ascontiguousarray(vectors.T).astype(np.int64):
        slots = np.flatnonzero(weights)
        postings.append((slice(None), weights) if 2 * len(slots) > len(ids) else (slots, weights[slots]))
    for query, terms in zip(query_ids.tolist(), queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(terms[:len(postings)]).tolist():
            slots, weights = postings[term]
            scores[slots] += int(terms[term]) * weights
        if np.abs(terms.astype(float)).sum() * largest >= 2.0 ** 62 and np.abs(vectors.astype(float) @ terms).max() >= 2.0 ** 63 * (1 - 1e-9):
            raise OverflowError("a score doesn't fit 64 bits")
        best = _best(scores, k + 1)
        best = best[ids[best] != query]
        best = best[np.lexsort((ids[best], -scores[best]))][:k]
        yield query, ids[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The k highest integer inner products of each query row with all other rows.

    ``vectors`` has columns ``id`` and ``vector``; rows for which ``is_query`` holds are queries,
    and every row is a candidate for every query but itself. Returns (query_id, rank from 1, id,
    score); ties go to the smaller id, and a query with fewer than k partners gets them all. Null
    ids and vectors that are null or hold a null, NaN or infinite component take no part. If an id
    repeats, the largest of its vectors in array order stands for it. A missing component counts
    as 0. A component or score that doesn't fit 64 bits fails the job. Other columns are ignored.

    Queries and candidates are dealt to blocks of bounded size, and each pair of blocks is one
    task; a task returns k rows a query, and a window merges them.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where("id IS NOT NULL AND vector IS NOT NULL").where(finite)
                       .select(F.col("id").cast("long"), is_query.alias("is_query"),
                               integer_vector(F.col("vector"), scale).alias("vector"))
                       .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")))
    small = F.forall("vector", lambda x: x.between(-(1 << 31), (1 << 31) - 1))
    total, asked, width, narrow = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.every(small)).first()
    width, kind = max(width or 0, 1), np.int64 if narrow is False else np.int32  # half the bytes where all fit
    across = max(1, -(-asked // QUERY_BLOCK))
    down = max(-(-total // CANDIDATE_BLOCK), -(-partitions(vectors.sparkSession) // across))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            query = batch.column("is_query").to_numpy(zero_copy_only=False).astype(bool)
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy()
            table = np.zeros((len(ids), width), kind)
            table[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
            spread = mix(ids.astype(np.int64).view(np.uint64))
            block, ask = (spread % np.uint64(down)).astype(int), (spread % np.uint64(across)).astype(int)
            parts = [(a * down + b, False, i, v) for b, i, v in by_bucket(block, ids, table) for a in range(across)]
            parts += [(a * down + b, True, i, v) for a, i, v in by_bucket(ask[query], ids[query], table[query]) for b in range(down)]
            for at in range(0, len(parts), 256):
                bucket, asks, i, v = zip(*parts[at:at + 256])
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket, pa.int32()), pa.array(asks), pa.array([x.astype(np.int64).tobytes() for x in i], pa.binary()),
                    pa.array([x.tobytes() for x in v], pa.binary())], ["bucket", "asks", "ids", "vectors"])

    def search(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        side = lambda asks: (np.frombuffer(b"".join(x for x, a in zip(held["ids"], held["asks"]) if a == asks), np.int64),
                             np.frombuffer(b"".join(x for x, a in zip(held["vectors"], held["asks"]) if a == asks), kind).reshape(-1, width))
        found = list(search_block(*side(True), *side(False), k))
        if found:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                ["query_id", "id", "score"])

    best = map_buckets(rows.mapInArrow(deal, "bucket int, asks boolean, ids binary, vectors binary"),
                       across * down, "query_id long, id long, score long", search)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

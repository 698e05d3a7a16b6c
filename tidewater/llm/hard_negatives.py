"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import by_bucket, integer_vector, map_buckets, materialize, mix, partitions

ANCHOR_BLOCK, CANDIDATE_BLOCK = 1024, 1 << 14
_KEY = struct.Struct(">QQ?Q")
_TOP = 1 << 63
_SENT = "anchor long, id long, score long, positive boolean"


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``left`` with all of ``right`` (int64). Small numbers
    go through floating point, where they are exact; large ones through integers, which come out right
    if the product itself fits 64 bits. One that doesn't raises OverflowError."""
    a, b = left.astype(np.float64), right.astype(np.float64)
    rough = a @ b.T
    bound = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, left.shape[1])
    if bound < 2 ** 53:
        return rough.astype(np.int64)
    if np.abs(rough).max(initial=0) >= 2.0 ** 63 * (1 - 1e-9):
        raise OverflowError("an inner product doesn't fit 64 bits")
    return left @ right.T


def first_of(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:count]


def pack_key(anchor: int, score: int, negative: bool, row: int) -> bytes:
    """A key whose bytes sort by anchor, score descending, positives first, and id."""
    return _KEY.pack(anchor + _TOP, _TOP - 1 - score, negative, row + _TOP)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = _KEY.unpack(key)
    return anchor - _TOP, _TOP - 1 - score, negative, row - _TOP


def window_of(score: int, low: int, high: int) -> tuple[int, int]:
    """The least and greatest score from ``low`` to ``high`` percent of a positive's score."""
    return -(-low * score // 100), high * score // 100


def walk(keys: Iterator[bytes], positives: int, negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Read keys in order and yield (anchor, positive, rank, negative, positive score, negative score).

    Each of an anchor's first positives opens a window of scores. A negative goes to every open window
    that its score has reached; a window closes when it is full or the scores have fallen below it. Only
    the open windows are held."""
    current, seen, windows = None, 0, []
    for anchor, score, negative, row in map(unpack_key, keys):
        if anchor != current:
            current, seen, windows = anchor, 0, []
        if not negative:
            if seen < positives:
                windows.append([row, score, *window_of(score, low, high), 0])
            seen += 1
            continue
        windows = [w for w in windows if w[4] < negatives and score >= w[2]]
        for w in windows:
            if score <= w[3]:
                w[4] += 1
                yield anchor, w[0], w[4], row, w[1], score


def _block_pairs(rows: DataFrame, width: int, total: int, asked: int, pick, windows: str | None = None) -> DataFrame:
    """Deal anchors and candidates to blocks of bounded size, one pair of blocks to a task, and let
    ``pick`` choose among the scores of each anchor with the candidates."""
    across = max(1, -(-asked // ANCHOR_BLOCK))
    down = max(-(-total // CANDIDATE_BLOCK), -(-partitions(rows.sparkSession) // across))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            anchor, column = batch.column("is_anchor").to_numpy(zero_copy_only=False).astype(bool), batch.column("vector")
            table = np.zeros((len(ids), width), np.int64)
            table[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
            found = np.zeros((len(ids), 0), np.int64)
            if windows:
                lists = batch.column(windows).to_pylist()
                found = np.full((len(ids), max([1, *(len(x or []) for x in lists)])), -1, np.int64)
                for at, scores in enumerate(lists):
                    found[at, :len(scores or [])] = scores or []
            spread = mix(ids.view(np.uint64))
            block, ask = (spread % np.uint64(down)).astype(int), (spread % np.uint64(across)).astype(int)
            whole = np.concatenate([ids[:, None], labels[:, None], table], 1)
            parts = [(a * down + b, 0, v) for b, v in by_bucket(block, whole) for a in range(across)]
            asks = np.concatenate([whole, found], 1)[anchor]
            parts += [(a * down + b, found.shape[1] + 1, v) for a, v in by_bucket(ask[anchor], asks) for b in range(down)]
            for at in range(0, len(parts), 256):
                bucket, kind, values = zip(*parts[at:at + 256])
                yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()),
                                                  pa.array([v.tobytes() for v in values], pa.binary())], ["bucket", "kind", "values"])

    def score(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        read = lambda kind, data: np.frombuffer(data, np.int64).reshape(-1, width + 2 + max(0, kind - 1))
        parts = [(k, read(k, v)) for k, v in zip(held["kind"], held["values"])]
        others = np.concatenate([np.empty((0, width + 2), np.int64), *(v for k, v in parts if not k)])
        for asks in (v for k, v in parts if k):
            scores = inner_products(asks[:, 2:width + 2], others[:, 2:])
            out = []
            for ask, line in zip(asks, scores):
                for at, positive in pick(ask, line, others[:, 0], others[:, 1], ask[width + 2:]):
                    out.append((np.full(len(at), ask[0]), others[at, 0], line[at], np.full(len(at), positive)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor", "id", "score", "positive"])

    return map_buckets(rows.mapInArrow(deal, "bucket int, kind int, values binary"), across * down, _SENT, score)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has columns ``id``, ``label`` and ``vector``; rows for which ``is_anchor``, a condition on
    ``id``, holds are anchors. A score is the integer inner product of floor(scale * x). The positives of
    an anchor are its ``positives`` best other rows of the same label. For each, the ``negatives`` best rows
    of other labels whose score is from ``low`` to ``high`` percent of the positive's return, ranked from 1.
    Ties go to the smaller id.

    Rows with a null id, label or vector, or a null, NaN or infinite component, take no part. If an id
    repeats, the row with the largest (label, vector) stands for it. Missing components count as 0. Other
    columns are ignored.

    Blocks of anchors meet blocks of candidates, first to find the positives, then to keep those pairs that
    may be among the first of a window. These pairs are shuffled by anchor and sorted by score on the way,
    and one pass over them fills the windows.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
                       .select(F.col("id").cast("long"), F.col("label").cast("long"), integer_vector(F.col("vector"), scale).alias("vector"))
                       .groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
                       .select("id", "row.*", is_anchor.alias("is_anchor")))
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)

    def near(ask, scores, ids, labels, _):
        same = np.flatnonzero((labels == ask[1]) & (ids != ask[0]))
        yield same[first_of(scores[same], ids[same], positives)], True

    def far(ask, scores, ids, labels, found):
        other, kept = np.flatnonzero(labels != ask[1]), []
        for positive in {s for s in found.tolist() if s >= 0}:  # no score is at most a part of a negative one
            least, most = window_of(positive, low, high)
            fits = other[(scores[other] >= least) & (scores[other] <= most)]
            kept.append(fits[first_of(scores[fits], ids[fits], negatives)])
        if kept:
            yield np.unique(np.concatenate(kept)), False

    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    found = materialize(_block_pairs(rows, width, total, asked, near).withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"))
    scores = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("windows"))
    pairs = found.union(_block_pairs(rows.join(scores, "id", "left"), width, total, asked, far, "windows"))
    keyed = pairs.rdd.map(lambda r: (pack_key(r[0], r[2], not r[3], r[1]), None))
    ordered = keyed.repartitionAndSortWithinPartitions(partitions(spark), lambda key: int(mix(np.frombuffer(key[:8], ">u8").astype(np.uint64))[0]))
    mined = ordered.mapPartitions(lambda part: walk((key for key, _ in part), positives, negatives, low, high))
    return spark.createDataFrame(mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
                                 verifySchema=False)

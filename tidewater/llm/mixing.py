"""Mixing sources to target weights, in fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, materialize, mix, partitions, slices

BLOCK = 32
SHARDS = 256
MOST = 3


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """Share the sum of ``sizes`` by weight. A share stops at ``most`` times its source's size; the
    excess is shared again among the others until none is above."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / total > most * sizes[i]}
        for i in over or free:
            targets[i] = float(most * sizes[i]) if over else left * weights[i] / total
        left -= sum(targets[i] for i in over)
        free = free - over if over else set()
    return targets


def draw_counts(totals: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every output shard takes: multinomial draws in proportion to
    what the sources still have to give. A draw beyond that is drawn again, and the last shard
    takes what is left, so each column sums to its source's total."""
    rng, left = np.random.default_rng(seed), totals.astype(np.int64).copy()
    counts = np.zeros((shards, len(totals)), np.int64)
    for shard in range(shards):
        need = -(-int(left.sum()) // (shards - shard))
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            need -= int(drawn.sum())
    return counts


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0 to ``count`` - 1, computed for ``index`` alone: a
    four-round Feistel network over the next even number of bits, walked until inside the range."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low, out = np.uint64((1 << int(half)) - 1), index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[outside] = (left << half) | right
        outside = out >= count
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, weights: Sequence[float], seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix the words of ``docs`` (doc_id, text, source) so that each source comes near its target.

    The sources, in code point order with null last, take ``weights`` in turn; see source_targets.
    A source's documents in a fixed order are one run of words, cut into blocks of BLOCK. Output
    shards draw how many blocks they take of each source, and a source's n-th taken block is found
    through its pseudorandom permutation, a new one for each pass over the source. A source gives
    at most MOST passes, so no document is taken more often.

    Returns two tables: the documents (key, doc_id, size in words, source_size, target), and the
    taken spans (key, shard, slot, pass, start, length), ``start`` counting words from 0. ``key`` is
    the hash of a document's id, source and text; rows that repeat all three are one document.
    Documents without words give no span. Equal input gives an equal mix. The list of sources, a
    row for each, is the only thing the driver holds.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        document_key().alias("key"), F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).dropDuplicates(["key"]))
    found = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0]))
    names, sizes = [r[0] for r in found], [r[1] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))])
    blocks = np.array([-(-s // BLOCK) for s in sizes], np.int64)
    totals = np.array([round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks.tolist(), sizes)], np.int64)
    sources = spark.createDataFrame(list(zip(range(len(names)), names, sizes, targets)),
                                    "source_no int, name string, source_size long, target double")
    documents = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    pieces = max(1, sum(r[2] for r in found) // 50_000)
    placed = documents.withColumn("piece", F.pmod("key", F.lit(pieces)))
    before = Window.partitionBy("source_no", "piece").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("source_no", "piece").agg(F.sum("size").alias("base")).withColumn(
        "base", F.coalesce(F.sum("base").over(earlier), F.lit(0)))
    first = (F.col("base") + F.coalesce(F.sum("size").over(before), F.lit(0))).alias("first")
    placed = placed.where("size > 0").join(bases, ["source_no", "piece"]).select("key", "source_no", "size", first)
    parts = placed.withColumn("block", F.explode(F.expr(f"sequence(first div {BLOCK}, (first + size - 1) div {BLOCK})"))).select(
        "key", "source_no", "block", F.expr(f"greatest(0, block * {BLOCK} - first)").alias("start"),
        F.expr(f"least(size, (block + 1) * {BLOCK} - first)").alias("end"))

    counts = draw_counts(totals, SHARDS, seed)
    ends, offsets = counts.cumsum(0), np.concatenate([[0], totals.cumsum()])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            source = np.searchsorted(offsets, slot, "right") - 1
            turn = slot - offsets[source]
            shard, block = np.zeros(len(slot), np.int32), np.zeros(len(slot), np.int64)
            passed = turn // blocks[source]
            for s, p in np.unique(np.stack([source, passed], 1), axis=0).tolist():
                at = (source == s) & (passed == p)
                shard[at] = np.searchsorted(ends[:, s], turn[at], "right")
                block[at] = permute(turn[at] % blocks[s], int(blocks[s]), (seed * 1_000_003 + s) * 8 + p)
            yield pa.RecordBatch.from_arrays([pa.array(source.astype(np.int32)), pa.array(block), pa.array(shard), pa.array(slot),
                                              pa.array(passed.astype(np.int32))], ["source_no", "block", "shard", "slot", "pass"])

    slots = spark.range(0, int(totals.sum()), 1, partitions(spark)).mapInArrow(
        take, "source_no int, block long, shard int, slot long, pass int")
    spans = slots.join(parts, ["source_no", "block"]).select(
        "key", "shard", "slot", "pass", "start", (F.col("end") - F.col("start")).alias("length"))
    return documents.select("key", "doc_id", "size", "source_size", "target"), spans


def document_key():
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], seed: int = 17) -> DataFrame:
    """The mix as documents: for each pass over a source, every document it takes words of, with
    those words as its text. All other columns stay; ``n_chars`` follows the text.

    A document taken whole keeps its text unchanged. Otherwise each run of taken blocks is copied
    with its white space, and runs are joined by a line break.
    """
    word, columns = re.compile(WORD), docs.columns
    _, spans = mix_sources(docs, weights, seed)
    taken = spans.groupBy("key", "pass").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))

    def cut(text: str, spans: list[dict]) -> str:
        at = [m.span() for m in word.finditer(text)]
        runs: list[list[int]] = []
        for span in spans:
            start, end = span["start"], span["start"] + span["length"]
            if runs and runs[-1][1] == start:
                runs[-1][1] = end
            else:
                runs.append([start, end])
        if runs == [[0, len(at)]]:
            return text
        return "\n".join(text[at[a][0]:at[b - 1][1]] for a, b in runs)

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [cut(t, s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    others = [f"`{c}`" for c in columns if c != "text"]
    rows = docs.dropDuplicates(["doc_id", "source", "text"]).select(
        document_key().alias("key"), F.struct(*others).alias("row"), F.col("text").cast("string"))
    mixed = rows.join(taken, "key").select("row", "text", "spans")
    out = mixed.mapInArrow(cut_all, mixed.select("row", "text").schema)
    return out.select(*(F.col("text") if c == "text" else
                        F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in columns))

"""Distance-triggered firing per key, parallel within a key when the distance never
decreases.

A row fires when its distance exceeds the anchor by more than ``threshold``; the first
row of a key sets the anchor without firing and each firing moves the anchor to itself.
The anchor depends on the previous firing, so a plain scan is sequential per key. When
distance never decreases along the order, the anchor entering a chunk of rows must be the
distance of some earlier row within ``threshold`` below the last distance before the
chunk. Each chunk is therefore scanned independently once per such candidate (a scan only
visits firings, found by binary search), and a per-key chain over the small
``(chunk, candidate) -> exit anchor`` table picks the real anchors. Keys whose distance
ever decreases take the sequential scan instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _fire_walk(d: np.ndarray, anchor: float, threshold: float, skip_first: bool) -> tuple[list[int], float]:
    """Firing positions in a non-decreasing ``d`` starting from ``anchor``, and the exit
    anchor. ``skip_first`` keeps position 0 from firing (it set the anchor)."""
    fires, pos = [], 1 if skip_first else 0
    n = len(d)
    while pos < n:
        k = int(np.searchsorted(d - anchor, threshold, side="right"))
        k = max(k, pos)
        if k >= n:
            break
        fires.append(k)
        anchor = float(d[k])
        pos = k + 1
    return fires, anchor


def _whole_groups(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted Arrow batches so no group of ``cols`` is split between two frames."""
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        last = tuple(pdf[cols].iloc[-1])
        tail = (pdf[cols] == pd.Series(last, index=cols)).all(axis=1).to_numpy()
        cut = len(pdf) - int(np.argmin(tail[::-1])) if not tail.all() else 0
        carry = pdf.iloc[cut:].reset_index(drop=True)
        if cut:
            yield pdf.iloc[:cut]
    if carry is not None and not carry.empty:
        yield carry


def _sequential(batches: Iterator[pd.DataFrame], key: str, threshold: float) -> Iterator[pd.DataFrame]:
    current, anchor = None, None
    for pdf in batches:
        out = []
        for k, lid, d in zip(pdf[key].tolist(), pdf["line_id"].tolist(), pdf["distance"].tolist()):
            if k != current:
                current, anchor = k, d
                continue
            if d - anchor > threshold:
                anchor = d
                out.append((k, lid))
        yield pd.DataFrame(out, columns=[key, "line_id"])


def sequential_firing_rows(rows: DataFrame, key: str, time_col: str, threshold: float) -> DataFrame:
    """The same firings from one ordered scan per key (hash-partitioned, sorted)."""
    key_type = rows.schema[key].dataType.simpleString()
    return (rows.select(key, time_col, "line_id", "distance").repartition(key)
                .sortWithinPartitions(key, time_col, "line_id")
                .mapInPandas(lambda it: _sequential(it, key, threshold), f"{key} {key_type}, line_id long"))


def firing_rows(rows: DataFrame, key: str, time_col: str, threshold: float,
                chunk_ms: int | None = None, rows_per_chunk: int = 4096,
                sequential_limit: int = 2_000_000) -> DataFrame:
    """``(key, line_id)`` of every firing row. ``rows`` has ``key``, ``time_col``,
    ``line_id`` and ``distance``; order is ``(time_col, line_id)``.

    Chunks are time ranges. Without ``chunk_ms`` each key gets its own width, sized from
    its row count and time span to hold about ``rows_per_chunk`` rows, so a sparse key is
    one chunk and a dense key is cut into many. When no key has more than
    ``sequential_limit`` rows, one ordered scan per key is cheaper and is used instead
    (the largest key count is the only value brought to the driver).
    """
    if chunk_ms is not None:
        d = rows.withColumn("_chunk", F.floor(F.col(time_col) / chunk_ms))
    else:
        stats = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_t0"),
                                      F.max(time_col).alias("_t1"))
        width = F.greatest(F.lit(1), F.ceil((F.col("_t1") - F.col("_t0") + 1) * rows_per_chunk / F.col("_n")))
        largest = stats.agg(F.max("_n")).first()[0] or 0
        if largest <= sequential_limit:
            return sequential_firing_rows(rows, key, time_col, threshold)
        stats = stats.select(key, "_t0", width.alias("_w"))
        d = (rows.join(stats, key)
                 .withColumn("_chunk", F.floor((F.col(time_col) - F.col("_t0")) / F.col("_w")))
                 .drop("_t0", "_w"))
    order = [F.col(time_col), F.col("line_id")]
    # The chunked rows feed several branches (chunk summaries, candidates, the scan and
    # the fallback); keep them once instead of re-deriving the input for each branch.
    # A lost block is recomputed from its lineage.
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    # Per chunk: first/last/min/max distance and whether it never decreases inside.
    w_in = Window.partitionBy(key, "_chunk").orderBy(*order)
    d = d.withColumn("_drop", (F.col("distance") < F.lag("distance").over(w_in)).cast("int"))
    chunks = d.groupBy(key, "_chunk").agg(
        F.min_by("distance", F.struct(*order)).alias("_first"),
        F.max_by("distance", F.struct(*order)).alias("_last"),
        F.min("distance").alias("_min"), F.coalesce(F.max("_drop"), F.lit(0)).alias("_drops"))
    w_c = Window.partitionBy(key).orderBy("_chunk")
    chunks = (chunks.withColumn("_prev_last", F.lag("_last").over(w_c))
                    .withColumn("_bad", (F.col("_drops") > 0) | (F.col("_first") < F.col("_prev_last")))
                    .withColumn("_first_chunk", F.col("_prev_last").isNull()))
    bad_keys = chunks.groupBy(key).agg(F.max(F.col("_bad").cast("int")).alias("_b")).where("_b = 1").select(key)
    good = d.join(bad_keys, key, "left_anti")
    good_chunks = chunks.join(bad_keys, key, "left_anti")
    # Candidate anchors entering each chunk: distinct earlier distances within the
    # threshold below the last distance before it (the first chunk: its first distance).
    # A value serves every later chunk, so only its first chunk matters; values and
    # targets meet on distance buckets one threshold wide.
    vals = (good.groupBy(key, F.col("distance").alias("_a")).agg(F.min("_chunk").alias("_src"))
                .withColumn("_bk", F.floor(F.col("_a") / threshold)))
    targets = (good_chunks.where(F.col("_prev_last").isNotNull())
               .select(key, "_chunk", "_prev_last")
               .withColumn("_bk", F.explode(F.array_distinct(F.array(
                   *[F.floor(F.col("_prev_last") / threshold) - back for back in (0, 1, 2)])))))
    cands = (vals.join(targets, [key, "_bk"])
                 .where((F.col("_prev_last") - F.col("_a") <= threshold) & (F.col("_a") <= F.col("_prev_last"))
                        & (F.col("_src") < F.col("_chunk")))
                 .select(key, "_chunk", "_a").distinct())
    firsts = good_chunks.where("_first_chunk").select(key, "_chunk", F.col("_first").alias("_a"))
    cands = cands.unionByName(firsts)
    cand_lists = cands.groupBy(key, "_chunk").agg(F.array_sort(F.collect_set("_a")).alias("_cands"))
    scan_in = good.join(cand_lists, [key, "_chunk"]).join(
        good_chunks.select(key, "_chunk", "_first_chunk"), [key, "_chunk"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _whole_groups(batches, [key, "_chunk"]):
            out = []
            for (k, c), g in pdf.groupby([key, "_chunk"], sort=False):
                dist = g["distance"].to_numpy(dtype=float)
                lids = g["line_id"].to_numpy()
                first = bool(g["_first_chunk"].iloc[0])
                for a in g["_cands"].iloc[0]:
                    fires, exit_a = _fire_walk(dist, float(a), threshold, skip_first=first)
                    out.append((k, c, float(a), exit_a, [int(lids[i]) for i in fires]))
            yield pd.DataFrame(out, columns=[key, "_chunk", "_a", "_exit", "_fires"])

    key_type = rows.schema[key].dataType.simpleString()
    table = (scan_in.repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", time_col, "line_id")
             .mapInPandas(scan, f"{key} {key_type}, _chunk long, _a double, _exit double, _fires array<long>"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows sorted by (key, chunk, candidate); one incoming anchor per chunk.
        current, chunk, incoming, exit_anchor = None, None, None, None
        for pdf in batches:
            out = []
            for k, c, a, ex, fires in zip(pdf[key].tolist(), pdf["_chunk"].tolist(), pdf["_a"].tolist(),
                                          pdf["_exit"].tolist(), pdf["_fires"].tolist()):
                if k != current:
                    current, chunk, incoming, exit_anchor = k, None, None, None
                if c != chunk:
                    chunk = c
                    # The key's first chunk has a single candidate, its first distance.
                    incoming = a if exit_anchor is None else exit_anchor
                if a == incoming:
                    out.extend((k, int(lid)) for lid in fires)
                    exit_anchor = ex
            yield pd.DataFrame(out, columns=[key, "line_id"])

    chained = (table.repartition(key).sortWithinPartitions(key, "_chunk", "_a")
               .mapInPandas(chain, f"{key} {key_type}, line_id long"))
    fallback = sequential_firing_rows(d.drop("_chunk").join(bad_keys, key, "left_semi"), key, time_col, threshold)
    return chained.unionByName(fallback)


def fastest_recent(rows: DataFrame, key: str, time_col: str, keep_ms: int,
                   bucket_ms: int = 60_000) -> DataFrame:
    """For every row, the key's fastest row with time in ``(t - keep_ms, t]`` (earliest,
    then smallest line_id, on a tie) as ``_best``.

    A range frame per key and time bucket; each bucket also receives copies of the rows in
    the last ``keep_ms`` of the bucket before it as context, so a busy key is split over
    its buckets.
    """
    assert bucket_ms >= keep_ms
    t = F.col(time_col)
    base = rows.withColumn("_bk", F.floor(t / bucket_ms))
    own = base.withColumn("_ctx", F.lit(False))
    ctx = (base.where(t - F.col("_bk") * bucket_ms >= bucket_ms - keep_ms)
               .withColumn("_bk", F.col("_bk") + 1).withColumn("_ctx", F.lit(True)))
    w = Window.partitionBy(key, "_bk").orderBy(time_col).rangeBetween(-(keep_ms - 1), 0)
    best = F.max(F.struct(F.col("speed"), (-t).alias("_nt"), (-F.col("line_id")).alias("_nl"),
                          F.col("distance"), t.alias("_t"))).over(w)
    return own.unionByName(ctx).withColumn("_best", best).where(~F.col("_ctx")).drop("_bk", "_ctx")

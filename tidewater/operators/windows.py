"""Event-time windows: tumbling, sliding, session, count-based and windows over windows.

Tumbling and sliding windows align to the epoch and are half-open ``[start, end)``; empty
windows produce nothing. All of them are built on ``F.window`` / ``F.session_window`` or on
plain grouping, so Spark plans a partial (map-side) aggregate before the shuffle and the
hot keys of a skewed input are combined before they reach a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def tumbling_agg(df: DataFrame, keys: Sequence[str] | str | None, ts: str | Column,
                 size: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start`` and ``window_end``."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    out = df.groupBy(*_cols(keys), F.window(ts_col, size).alias("_w")).agg(*aggs)
    return (out.withColumn("window_start", F.col("_w.start"))
               .withColumn("window_end", F.col("_w.end")).drop("_w"))


def sliding_agg(df: DataFrame, keys: Sequence[str] | str | None, ts: str | Column,
                size: str, slide: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and sliding window (each row lands in ``size / slide`` windows)."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    out = df.groupBy(*_cols(keys), F.window(ts_col, size, slide).alias("_w")).agg(*aggs)
    return (out.withColumn("window_start", F.col("_w.start"))
               .withColumn("window_end", F.col("_w.end")).drop("_w"))


def sliding_keyed_count(df: DataFrame, keys: Sequence[str] | str, ts: str | Column,
                        size: str, slide: str, name: str = "count") -> DataFrame:
    """Row count per key and sliding window: ``(*keys, name, window_start, window_end)``.

    Rows are counted per slide first, and only those counts are added up to windows. A size
    that isn't a multiple of the slide has no such slices, so there each row is copied."""
    if pd.Timedelta(size) % pd.Timedelta(slide):
        return sliding_agg(df, keys, ts, size, slide, [F.count(F.lit(1)).alias(name)])
    keys, per_window = _cols(keys), pd.Timedelta(size) // pd.Timedelta(slide)
    micros = pd.Timedelta(slide) // pd.Timedelta(microseconds=1)
    t = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    slices = df.groupBy(*keys, ((t - F.pmod(t, F.lit(micros))) / micros).cast("long").alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n"))
    start = lambda slice_no: F.timestamp_micros(slice_no * micros)
    return counts_over_slices(slices, keys, "_slice", "_n", per_window, name, "_end").select(
        *keys, name, start(F.col("_end") - per_window).alias("window_start"), start(F.col("_end")).alias("window_end"))


def counts_over_slices(slices: DataFrame, keys: Sequence[str], slice_no: str, count: str, per_window: int,
                       name: str, end: str) -> DataFrame:
    """Adds up counts per key and slice of time to windows of ``per_window`` slices, one for each slice:
    ``(*keys, name, end)``, where ``end`` is the number of the slice after the window. Counts are positive.

    Only the slices are shuffled, not their copies in every window. A slice raises the count when a window reaches
    it and lowers it when the window leaves it, so each key's changes are run through in order. That is done apart
    for stretches of 20 windows' length, so a busy key is spread over them; a slice whose windows end in two
    stretches goes to both."""
    keys, at, stretch = list(keys), F.col(slice_no), 20 * per_window
    parts = slices.select(*keys, slice_no, count, F.explode(F.sequence(
        F.floor(at / stretch), F.floor((at + per_window - 1) / stretch))).alias("_part")).repartition(*keys, "_part")
    change = lambda where, by: F.struct(where.alias("_from"), by.alias("_by"))
    first, after = F.col("_part") * stretch + 1, (F.col("_part") + 1) * stretch + 1
    changes = parts.select(*keys, "_part", F.inline(F.array(
        change(F.greatest(at + 1, first), F.col(count)), change(F.least(at + per_window + 1, after), -F.col(count)))))
    in_order = Window.partitionBy(*keys, "_part").orderBy("_from")
    levels = changes.select(*keys, "_from", F.lead("_from").over(in_order).alias("_next"),
                            F.sum("_by").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(name))
    return levels.where((F.col("_next") > F.col("_from")) & (F.col(name) > 0)).select(
        *keys, name, F.explode(F.sequence(F.col("_from"), F.col("_next") - 1)).alias(end))


def session_agg(df: DataFrame, keys: Sequence[str] | str, ts: str | Column, gap: str,
                aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and activity session.

    A session is a maximal run of rows in which each row is at most ``gap`` after the
    previous one; it ends at its last row plus the gap. ``session_start`` and
    ``session_end`` are added.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    out = df.groupBy(*_cols(keys), F.session_window(ts_col, gap).alias("_s")).agg(*aggs)
    return (out.withColumn("session_start", F.col("_s.start"))
               .withColumn("session_end", F.col("_s.end")).drop("_s"))


def gap_sessions(df: DataFrame, keys: Sequence[str] | str, ts: str, gap_micros: int) -> DataFrame:
    """Rows per key and session, a run of rows each at most ``gap_micros`` after the one before it:
    ``(*keys, session_start, session_end, row_count)``. A session ends at its last row plus the gap.

    Rows in the same slice of time as long as the gap always belong together. So each task first
    counts its rows by slice, and only a row per key and slice is put in order, however busy the key.
    """
    keys, t = _cols(keys), F.unix_micros(ts)
    slices = df.groupBy(*keys, F.floor(t / gap_micros).alias("_slice")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy(*keys).orderBy("_slice")
    joined = F.coalesce(F.col("_first") - F.lag("_last").over(so_far) <= gap_micros, F.lit(False))
    opened = slices.withColumn("_opens", F.when(~joined, F.col("_first"))).withColumn("_start", F.max("_opens").over(so_far))
    return opened.groupBy(*keys, F.timestamp_micros("_start").alias("session_start")).agg(
        F.timestamp_micros(F.max("_last") + gap_micros).alias("session_end"), F.sum("_n").alias("row_count"))


def window_over_windows(windowed: DataFrame, keys: Sequence[str] | str | None,
                        window_start: str, size: str, aggs: Sequence[Column]) -> DataFrame:
    """Roll window results up into a larger tumbling window containing their start."""
    return tumbling_agg(windowed, keys, window_start, size, aggs)


def count_window_every(df_counts: DataFrame, keys: Sequence[str] | str, prefix: str,
                       n: str, size: int, slide: int) -> DataFrame:
    """Count windows from per-group occurrence counts.

    ``df_counts`` holds, per key and ordered group (such as a document), the number ``n``
    of occurrences in the group and ``prefix``, the occurrences before it. Every
    ``slide``-th occurrence overall fires a window holding the last ``size`` occurrences,
    so a firing at occurrence ``k`` counts ``min(k, size)``. Working from counts instead
    of single rows keeps a frequent key from dragging all its rows through one task.
    """
    first = (F.floor(F.col(prefix) / slide) + 1) * slide
    last = F.floor((F.col(prefix) + F.col(n)) / slide) * slide
    fired = df_counts.where(last >= first).select(
        *_cols(keys),
        F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"),
                             F.lit(slide).cast("bigint"))).alias("occurrence"))
    return fired.withColumn("count", F.least(F.col("occurrence"), F.lit(size).cast("bigint")))


def concat_in_window(df: DataFrame, keys: Sequence[str] | str, ts: str, size: str,
                     order: str, piece: Column, name: str = "joined") -> DataFrame:
    """Concatenate one text piece per row, in ``order``, per key and tumbling window."""
    out = (df.groupBy(*_cols(keys), F.window(ts, size).alias("_w"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                        piece.alias("p")))).alias("_l")))
    return (out.withColumn(name, F.array_join(F.transform("_l", lambda x: x["p"]), ""))
               .withColumn("window_start", F.col("_w.start"))
               .withColumn("window_end", F.col("_w.end")).drop("_w", "_l"))


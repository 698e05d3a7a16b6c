"""User-code operators: mergeable window accumulators, whole-window functions, keyed
processors with state and timers, and concurrent lookups.

These run Python (pandas) inside Spark tasks. Spark still partitions and shuffles the
work: accumulators are combined map-side before the shuffle, window functions receive one
(key, window) group per call, keyed processors walk hash-partitioned, sorted rows, and
lookups run in a bounded thread pool per task.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _boundaries(pdf: pd.DataFrame, cols: list[str]) -> list[int]:
    """Start offsets of runs of equal ``cols`` values (nulls equal), plus the end."""
    keys = pdf[cols]
    prev = keys.shift()
    same = (keys == prev) | (keys.isna() & prev.isna())
    change = (~same).any(axis=1).to_numpy()
    change[0] = True
    return change.nonzero()[0].tolist() + [len(pdf)]


def grouped_map_sorted(df: DataFrame, group_cols: Sequence[str],
                       fn: Callable[[pd.DataFrame], pd.DataFrame | list[dict]],
                       schema: T.StructType, as_arrays: bool = False) -> DataFrame:
    """Call ``fn`` once per group with all of the group's rows, in one pass per task.

    ``fn`` returns a DataFrame or a list of row dicts; both are gathered into one frame
    per batch. With ``as_arrays`` it receives a dict of numpy column slices instead of a
    DataFrame, which is much cheaper for many small groups.

    Rows are hash-partitioned and sorted by ``group_cols``; each Arrow batch is cut at
    group boundaries and the last, possibly unfinished group is carried into the next
    batch. This avoids a separate Arrow round trip per group, which dominates when groups
    are many and small.
    """
    group_cols = list(group_cols)
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            bounds = _boundaries(pdf, group_cols)
            if as_arrays:
                cols = {c: pdf[c].to_numpy() for c in pdf.columns}
                outs = [fn({c: v[a:b] for c, v in cols.items()})
                        for a, b in zip(bounds[:-2], bounds[1:-1])]
            else:
                outs = [fn(pdf.iloc[a:b]) for a, b in zip(bounds[:-2], bounds[1:-1])]
            carry = pdf.iloc[bounds[-2]:].reset_index(drop=True)
            if outs:
                yield _gather(outs, names)
        if carry is not None and not carry.empty:
            last = {c: carry[c].to_numpy() for c in carry.columns} if as_arrays else carry
            yield _gather([fn(last)], names)

    return (df.repartition(*[F.col(c) for c in group_cols])
              .sortWithinPartitions(*group_cols)
              .mapInPandas(run, schema))


def _gather(outs: list, names: list[str]) -> pd.DataFrame:
    records = [r for o in outs if isinstance(o, list) for r in o]
    frames = [o for o in outs if isinstance(o, pd.DataFrame)]
    if records:
        frames.append(pd.DataFrame(records, columns=names))
    if not frames:
        return pd.DataFrame(columns=names)
    return pd.concat(frames, ignore_index=True)[names]


@dataclass
class WindowAccumulator:
    """A mergeable accumulator: ``create() -> state``, ``add(state, rows) -> state`` folding
    one group's rows (a dict of numpy column arrays), ``merge(a, b) -> state`` and ``result(state) ->
    dict``. States are dicts whose fields match ``state_schema`` (Spark DDL); results
    match ``result_schema``."""

    state_schema: str
    result_schema: str
    create: Callable[[], dict]
    add: Callable[[dict, pd.DataFrame], dict]
    merge: Callable[[dict, dict], dict]
    result: Callable[[dict], dict]


def custom_window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                            acc: WindowAccumulator, slide: str | None = None,
                            value_cols: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``acc`` per key and window.

    Phase one folds each task's rows into one partial state per (key, window) with
    ``mapInPandas``; only those partial states are shuffled. Phase two merges the partials
    of each group (at most one per map-side batch) and applies ``result``.
    """
    keys = list(keys)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    rows = df.select(*keys, win.alias("_w"), *value_cols).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *value_cols)
    group_cols = [*keys, "window_start", "window_end"]
    state_t = T._parse_datatype_string(acc.state_schema)
    partial_schema = T.StructType([rows.schema[c] for c in group_cols] + list(state_t.fields))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.sort_values(group_cols, kind="stable", na_position="first").reset_index(drop=True)
            bounds = _boundaries(pdf, group_cols)
            heads = pdf[group_cols].iloc[bounds[:-1]].to_dict("records")
            cols = {c: pdf[c].to_numpy() for c in value_cols}
            out = [{**head, **acc.add(acc.create(), {c: v[a:b] for c, v in cols.items()})}
                   for head, a, b in zip(heads, bounds[:-1], bounds[1:])]
            yield pd.DataFrame(out, columns=partial_schema.fieldNames())

    partials = rows.mapInPandas(partial, partial_schema)
    result_t = T._parse_datatype_string(acc.result_schema)
    final_schema = T.StructType([rows.schema[c] for c in group_cols] + list(result_t.fields))
    state_names = state_t.fieldNames()

    def final(cols: dict) -> list[dict]:
        st = acc.create()
        for i in range(len(cols[group_cols[0]])):
            st = acc.merge(st, {c: cols[c][i] for c in state_names})
        return [{**{c: cols[c][0] for c in group_cols}, **acc.result(st)}]

    return grouped_map_sorted(partials, group_cols, final, final_schema, as_arrays=True)


def process_window(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                   fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                   schema: str, slide: str | None = None, as_arrays: bool = False) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and window with all
    of the window's rows; it returns any number of rows matching ``schema`` (a DataFrame
    or a list of row dicts). With ``as_arrays`` the rows come as a dict of numpy column
    arrays, which is much cheaper when windows are many and small.

    Like any whole-window function this holds one (key, window) group in memory; prefer
    ``custom_window_aggregate`` when the logic can be merged incrementally.
    """
    keys = list(keys)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    rows = df.withColumn("_w", win).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")

    out_schema = T._parse_datatype_string(schema)

    def call(group) -> pd.DataFrame:
        if as_arrays:
            head = {c: v[0] for c, v in group.items()}
        else:
            head = group.iloc[0]
        return fn(tuple(head[k] for k in keys), head["window_start"], head["window_end"], group)

    return grouped_map_sorted(rows, [*keys, "window_start", "window_end"], call, out_schema,
                              as_arrays=as_arrays)


@dataclass
class KeyedContext:
    """Per-key state handed to a processor: a value, a list and event-time timers."""

    value: Any = None
    items: list = field(default_factory=list)
    timers: set = field(default_factory=set)


@dataclass
class KeyedProcessor:
    """``on_row(key, row, ctx) -> list[dict]`` per row in order, and
    ``on_timer(key, time, ctx) -> list[dict]`` when event time passes a registered timer
    (timers left at the end of input fire then, as a final watermark would)."""

    on_row: Callable[[tuple, Any, KeyedContext], list]
    on_timer: Callable[[tuple, Any, KeyedContext], list]


def fire_until(processor: KeyedProcessor, key: tuple, ctx: KeyedContext, limit: Any, out: list) -> None:
    """Fire the timers up to ``limit`` (None: all) in time order, with those that a timer sets in turn."""
    while due := [t for t in ctx.timers if limit is None or t <= limit]:
        ctx.timers.discard(min(due))
        out.extend(processor.on_timer(key, min(due), ctx))


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                  processor: KeyedProcessor, schema: str) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order`` (event time first).

    Rows are hash-partitioned by key and sorted within partitions, then walked in Arrow
    batches; a key's context survives batch boundaries. Before each row, timers at or
    before its event time fire in time order, with those that a timer sets in turn.
    """
    keys = list(keys)
    out_names = T._parse_datatype_string(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ctx = None, None
        for pdf in batches:
            out: list = []
            for row in pdf.itertuples(index=False):
                key = tuple(getattr(row, k) for k in keys)
                if key != current:
                    if ctx is not None:
                        fire_until(processor, current, ctx, None, out)
                    current, ctx = key, KeyedContext()
                fire_until(processor, key, ctx, getattr(row, time_col), out)
                out.extend(processor.on_row(key, row, ctx))
            yield pd.DataFrame(out, columns=out_names)
        if ctx is not None:
            out = []
            fire_until(processor, current, ctx, None, out)
            yield pd.DataFrame(out, columns=out_names)

    return (df.repartition(*[F.col(k) for k in keys])
              .sortWithinPartitions(*keys, *order)
              .mapInPandas(run, schema))


def async_lookup(df: DataFrame, key_col: str, lookup: Callable[[Any], list],
                 result_schema: str, concurrency: int = 30, timeout_s: float = 2.0) -> DataFrame:
    """Enrich rows with the results of ``lookup(key)``, called concurrently.

    Each task keeps at most ``concurrency`` calls in flight. A call that fails, or takes more
    than ``timeout_s`` from its start, fails the task at once (Spark retries it). Output
    keeps the input order within each partition and emits one row per returned result
    (zero or more per input row), with the input columns followed by ``result_schema``.
    """
    res_t = T._parse_datatype_string(result_schema)
    out_schema = T.StructType(list(df.schema.fields) + list(res_t.fields))
    res_names = res_t.fieldNames()

    def call(key, times: list) -> list:
        times.append(time.monotonic())
        found = list(lookup(key))
        times.append(time.monotonic())
        return found

    def result(future: cf.Future, times: list) -> list:
        """Wait for a call; ``times`` holds when it started and ended, as far as it has."""
        while not future.done() and (not times or time.monotonic() - times[0] <= timeout_s):
            cf.wait([future], timeout=max(0.001, times[0] + timeout_s - time.monotonic()) if times else timeout_s)
        if not future.done() or (len(times) == 2 and times[1] - times[0] > timeout_s):
            raise TimeoutError(f"a lookup took more than {timeout_s} seconds")
        return future.result()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = cf.ThreadPoolExecutor(max_workers=concurrency)
        try:
            for pdf in batches:
                calls = [(pool.submit(call, key, times), times) for key in pdf[key_col].tolist() for times in [[]]]
                found = [result(*c) for c in calls]
                out = pdf.loc[pdf.index.repeat(np.array([len(f) for f in found], int))].reset_index(drop=True)
                for i, name in enumerate(res_names):
                    out[name] = pd.Series([r[i] for f in found for r in f], dtype=object)
                yield out
        finally:  # without waiting for calls that hang
            pool.shutdown(wait=False, cancel_futures=True)

    return df.mapInPandas(run, out_schema)

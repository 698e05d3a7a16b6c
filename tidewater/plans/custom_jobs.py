"""Jobs built on user-code operators: a conversion accumulator per category and hour, a
per-user window function, an address inactivity processor and editor-kind lookups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.custom import (KeyedContext, KeyedProcessor, WindowAccumulator,
                                        async_lookup, custom_window_aggregate, keyed_process,
                                        process_window)
from tidewater.sources.tables import read_table, spread_rows

# Counts actions, views and purchases; merges by adding; reports the purchase rate.
CONVERSION = WindowAccumulator(
    state_schema="actions long, views long, buys long",
    result_schema="actions long, views long, buys long, buy_per_view double",
    create=lambda: {"actions": 0, "views": 0, "buys": 0},
    add=lambda st, rows: {"actions": st["actions"] + len(rows["behavior"]),
                          "views": st["views"] + int((rows["behavior"] == "pv").sum()),
                          "buys": st["buys"] + int((rows["behavior"] == "buy").sum())},
    merge=lambda a, b: {k: int(a[k]) + int(b[k]) for k in ("actions", "views", "buys")},
    result=lambda st: {**st, "buy_per_view": (st["buys"] / st["views"]) if st["views"] else None},
)


def custom_window_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and hour: actions, views, purchases and purchases per view."""
    b = spread_rows(read_table(spark, data_dir, "user_behavior")).withColumn(
        "event_time", F.timestamp_seconds("ts"))
    return custom_window_aggregate(b, ["category_id"], "event_time", "1 hour", CONVERSION,
                                   value_cols=["behavior"])


CUSTOM_WINDOW_AGGREGATE_SQL = """
SELECT category_id, make_timestamp(CAST(floor(ts / 3600.0) AS BIGINT) * 3600000000) AS window_start,
       make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       count(*) AS actions, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_per_view
FROM user_behavior GROUP BY ALL
"""


def behavior_runs(key, start, end, rows) -> list[dict]:
    """Window function: one row per behaviour of the user in the window, in order of its
    first appearance (time, then item), with its count and first time. ``rows`` maps
    column names to arrays."""
    seen: dict = {}
    for ts, item, behavior in sorted(zip(list(rows["ts"]), list(rows["item_id"]),
                                         list(rows["behavior"])),
                                     key=lambda r: (r[0], r[1])):
        hit = seen.get(behavior)
        if hit is None:
            seen[behavior] = [ts, 1]
        else:
            hit[1] += 1
    return [{"user_id": key[0], "window_end": end, "behavior": b, "first_ts": v[0], "actions": v[1]}
            for b, v in seen.items()]


def process_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour, each behaviour's count and first time, from all the window's rows."""
    b = read_table(spark, data_dir, "user_behavior").withColumn("event_time", F.timestamp_seconds("ts"))
    return process_window(b, ["user_id"], "event_time", "1 hour", behavior_runs,
                          "user_id long, window_end timestamp, behavior string, first_ts long, actions long",
                          as_arrays=True)


PROCESS_WINDOW_SQL = """
SELECT user_id, make_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       behavior, min(ts) AS first_ts, count(*) AS actions
FROM user_behavior GROUP BY ALL
"""

IDLE_AFTER = pd.Timedelta(hours=1)


def _idle_on_row(key, row, ctx: KeyedContext) -> list:
    ctx.timers.clear()
    ctx.value = (row.event_id, row.event_time)
    ctx.items = (ctx.items + [row.symbol])[-3:]
    ctx.timers.add(row.event_time + IDLE_AFTER)
    return []


def _idle_on_timer(key, when, ctx: KeyedContext) -> list:
    last_id, last_time = ctx.value
    return [{"address": key[0], "last_event_id": last_id, "last_event_time": last_time,
             "last_symbols": "".join(ctx.items), "idle_at": when}]


# Reports an address going quiet: value state holds the last event, list state its last
# three symbols, and a timer one hour after the last event fires unless another arrives.
IDLE_ADDRESSES = KeyedProcessor(on_row=_idle_on_row, on_timer=_idle_on_timer)


def keyed_process_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle reports per address: an hour without events after the last one."""
    ev = read_table(spark, data_dir, "address_events").select(
        "event_id", "address", "symbol", "event_time").distinct()
    return keyed_process(ev, ["address"], ["event_time", "event_id"], "event_time", IDLE_ADDRESSES,
                         "address int, last_event_id long, last_event_time timestamp, "
                         "last_symbols string, idle_at timestamp")


def editor_kind(editor: str) -> list[tuple]:
    """Stand-in for a directory service: classify an editor name. Returns zero or more
    results; here exactly one."""
    if editor is None:
        return []
    if editor.endswith("Bot"):
        return [("bot",)]
    parts = editor.split(".")
    if len(parts) == 4 and all(p.isdigit() for p in parts):
        return [("anonymous",)]
    return [("registered",)]


def async_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edit, in input order, with its editor's kind from concurrent lookups (30 in flight, 2 s each)."""
    edits = read_table(spark, data_dir, "page_edits").select("edit_id", "editor", "page_title", "arrival_time")
    return async_lookup(edits, "editor", editor_kind, "editor_kind string", concurrency=30, timeout_s=2.0)

import time

import pandas as pd
import pytest

from tests.conftest import compare_with_sql
from tidewater.operators.custom import KeyedProcessor, async_lookup, keyed_process
from tidewater.plans import custom_jobs as cj


def test_custom_accumulator_matches_sql(spark, sf001):
    compare_with_sql(cj.custom_window_aggregate_job(spark, sf001), sf001, cj.CUSTOM_WINDOW_AGGREGATE_SQL)


def test_custom_accumulator_odd(spark, odd):
    compare_with_sql(cj.custom_window_aggregate_job(spark, odd), odd, cj.CUSTOM_WINDOW_AGGREGATE_SQL)


def test_process_window_matches_sql(spark, sf001):
    compare_with_sql(cj.process_window_job(spark, sf001), sf001, cj.PROCESS_WINDOW_SQL)


def test_keyed_process_idle_reports(spark):
    rows = [(1, 5, "a", "2025-03-03 00:00:00"), (2, 5, "b", "2025-03-03 00:30:00"),
            (3, 5, "e", "2025-03-03 02:00:00"), (4, 6, "c", "2025-03-03 00:10:00")]
    df = spark.createDataFrame(rows, "event_id long, address int, symbol string, t string") \
              .selectExpr("event_id", "address", "symbol", "cast(t as timestamp) as event_time")
    from tidewater.operators.custom import keyed_process
    out = keyed_process(df, ["address"], ["event_time", "event_id"], "event_time", cj.IDLE_ADDRESSES,
                        "address int, last_event_id long, last_event_time timestamp, last_symbols string, idle_at timestamp")
    got = sorted((r.address, r.last_event_id, r.last_symbols, str(r.idle_at)) for r in out.collect())
    assert got == [(5, 2, "ab", "2025-03-03 01:30:00"), (5, 3, "abe", "2025-03-03 03:00:00"),
                   (6, 4, "c", "2025-03-03 01:10:00")]


def test_keyed_process_job_one_final_report_per_address(spark, sf001):
    out = cj.keyed_process_job(spark, sf001)
    n_addr = spark.read.parquet(f"{sf001}/address_events.parquet").select("address").distinct().count()
    assert out.count() >= n_addr


def test_async_lookup_keeps_order_and_fans_out(spark):
    df = spark.createDataFrame([(i, f"k{i}") for i in range(50)], "i long, k string").coalesce(1)

    def lookup(k):
        time.sleep(0.01)
        n = int(k[1:])
        return [(f"{k}-{j}",) for j in range(n % 3)]

    out = async_lookup(df, "k", lookup, "r string").collect()
    assert [r.r for r in out] == [f"k{i}-{j}" for i in range(50) for j in range(i % 3)]


def test_async_lookup_timeout_fails(spark):
    df = spark.createDataFrame([(1, "x")], "i long, k string")

    def slow(k):
        time.sleep(1.0)
        return [("y",)]

    with pytest.raises(Exception):
        async_lookup(df, "k", slow, "r string", timeout_s=0.1).collect()


def test_async_lookup_job(spark, sf001):
    out = cj.async_lookup_enrich(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/page_edits.parquet").count()
    kinds = {r.editor: r.editor_kind for r in out.select("editor", "editor_kind").distinct().collect()}
    assert kinds.get("ArchiveSyncBot") in (None, "bot")


def test_timers_set_by_a_timer_fire_in_turn(spark):
    rows = [(1, "2025-03-03 00:00:00"), (1, "2025-03-03 05:00:00")]
    df = spark.createDataFrame(rows, "k int, t string").selectExpr("k", "cast(t as timestamp) as t")
    hour = pd.Timedelta(hours=1)

    def on_row(key, row, ctx):
        ctx.value = 0
        ctx.timers.add(row.t + hour)
        return [{"k": 0, "at": row.t}]

    def on_timer(key, when, ctx):
        ctx.value += 1
        if ctx.value < 3:
            ctx.timers.add(when + hour)
        return [{"k": ctx.value, "at": when}]

    out = keyed_process(df, ["k"], ["t"], "t", KeyedProcessor(on_row, on_timer), "k int, at timestamp").collect()
    assert [(r.k, r.at.hour) for r in out] == [(0, 0), (1, 1), (2, 2), (3, 3), (0, 5), (1, 6), (2, 7), (3, 8)]


def test_lookup_time_counts_from_each_calls_start(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "i int").coalesce(1)

    def lookup(i):
        time.sleep(0.5 if i < 5 else 1.3)  # the last call is too slow, though earlier ones are waited for first
        return [(i,)]

    assert [r.r for r in async_lookup(df.where("i < 5"), "i", lookup, "r int", 2, timeout_s=1.0).collect()] == list(range(5))
    with pytest.raises(Exception, match="took more than"):
        async_lookup(df, "i", lookup, "r int", 6, timeout_s=1.0).collect()


def test_a_lookup_that_hangs_fails_without_being_waited_for(spark):
    begun = time.monotonic()
    with pytest.raises(Exception, match="took more than"):
        async_lookup(spark.createDataFrame([(1,)], "i int"), "i", lambda i: time.sleep(60), "r int", timeout_s=0.2).collect()
    assert time.monotonic() - begun < 30


def test_lookup_job_keeps_the_input_order(spark, sf001):
    ids = [r.edit_id for r in spark.read.parquet(f"{sf001}/page_edits.parquet").select("edit_id").collect()]
    assert [r.edit_id for r in cj.async_lookup_enrich(spark, sf001).collect()] == ids

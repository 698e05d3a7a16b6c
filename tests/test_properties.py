"""Property tests on small generated inputs: each operator against a direct Python walk."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_ordered_scans import brute_top_speed
from tidewater.operators import ordering, patterns, windows
from tidewater.plans import telemetry

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2025, 3, 3)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=40_000), min_size=1, max_size=40))
def test_next_n_within_matches_brute_force(spark, gaps):
    times, t = [], 0
    for g in gaps:
        t += g
        times.append(t)
    rows = [(i + 1, BASE + dt.timedelta(milliseconds=ms)) for i, ms in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, ts timestamp")
    got = {r.start_id: (r.status, list(r.ids)) for r in patterns.next_n_within(
        df, [F.col("ts"), F.col("id")], ordering.quantile_bucket(df, F.col("ts"), n=4), "id", "ts", 4,
        15_000_000).collect()}
    want = {}
    for i, (rid, ts) in enumerate(rows):
        nxt = rows[i:i + 5]
        if len(nxt) == 5 and (nxt[4][1] - ts) < dt.timedelta(seconds=15):
            want[rid] = ("match", [r[0] for r in nxt])
        else:
            want[rid] = ("timeout", [r[0] for r in nxt[:4] if r[1] < ts + dt.timedelta(seconds=15)])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(min_value=1, max_value=7)), min_size=1, max_size=30))
def test_count_window_every_matches_occurrences(spark, groups):
    # groups: consecutive (word, n) runs, one per document in order.
    rows, prefix = [], {}
    for doc, (w, n) in enumerate(groups):
        rows.append((w, doc, n, prefix.get(w, 0)))
        prefix[w] = prefix.get(w, 0) + n
    df = spark.createDataFrame(rows, "word string, doc long, n long, prefix long")
    got = sorted(tuple(r) for r in windows.count_window_every(df, ["word"], "prefix", "n", 10, 5)
                 .select("word", "occurrence", "count").collect())
    want = sorted((w, k, min(k, 10)) for w, total in prefix.items() for k in range(5, total + 1, 5))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 120), st.floats(0, 30), st.integers(1, 4000)),
                min_size=1, max_size=40))
def test_top_speed_matches_walk(spark, steps):
    rows, dist, clock = [], {}, {}
    for i, (car, speed, dd, dtm) in enumerate(steps):
        dist[car] = dist.get(car, 0.0) + round(dd, 2)
        clock[car] = clock.get(car, 0) + dtm
        rows.append((i + 1, car, speed, dist[car], clock[car]))
    df = spark.createDataFrame(rows, "line_id long, car_id int, speed int, distance double, time_ms long")
    got = sorted(tuple(r) for r in telemetry.top_speed(df).collect())
    want = brute_top_speed([(c, s, d, t, lid) for lid, c, s, d, t in rows])
    assert got == want


def brute_fires(rows, threshold=50.0):
    out, anchor, cur = [], None, None
    for car, t, lid, d in sorted(rows):
        if car != cur:
            cur, anchor = car, d
            continue
        if d - anchor > threshold:
            anchor = d
            out.append((car, lid))
    return sorted(out)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0.0, 0.0, 3.5, 12.0, 20.0, 49.0, 51.0, 80.0]),
                          st.integers(1, 900)), min_size=1, max_size=80),
       st.booleans())
def test_firing_rows_across_many_chunks(spark, steps, with_reversal):
    from tidewater.operators import triggers
    rows, dist, clock = [], {}, {}
    for i, (car, dd, dtm) in enumerate(steps):
        dist[car] = dist.get(car, 0.0) + dd
        clock[car] = clock.get(car, 0) + dtm
        rows.append((car, clock[car], i + 1, dist[car]))
    if with_reversal and rows:
        car, t, lid, d = rows[-1]
        rows.append((car, t + 5, len(rows) + 1, d - 30.0))  # this car's distance goes back
    df = spark.createDataFrame([(lid, car, 0, d, t) for car, t, lid, d in rows],
                               "line_id long, car_id int, speed int, distance double, time_ms long")
    got = sorted(tuple(r) for r in triggers.firing_rows(df, "car_id", "time_ms", 50.0, chunk_ms=700).collect())
    assert got == brute_fires(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(list("abcdefgx"))), min_size=1, max_size=120),
       st.integers(1, 9))
def test_state_machine_chunks_match_walk(spark, events, chunk):
    from tidewater.operators import state_machine
    rows = [(i, a, s) for i, (a, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "event_id long, address int, symbol string")
    got = {r.event_id: (r.state, r.valid) for r in
           state_machine.validate(df, ["address"], "event_id", "symbol", chunk=chunk).collect()}
    state = {}
    for eid, addr, sym in rows:
        st_ = state.get(addr, "Initial")
        nxt, ok = state_machine.step(state_machine.ADDRESS_MACHINE, st_, sym)
        assert got[eid] == (st_, ok)
        state[addr] = nxt

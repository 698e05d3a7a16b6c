import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from tidewater.functions.net import dotted_ipv4
from tidewater.operators import state_machine
from tidewater.plans import addresses as ad

CASES = [
    ("state_machine_alerts", ad.STATE_MACHINE_ALERTS_SQL),
    ("state_machine_alert_report", ad.STATE_MACHINE_ALERT_REPORT_SQL),
    ("address_chained_counters", ad.ADDRESS_CHAINED_COUNTERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_address_job_matches_sql(spark, sf001, name, sql):
    compare_with_sql(getattr(ad, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_address_job_odd_rows(spark, odd, name, sql):
    compare_with_sql(getattr(ad, name)(spark, odd), odd, sql)


def test_event_lists(spark, sf001):
    got = {r.address: r.event_ids for r in ad.address_event_lists(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/address_events.parquet").select("address", "event_id").distinct().collect()
    want = {}
    for r in raw:
        want.setdefault(r.address, []).append(r.event_id)
    assert got == {a: "[" + ",".join(str(i) for i in sorted(v)) + "]" for a, v in want.items()}


def test_machine_sequences(spark):
    rows = [(i, 1, s) for i, s in enumerate("abegcdg", 1)] + [(100 + i, 2, s) for i, s in enumerate("afbegg", 1)]
    df = spark.createDataFrame(rows, "event_id long, address int, symbol string")
    got = sorted((r.address, r.state, r.symbol) for r in state_machine.alerts(df, ["address"], "event_id", "symbol").collect())
    assert got == [(2, "Initial", "g"), (2, "W", "f")]


def test_machine_chunks_match_single_pass(spark):
    # Many chunks per key: the chained chunk maps must agree with a plain sequential walk.
    import random
    rnd = random.Random(3)
    rows = [(i, i % 3, rnd.choice("abcdefgh")) for i in range(3000)]
    df = spark.createDataFrame(rows, "event_id long, address int, symbol string")
    got = {r.event_id: r.state for r in
           state_machine.validate(df, ["address"], "event_id", "symbol", chunk=37).collect()}
    m = state_machine.ADDRESS_MACHINE
    state = {}
    for eid, addr, sym in rows:
        st = state.get(addr, "Initial")
        assert got[eid] == st
        state[addr] = state_machine.step(m, st, sym)[0]


def test_dotted_address(spark):
    df = spark.createDataFrame([(16909060,), (-1,), (-1062731260,)], "a int")
    assert [r[0] for r in df.select(dotted_ipv4(F.col("a"))).collect()] == ["1.2.3.4", "255.255.255.255", "192.168.2.4"]


def test_repartition_keeps_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/address_events.parquet")
    for how in ("round_robin", "hash", "range", "modulo"):
        from tidewater.operators.relational import repartition_rows
        out = repartition_rows(raw, how, 4, "address")
        assert out.rdd.getNumPartitions() == 4
        assert sorted(out.collect()) == sorted(raw.collect())
    by_mod = repartition_rows(raw, "modulo", 4, "address").withColumn("_p", F.spark_partition_id())
    assert by_mod.where(F.pmod("address", F.lit(4)) != F.col("_p")).count() == 0

"""Staged sequences, the bursts of owners and the silences of addresses."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from tidewater.operators import patterns
from tidewater.plans import addresses, orders


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bursts_and_silences_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    compare_with_sql(orders.owner_burst_outcomes(spark, data), data, orders.OWNER_BURST_OUTCOMES_SQL)
    compare_with_sql(addresses.silent_addresses(spark, data), data, addresses.SILENT_ADDRESSES_SQL)


def test_bursts_of_one_owner_match_its_pattern(spark, sf001):
    found = orders.owner_burst_outcomes(spark, sf001).where("owner = 'owner_1'")
    matches = {(r.start_order_id, tuple(r.order_ids)) for r in found.where("outcome = 'match'").collect()}
    assert matches == {(r.start_order_id, tuple(r.order_ids)) for r in orders.owner_one_pattern(spark, sf001).collect()}
    timeouts = {(r.start_order_id, r.outcome_time) for r in found.where("outcome = 'timeout'").collect()}
    assert timeouts == {(r.start_order_id, r.timeout_time) for r in orders.owner_one_pattern_timeouts(spark, sf001).collect()}


def test_stages_match_a_direct_walk(spark):
    rng, start = random.Random(4), datetime(2025, 1, 1)
    rows = [(i, rng.choice("kkkl"), start + timedelta(seconds=rng.choice([rng.randrange(300), 55, 60])), rng.choice("abc")) for i in range(400)]
    table = spark.createDataFrame(rows + [(999, "k", None, "a")], "id long, key string, t timestamp, kind string")
    stages = [F.col("kind") == "a", F.col("kind") != "a", F.col("kind") == "c"]
    found = {(r.key, r.start_id, r.outcome, tuple(r.ids), r.outcome_time) for r in
             patterns.staged_sequences(table, ["key"], "t", "id", stages, 5_000_000).collect()}
    want, meets = set(), [lambda k: k == "a", lambda k: k != "a", lambda k: k == "c"]
    for key in "kl":
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for i, first in enumerate(mine):
            end = first[2] + timedelta(seconds=5)
            came = [r for r in mine[i:i + 3] if r[2] < end]
            if all(m(r[3]) for m, r in zip(meets, came)):
                want.add((key, first[0], "match" if len(came) == 3 else "timeout", tuple(r[0] for r in came), came[-1][2] if len(came) == 3 else end))
    assert found == want and {o for _, _, o, _, _ in want} == {"match", "timeout"}

"""Stock versions and hourly stock against a plain walk of the typed change rows, and the spread of addresses."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tidewater.operators import ordering
from tidewater.plans import addresses, changes

FOLDERS = ["sf0.001", "odd"]


def _changes_by_sku(spark, folder):
    found = defaultdict(list)
    for r in changes.typed_stock_level(spark, folder).where("sku_id IS NOT NULL").collect():
        found[r.sku_id].append(r)
    return [sorted(rows, key=lambda r: (r.es, r.message_id, r.entry_index, r.row_index)) for rows in found.values()]


def _time(millis):
    return millis if millis is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=millis)


@pytest.mark.parametrize("name", FOLDERS)
def test_history_matches_a_walk(spark, data_root, name):
    folder, want = f"{data_root}/{name}", {}
    for rows in _changes_by_sku(spark, folder):
        for row, after in zip(rows, [*rows[1:], None]):
            if row.type != "DELETE":
                want[row.message_id, row.entry_index, row.row_index] = (row.es, after and after.es, after is None, row.qty)
    history = changes.stock_level_history(spark, folder)
    millis = lambda c: F.unix_millis(c).alias(c)
    found = history.select("message_id", "entry_index", "row_index", millis("valid_from"), millis("valid_to"), "is_current", "qty").collect()
    assert len(found) == len(want) > 0 and {tuple(r)[:3]: tuple(r)[3:] for r in found} == want
    current = history.where("is_current").select("sku_id", *list(changes.STOCK_LEVEL_COLUMNS)[1:], F.unix_millis("valid_from"))
    assert_same_rows(rows_of(current), rows_of(changes.cdc_stock_mirror_upsert(spark, folder)))


@pytest.mark.parametrize("name", FOLDERS)
def test_hourly_stock_matches_a_walk(spark, data_root, name):
    folder, moves = f"{data_root}/{name}", defaultdict(lambda: [0, 0, Decimal(0)])
    for rows in _changes_by_sku(spark, folder):
        for row, after in zip(rows, [*rows[1:], None]):
            for at, sign in ((row, 1), (after, -1)):
                if row.type != "DELETE" and at:
                    total = moves[row.warehouse, at.es // 3_600_000 + 1]
                    total[0] += sign
                    total[1] += sign * (row.qty or 0)
                    total[2] += sign * (row.qty or 0) * (row.price or 0)
    want, so_far = [], defaultdict(lambda: [0, 0, Decimal(0)])
    for (warehouse, hour), found in sorted(moves.items(), key=lambda m: m[0][1]):
        so_far[warehouse] = [a + b for a, b in zip(so_far[warehouse], found)]
        want.append((hour, warehouse, *so_far[warehouse]))
    rows = changes.warehouse_stock_hourly(spark, folder).select((F.unix_seconds("hour_end") / 3600).cast("long"), "warehouse", "sku_count", "qty_total", "value_total")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(want, key=repr)


def test_following_row_across_buckets(spark):
    rows = spark.range(200).selectExpr("id % 3 AS k", "id AS t", "id % 5 AS v")
    found = ordering.following(rows, ["k"], ["t"], F.floor(F.col("t") / 7), F.when(F.col("v") > 0, F.col("v")), "after").collect()
    assert len(found) == 200
    for r in found:
        assert r.after == (None if r.t + 3 >= 200 else ((r.t + 3) % 5 or None,))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_distribution_keeps_its_promise(spark, data_root, name):
    folder, found = f"{data_root}/{name}", defaultdict(dict)
    for r in addresses.address_distribution_skew(spark, folder).collect():
        found[r.method][r.partition] = r
    events = spark.read.parquet(f"{folder}/address_events.parquet")
    total, distinct = events.agg(F.count("*"), F.count_distinct("address")).first()
    assert set(found) == {"round_robin", "hash", "range", "modulo"}
    for method, parts in found.items():
        assert sum(r.row_count for r in parts.values()) == total and set(parts) <= set(range(8))
        assert method == "round_robin" or sum(r.address_count for r in parts.values()) == distinct
    ranges = [found["range"][p] for p in sorted(found["range"])]
    assert all(a.max_address < b.min_address for a, b in zip(ranges, ranges[1:]))
    assert all(r.min_address % 8 == r.max_address % 8 == p for p, r in found["modulo"].items())
    if total > 10_000:
        assert all(abs(r.row_count - total / 8) <= 0.05 * total / 8 for r in found["round_robin"].values())

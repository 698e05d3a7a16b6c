"""Ordered streams cut into batches, with rows out of order and a restart after each batch, against the batch jobs."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, compare_with_sql, rows_of
from tidewater.plans import addresses, orders, text
from tidewater.streaming import jobs, revenue, runner, versions
from tidewater.streaming.state_machine import address_alerts


def shuffled(table, by, batches, reach, seed=5):
    """The table in the order of ``by``, moved by up to ``reach`` rows, in ``batches`` parts of uneven size."""
    table = table.sort_by(by)
    rng = np.random.default_rng(seed)
    table = table.take(pa.array(np.argsort(np.arange(table.num_rows) + rng.uniform(0, reach, table.num_rows))))
    cuts = [0, *sorted(rng.integers(0, table.num_rows, batches - 1).tolist()), table.num_rows]
    return [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def replay(spark, scratch_dir, build, stream, batches, out="job"):
    """Drain the stream after every file, each time with a new job object as after a restart, and end it.
    ``batches`` has (table name, rows)."""
    root, checkpoint = f"{scratch_dir}/{out}", f"{scratch_dir}/{out}-checkpoint"
    for name in {n for n, _ in batches}:
        os.makedirs(f"{scratch_dir}/{name}", exist_ok=True)
    for number, (name, rows) in enumerate(batches):
        pq.write_table(rows, f"{scratch_dir}/{name}/part-{number:03d}.parquet")
        runner.drain(build(root).start(stream(), checkpoint))
    build(root).finish(spark)
    job = build(root)
    assert job.late_rows(spark) is None
    return spark.read.parquet(f"{root}/out").drop("batch")


def test_running_word_counts(spark, sf001, scratch_dir):
    table = pq.read_table(f"{sf001}/documents.parquet")
    parts = shuffled(table, "doc_id", 3, 20)
    source = lambda: runner.folder_stream(spark, f"{scratch_dir}/documents", "documents")
    build = lambda root: jobs.running_word_counts(root)
    found = replay(spark, scratch_dir, lambda root: _delayed(build(root), 40), source, [("documents", p) for p in parts])
    want = text.word_count_running(spark, sf001)
    assert found.count() == want.count() and found.exceptAll(want.select(*found.columns)).count() == 0


def _delayed(job, delay):
    job.delay = delay
    return job


def test_owner_amount_changes(spark, sf001, scratch_dir):
    table = pq.read_table(f"{sf001}/shop_orders.parquet")
    parts = shuffled(table, [("arrival_time", "ascending"), ("order_id", "ascending")], 4, 30)
    source = lambda: runner.folder_stream(spark, f"{scratch_dir}/shop_orders", "shop_orders")
    found = replay(spark, scratch_dir, lambda root: jobs.owner_amount_changes(root, 3 * 86400), source, [("shop_orders", p) for p in parts])
    assert_same_rows(rows_of(found.select("order_id", "owner", "is_add", "amount_sum")), rows_of(orders.owner_amount_changelog(spark, sf001)))


def test_late_rows_are_kept_apart(spark, sf001, scratch_dir):
    table = pq.read_table(f"{sf001}/shop_orders.parquet").sort_by("arrival_time")
    os.makedirs(f"{scratch_dir}/o")
    job = jobs.owner_amount_changes(f"{scratch_dir}/job")
    for number, part in enumerate([table.slice(100, 100), table.slice(0, 200), table.slice(200)]):
        pq.write_table(part, f"{scratch_dir}/o/part-{number}.parquet")
        runner.drain(job.start(runner.folder_stream(spark, f"{scratch_dir}/o", "shop_orders"), f"{scratch_dir}/checkpoint"))
    job.finish(spark)
    late, handled = job.late_rows(spark), spark.read.parquet(f"{scratch_dir}/job/out")
    ids = lambda rows: {r.order_id for r in rows.select("order_id").distinct().collect()}
    assert late.count() >= 100 and ids(late) | ids(handled) | ids(spark.read.parquet(f"{scratch_dir}/o").where("amount IS NULL")) == set(table["order_id"].to_pylist())


def _both(spark, scratch_dir, unique=False):
    stream = runner.folder_stream(spark, f"{scratch_dir}/shop_orders", "shop_orders")
    stream = stream.where("order_time IS NOT NULL").dropDuplicates(["order_id"]) if unique else stream
    return versions.both_inputs(stream, runner.folder_stream(spark, f"{scratch_dir}/owner_versions", "owner_versions"))


@pytest.mark.parametrize("versions_first", [True, False])
def test_join_changelog_for_any_batching(spark, sf001, scratch_dir, versions_first):
    o = [("shop_orders", p) for p in shuffled(pq.read_table(f"{sf001}/shop_orders.parquet"), "arrival_time", 3, 0)]
    v = [("owner_versions", p) for p in shuffled(pq.read_table(f"{sf001}/owner_versions.parquet"), "update_time", 2, 0)]
    batches = v + o if versions_first else [o[0], v[0], o[1], o[2], v[1]]
    found = replay(spark, scratch_dir, versions.join_changelog, lambda: _both(spark, scratch_dir), batches)
    spark.read.parquet(f"{sf001}/shop_orders.parquet").distinct().createOrReplaceTempView("o")
    spark.read.parquet(f"{sf001}/owner_versions.parquet").distinct().createOrReplaceTempView("v")
    want = spark.sql("""
        WITH f AS (SELECT owner, timestamp_millis(min(update_time)) AS first FROM v GROUP BY owner),
        n AS (SELECT o.*, first FROM o LEFT JOIN f USING (owner) WHERE first IS NULL OR arrival_time < first)
        SELECT greatest(arrival_time, timestamp_millis(update_time)) AS change_time, true AS is_add, order_id, owner, amount, order_time,
               name AS version_name, update_time AS version_update_time FROM o JOIN v USING (owner)
        UNION ALL SELECT arrival_time, true, order_id, owner, amount, order_time, null, null FROM n
        UNION ALL SELECT first, false, order_id, owner, amount, order_time, null, null FROM n WHERE first IS NOT NULL""")
    assert_same_rows(rows_of(found.select(*want.columns)), rows_of(want))
    sign = {}
    for r in found.collect():
        row = (r.order_id, r.version_name, r.version_update_time)
        sign[row] = sign.get(row, 0) + (1 if r.is_add else -1)
    left = {(r.order_id, r.version_name, r.version_update_time) for r in orders.orders_owner_all_versions(spark, sf001).collect()}
    assert {row for row, n in sign.items() if n} == left and set(sign.values()) <= {0, 1}


@pytest.mark.parametrize("versions_first", [True, False])
def test_valid_version_whichever_side_comes_first(spark, sf001, scratch_dir, versions_first):
    o = [("shop_orders", p) for p in shuffled(pq.read_table(f"{sf001}/shop_orders.parquet"), "arrival_time", 2, 0)]
    v = [("owner_versions", p) for p in shuffled(pq.read_table(f"{sf001}/owner_versions.parquet"), "update_ts", 2, 0)]
    batches = v + o if versions_first else [o[0], v[0], o[1], v[1]]
    found = replay(spark, scratch_dir, versions.version_at_order, lambda: _both(spark, scratch_dir, True), batches)
    assert_same_rows(rows_of(found), rows_of(orders.orders_owner_asof(spark, sf001)))


def test_window_counts_as_a_log(spark, sf001, scratch_dir):
    parts = shuffled(pq.read_table(f"{sf001}/shop_orders.parquet"), "arrival_time", 3, 0)
    source = lambda: runner.folder_stream(spark, f"{scratch_dir}/shop_orders", "shop_orders")
    found = replay(spark, scratch_dir, jobs.window_count_changes, source, [("shop_orders", p) for p in parts])
    added = found.where("is_add").groupBy("window_end", "owner").agg(F.max("order_count").alias("order_count"))
    assert_same_rows(rows_of(added), rows_of(orders.owner_order_window_counts(spark, sf001)))
    orders.distinct_orders(spark, sf001).createOrReplaceTempView("all_orders")
    want = spark.sql("""
        WITH n AS (SELECT order_id, window(coalesce(order_time, timestamp_seconds(0)), '3 seconds').end AS window_end, owner, arrival_time FROM all_orders),
        c AS (SELECT *, row_number() OVER (PARTITION BY owner, window_end ORDER BY arrival_time, order_id) AS n FROM n)
        SELECT order_id, window_end, owner, true AS is_add, n FROM c UNION ALL SELECT order_id, window_end, owner, false, n - 1 FROM c WHERE n > 1""")
    assert_same_rows(rows_of(found), rows_of(want))


@pytest.mark.parametrize("name,batches", [("sf0.001", 4), ("odd", 3)])
def test_revenue_is_revised_for_late_orders(spark, data_root, scratch_dir, name, batches):
    parts = shuffled(pq.read_table(f"{data_root}/{name}/shop_orders.parquet"), "arrival_time", batches, 0)
    source = lambda: runner.folder_stream(spark, f"{scratch_dir}/shop_orders", "shop_orders")
    found = replay(spark, scratch_dir, revenue.revenue_revisions, source, [("shop_orders", p) for p in parts])
    compare_with_sql(found.select("window_end", "shop", "revision", "order_count", "amount_sum"), f"{data_root}/{name}", revenue.REVENUE_REVISIONS_SQL)
    assert found.where("revision > 0").count() > 0


def test_state_machine_alerts_with_events_out_of_order(spark, sf001, scratch_dir):
    parts = shuffled(pq.read_table(f"{sf001}/address_events.parquet"), "event_id", 3, 30)
    source = lambda: runner.folder_stream(spark, f"{scratch_dir}/address_events", "address_events")
    found = replay(spark, scratch_dir, lambda root: address_alerts(root, delay=60), source, [("address_events", p) for p in parts])
    want = addresses.state_machine_alerts(spark, sf001)
    assert_same_rows(rows_of(found.select("event_id", "address", "state", "symbol")), rows_of(want.select("event_id", "address", "state", "symbol")))

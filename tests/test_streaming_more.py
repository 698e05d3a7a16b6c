"""Interval-join, mirror, control-enrich and sink-table streams against the batch jobs."""

import os

import pyarrow.parquet as pq

from tidewater.plans import orders
from tidewater.sources.tables import create_sink_table, stream_into_table
from tidewater.streaming import jobs, runner
from tidewater.streaming.joins import order_version_interval_join


def write_parts(folder, table, parts):
    os.makedirs(folder, exist_ok=True)
    n = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n, n), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))


def test_interval_join_stream_matches_matched_rows(spark, sf001, scratch_dir):
    o = pq.read_table(f"{sf001}/shop_orders.parquet").sort_by("order_time")
    v = pq.read_table(f"{sf001}/owner_versions.parquet").sort_by("update_ts")
    write_parts(os.path.join(scratch_dir, "o"), o, 2)
    write_parts(os.path.join(scratch_dir, "v"), v, 1)
    joined = order_version_interval_join(
        runner.folder_stream(spark, os.path.join(scratch_dir, "o"), "shop_orders").dropDuplicates(["order_id", "order_time"]),
        runner.folder_stream(spark, os.path.join(scratch_dir, "v"), "owner_versions").dropDuplicates())
    out = os.path.join(scratch_dir, "out")
    q = (joined.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    runner.drain(q)
    got = spark.read.parquet(out)
    batch = orders.orders_owner_interval_join(spark, sf001)
    matched_s = {tuple(r) for r in got.where("version_name IS NOT NULL OR version_update_ts IS NOT NULL").collect()}
    matched_b = {tuple(r) for r in batch.where("version_name IS NOT NULL OR version_update_ts IS NOT NULL").collect()}
    assert matched_s == matched_b
    padded_s = {r.order_id for r in got.where("version_update_ts IS NULL").collect()}
    padded_b = {r.order_id for r in batch.where("version_update_ts IS NULL AND order_time IS NOT NULL").collect()}
    assert padded_s <= padded_b


def test_editor_messages_published_once(spark, sf001, scratch_dir):
    from tidewater.plans import edits
    from tidewater.streaming.edits import editor_message_stream, start_topic_sink
    e = pq.read_table(f"{sf001}/page_edits.parquet").sort_by("arrival_time")
    folder = os.path.join(scratch_dir, "e")
    write_parts(folder, e, 3)
    out, ckpt = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ckpt")
    counts = []
    for _ in range(2):
        runner.drain(start_topic_sink(editor_message_stream(runner.folder_stream(spark, folder, "page_edits", 1)),
                                      ckpt, path=out))
        counts.append(spark.read.json(out).count())
    # The restarted query finds nothing new to publish.
    assert counts[0] == counts[1] > 0
    got = [r.value for r in spark.read.json(out).collect()]
    batch = [r.message for r in edits.edit_bytes_per_editor(spark, sf001).collect()]
    assert set(got) <= set(batch) and len(got) >= 0.9 * len(batch)


def test_late_orders_routed_to_own_output(spark, sf001, scratch_dir):
    from tidewater.operators.event_time import split_late
    labelled = orders.late_orders(orders.distinct_orders(spark, sf001, "owner", "order_time", "arrival_time"))
    on_time, late = split_late(labelled)
    on_time.write.parquet(os.path.join(scratch_dir, "on_time"))
    late.write.parquet(os.path.join(scratch_dir, "late"))
    n_late = spark.read.parquet(os.path.join(scratch_dir, "late")).count()
    n_on = spark.read.parquet(os.path.join(scratch_dir, "on_time")).count()
    assert n_late > 0 and n_late + n_on == labelled.count()
    assert spark.read.parquet(os.path.join(scratch_dir, "late")).where("NOT is_late").count() == 0


def test_stream_appends_into_registered_table(spark, sf001, scratch_dir):
    b = pq.read_table(f"{sf001}/user_behavior.parquet")
    folder = os.path.join(scratch_dir, "b")
    write_parts(folder, b, 2)
    create_sink_table(spark, "behavior_copy", "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
                      os.path.join(scratch_dir, "behavior_copy"))
    q = stream_into_table(runner.folder_stream(spark, folder, "user_behavior", 1), "behavior_copy",
                          os.path.join(scratch_dir, "ckpt"))
    runner.drain(q)
    assert spark.table("behavior_copy").count() == b.num_rows
    spark.sql("DROP TABLE behavior_copy")

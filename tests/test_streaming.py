"""Streaming forms replayed from files and compared with the batch jobs, including
restarts from the checkpoint."""

import os

import pyarrow.parquet as pq

from tidewater.plans import changes
from tidewater.sources.jdbc import ensure_table
from tidewater.sources.schemas import SCHEMAS
from tidewater.streaming import changes as stream_changes
from tidewater.streaming import hot_items, runner


def split_files(src, folder, sort_col, parts):
    """Write the table as ``parts`` files in ``sort_col`` order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src).sort_by(sort_col)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_late_views_count_only_in_open_windows(spark, scratch_dir):
    folder, out, ckpt = (os.path.join(scratch_dir, d) for d in ("behavior", "out", "ckpt"))
    batches = [[(1, 3600), (1, 7200)], [(2, 3900)] * 5 + [(3, 20_000)]]
    for rows in batches:
        (spark.createDataFrame([(0, item, 0, "pv", ts) for item, ts in rows], SCHEMAS["user_behavior"])
         .coalesce(1).write.mode("append").parquet(folder))
        runner.drain(hot_items.start_hot_items(spark, runner.folder_stream(spark, folder, "user_behavior"), out, ckpt))
    found = spark.read.parquet(out).selectExpr("unix_seconds(window_end) AS end", "rank", "item_id", "view_count")
    got = {tuple(r) for r in found.where("end BETWEEN 6900 AND 7800").collect()}
    # The window up to 6900 had closed before the late views came, those up to 7200 and 7500 had not.
    late = {(end, rank, item, n) for end in (7200, 7500) for rank, item, n in ((1, 2, 5), (2, 1, 1))}
    assert got == {(6900, 1, 1, 1), (7800, 1, 1, 1)} | late
    # What stays is a row for each item and slice of 5 minutes, not one for each of its windows.
    assert [tuple(r) for r in spark.read.parquet(f"{ckpt}/hot_items/open/1").collect()] == [(3, 66, 1)]


def test_dedup_stream_drops_redeliveries(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "msgs")
    split_files(f"{sf001}/change_messages.parquet", folder, "arrival_ts", 3)
    q = (stream_changes.first_delivery_stream(runner.folder_stream(spark, folder, "change_messages", 1))
         .select("message_id").writeStream.format("parquet").option("path", os.path.join(scratch_dir, "ids"))
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    runner.drain(q)
    ids = [r.message_id for r in spark.read.parquet(os.path.join(scratch_dir, "ids")).collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.message_id for r in changes.change_message_dedup(spark, sf001).collect()}


def test_counts_to_jdbc_replay_safe(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "msgs")
    split_files(f"{sf001}/change_messages.parquet", folder, "arrival_ts", 3)
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    ensure_table(spark, url, "CREATE TABLE res_tbl_updates (time_window_end TIMESTAMP, table_name VARCHAR(128), "
                             "update_times BIGINT, sink_thread VARCHAR(32))")
    ckpt = os.path.join(scratch_dir, "ckpt")
    stream = runner.folder_stream(spark, folder, "change_messages", 1)
    runner.drain(stream_changes.start_counts_to_jdbc(stream, url, "res_tbl_updates", ckpt))
    table = spark.read.jdbc(url, "res_tbl_updates")
    table = table.toDF(*[c.lower() for c in table.columns])
    got = {(r.time_window_end, r.table_name): r.update_times for r in table.collect()}
    assert got
    batch = {(r.time_window_end, r.table_name): r.update_times
             for r in changes.cdc_table_update_counts(spark, sf001).collect()}
    assert all(batch[k] >= v for k, v in got.items())
    assert sum(1 for k, v in got.items() if batch[k] == v) >= 0.9 * len(got)
    n = table.count()
    runner.drain(stream_changes.start_counts_to_jdbc(runner.folder_stream(spark, folder, "change_messages", 1),
                                                     url, "res_tbl_updates", ckpt))
    assert spark.read.jdbc(url, "res_tbl_updates").count() == n

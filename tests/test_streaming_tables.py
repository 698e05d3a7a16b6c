"""Keyed tables fed by change streams: counts from raw topic records, and the stock mirror."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tidewater.operators import cdc
from tidewater.plans import changes
from tidewater.sources.topics import RECORD_SCHEMA, topic_source
from tidewater.streaming import mirror, runner
from tidewater.streaming.changes import COUNT_KEYS, start_topic_counts
from tidewater.streaming.stored import KeyedTable


def _records(messages):
    value = F.to_json(F.struct("message_id", "entries"), {"ignoreNullFields": "false"})
    return messages.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"),
                           F.col("topic_partition").alias("partition"), F.col("topic_offset").alias("offset"), F.col("arrival_ts").alias("timestamp"))


def test_counts_from_topic_records(spark, sf001, scratch_dir):
    records = _records(changes.messages(spark, sf001))
    table = KeyedTable(spark, f"{scratch_dir}/counts", COUNT_KEYS, buckets=4)
    for part in (2, 0, 1):  # far out of order, and a restart after each part
        records.where(F.col("offset") % 3 == part).coalesce(2).write.mode("append").parquet(f"{scratch_dir}/topic")
        stream = topic_source(spark, path=f"{scratch_dir}/topic")
        runner.drain(start_topic_counts(stream, table, f"{scratch_dir}/checkpoint"))
    want = rows_of(changes.cdc_table_update_counts(spark, sf001))
    assert_same_rows(rows_of(table.read().select("time_window_end", "table_name", "update_times")), want)
    records.write.mode("append").parquet(f"{scratch_dir}/topic")  # the same messages once more
    runner.drain(start_topic_counts(topic_source(spark, path=f"{scratch_dir}/topic"), table, f"{scratch_dir}/checkpoint"))
    assert_same_rows(rows_of(table.read().select("time_window_end", "table_name", "update_times")), want)


@pytest.mark.parametrize("value", [b"{", b"", None, b"{}", b'{"message_id": 1, "entries": 7}'])
def test_a_bad_record_fails_the_job(spark, scratch_dir, value):
    spark.createDataFrame([(None, value, 0, 0, None)], RECORD_SCHEMA).write.parquet(f"{scratch_dir}/topic")
    table = KeyedTable(spark, f"{scratch_dir}/counts", COUNT_KEYS)
    with pytest.raises(Exception, match="not a change message|MALFORMED|STREAM_FAILED"):
        runner.drain(start_topic_counts(topic_source(spark, path=f"{scratch_dir}/topic"), table, f"{scratch_dir}/checkpoint"))
    assert table.read() is None


def test_a_batch_that_runs_again_counts_once(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["k"], buckets=3)
    rows = lambda *found: spark.createDataFrame(found, "k string, n long")
    add_up = lambda both: both.groupBy("k").agg(F.sum("n").alias("n"))
    for batch, found in ((0, [("a", 1), ("b", 2)]), (1, [("a", 5), ("c", 1)]), (1, [("a", 5), ("c", 1)]), (2, [])):
        table.merge(add_up(rows(*found)), add_up, batch)
    assert sorted(map(tuple, table.read().collect())) == [("a", 6), ("b", 2), ("c", 1)]
    assert sorted(map(tuple, table.read(before=1).collect())) == [("a", 1), ("b", 2)]
    changed = {d for d in os.listdir(f"{scratch_dir}/t/rows/stored_batch=1") if d.startswith("stored_bucket")}
    assert len(changed) <= 2


def test_stock_mirror_keeps_tombstones(spark, sf001, scratch_dir):
    messages = changes.messages(spark, sf001)
    table = KeyedTable(spark, f"{scratch_dir}/mirror", ["sku_id"], buckets=4)
    for part in (1, 0, 1):  # later changes first, and some of them again
        messages.where(F.col("message_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/messages")
        typed = cdc.typed_table(cdc.normalize(runner.folder_stream(spark, f"{scratch_dir}/messages", "change_messages")),
                                "stock_level", changes.STOCK_LEVEL_COLUMNS)
        runner.drain(mirror.start_mirror(typed, table, f"{scratch_dir}/checkpoint"))
    found = mirror.mirrored_rows(table)
    live = changes.cdc_stock_mirror_upsert(spark, sf001)
    assert_same_rows(rows_of(found.where("NOT is_deleted").select(*live.columns)), rows_of(live))
    keys = changes.typed_stock_level(spark, sf001).where("sku_id IS NOT NULL").select("sku_id").distinct()
    gone = found.where("is_deleted").collect()
    assert found.count() == keys.count() and gone
    assert all(r.last_execute_time is not None and r.qty is None and r.note is None for r in gone)

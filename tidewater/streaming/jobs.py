"""Streaming forms of the running-count, changelog and enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.clickstream import enrich_with_control
from tidewater.plans.orders import ORDER_WINDOW
from tidewater.plans.text import document_tokens
from tidewater.streaming.ordered import OrderedStream
from tidewater.streaming.running import changes_of_totals, running_totals


def running_word_counts(root: str) -> OrderedStream:
    """For every word of a stream of documents, in order of doc_id, that word's total so far."""
    return running_totals(root, F.col("doc_id"), document_tokens, ["word"], ["doc_id", "position"], F.lit(1), lambda found: found.select(
        "doc_id", F.col("position").cast("int"), "word", F.col("total").cast("long").alias("running_count")))


def _in_arrival_order(root: str, prepare, keys: list[str], value, columns: list, delay_seconds: int) -> OrderedStream:
    """A changelog of totals over orders. Copies of an order arrive at the same time, so they come together."""
    return running_totals(root, F.unix_micros("arrival_time"), lambda orders: prepare(orders.dropDuplicates(["order_id"])), keys,
                          ["arrival_time", "order_id"], value, lambda found: changes_of_totals(found, value).select(*columns), delay_seconds * 1_000_000)


def owner_amount_changes(root: str, delay_seconds: int = 0) -> OrderedStream:
    """The running amount of each owner as a log of withdrawals and additions, in order of arrival."""
    return _in_arrival_order(root, lambda orders: orders, ["owner"], F.col("amount"),
                             ["order_id", "owner", "is_add", F.col("total").alias("amount_sum"), "arrival_time"], delay_seconds)


def window_count_changes(root: str, delay_seconds: int = 0) -> OrderedStream:
    """Orders per owner and 3-second window as a log: each order withdraws its window's count and adds
    the new one. A window never closes, so no order is too late for it."""
    windowed = lambda orders: orders.withColumn(
        "window_end", F.window(F.coalesce("order_time", F.timestamp_seconds(F.lit(0))), ORDER_WINDOW).end)
    return _in_arrival_order(root, windowed, ["owner", "window_end"], F.lit(1),
                             ["order_id", "window_end", "owner", "is_add", F.col("total").cast("long").alias("order_count")], delay_seconds)


def start_control_enrich(spark: SparkSession, actions: DataFrame, control_path: str, output: str,
                         checkpoint: str, available_now: bool = True):
    """Enrich a stream of actions with control settings, re-reading the (small) control
    table at every micro-batch so updates that arrive while the job runs take effect."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        control = spark.read.parquet(control_path)
        enrich_with_control(batch, control).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    w = actions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()

"""The ordered stream jobs run over the tables of a folder, from their first row to their last."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import cdc
from tidewater.plans.changes import STOCK_LEVEL_COLUMNS
from tidewater.streaming import hot_items, jobs, mirror, revenue, versions
from tidewater.streaming.ordered import OrderedStream, run_to_end
from tidewater.streaming.runner import drain, query_dir, table_stream
from tidewater.streaming.stored import KeyedTable


def _run(spark: SparkSession, name: str, build: Callable[[str], OrderedStream], stream: DataFrame) -> DataFrame:
    """Each run has folders of its own; callers that want to resume start the job themselves."""
    run = f"{name}/{uuid.uuid4().hex}"
    root = query_dir(spark, run, "output")
    run_to_end(build(root), stream, query_dir(spark, run, "checkpoint"))
    return spark.read.parquet(f"{root}/out").drop("batch")


def hot_items_every_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed items of every sliding hour, from a stream; the end of the input closes the last windows."""
    return _run(spark, "hot_items", hot_items.hot_items_in_order, table_stream(spark, data_dir, "user_behavior"))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word of a stream of documents, that word's total so far."""
    return _run(spark, "word_counts", jobs.running_word_counts, table_stream(spark, data_dir, "documents"))


def owner_window_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per owner and 3-second window, as a log of withdrawals and additions in order of arrival."""
    return _run(spark, "owner_windows", jobs.window_count_changes, table_stream(spark, data_dir, "shop_orders"))


def shop_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per shop, with a new revision for every order that comes after its hour has closed."""
    found = _run(spark, "shop_revenue", revenue.revenue_revisions, table_stream(spark, data_dir, "shop_orders"))
    return found.select("window_end", "shop", "revision", "order_count", "amount_sum")


def _orders_and_versions(spark: SparkSession, data_dir: str, orders: DataFrame) -> DataFrame:
    return versions.both_inputs(orders, table_stream(spark, data_dir, "owner_versions"))


def order_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to all versions of their owner, as a log of additions and withdrawals."""
    stream = _orders_and_versions(spark, data_dir, table_stream(spark, data_dir, "shop_orders"))
    return _run(spark, "order_versions", versions.join_changelog, stream).select(
        "change_time", "is_add", "order_id", "owner", "amount", "order_time", "version_name", "version_update_time")


def orders_with_valid_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order, once it is certain, with the version of its owner that was valid at its time."""
    orders = table_stream(spark, data_dir, "shop_orders").where("order_time IS NOT NULL").dropDuplicates(["order_id"])
    return _run(spark, "valid_versions", versions.version_at_order, _orders_and_versions(spark, data_dir, orders))


def stock_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock_level source table as its change log leaves it, with tombstones for deleted rows."""
    run = f"stock_mirror/{uuid.uuid4().hex}"
    table = KeyedTable(spark, query_dir(spark, run, "output"), ["sku_id"])
    changes = cdc.typed_table(cdc.normalize(table_stream(spark, data_dir, "change_messages")), "stock_level", STOCK_LEVEL_COLUMNS)
    drain(mirror.start_mirror(changes, table, query_dir(spark, run, "checkpoint")))
    return mirror.mirrored_rows(table)

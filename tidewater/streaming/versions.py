"""Orders joined to the versions of their owner as both arrive: the unbounded left join as a log of
changes, and the version valid at the time of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import orders as order_jobs
from tidewater.streaming.ordered import OrderedStream, Stretch
from tidewater.streaming.stored import History

ORDER_COLUMNS = ["order_id", "owner", "amount", "order_time", "arrival_time"]
VERSION_COLUMNS = ["owner", "name", "update_time", "update_ts"]


def _side(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return rows.where(F.col("input") == name).select(*columns)


def both_inputs(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """One stream of both, told apart by ``input``: 'order' or 'version'."""
    return orders.select(F.lit("order").alias("input"), *ORDER_COLUMNS).unionByName(
        versions.select(F.lit("version").alias("input"), *VERSION_COLUMNS), allowMissingColumns=True)


def join_changelog(root: str, delay: int = 0) -> OrderedStream:
    """The left join of orders to all versions of their owner, as a log of additions and withdrawals in ``<root>/out``.

    Both inputs count from when they arrive: orders at arrival_time, versions at update_time, versions first
    at equal times. An order without a version is added with nulls, which its owner's first version
    withdraws. All orders and versions are kept, as the join has no bound; a batch reads those of its owners."""
    def work(rows: DataFrame, stretch: Stretch) -> None:
        batch = stretch.batch_id
        orders = _side(rows, "order", ORDER_COLUMNS).dropDuplicates(["order_id"])  # copies arrive at the same time
        versions = _side(rows, "version", VERSION_COLUMNS).withColumn("update_ts", F.timestamp_millis("update_time")).distinct()
        held_orders, held_versions = History(f"{root}/orders", "owner"), History(f"{root}/versions", "owner")
        held_orders.add(orders, batch)
        held_versions.add(versions, batch)
        known = held_versions.read(versions, batch, [orders, versions])
        earlier = held_orders.read(orders, batch - 1, [versions]).drop("batch")
        log = order_jobs.owner_join_changelog(orders, known.drop("batch"))
        fresh = known.where(F.col("batch") == batch)
        first = known.groupBy("owner").agg(F.min("batch").alias("since"), F.min("update_ts").alias("change_time")).where(F.col("since") == batch)
        added = earlier.join(fresh, "owner").select(
            *ORDER_COLUMNS[:4], F.col("name").alias("version_name"), F.col("update_time").alias("version_update_time"),
            F.lit(True).alias("is_add"), F.col("update_ts").alias("change_time"))
        withdrawn = earlier.join(first, "owner").select(
            *ORDER_COLUMNS[:4], F.lit(None).cast("string").alias("version_name"), F.lit(None).cast("long").alias("version_update_time"),
            F.lit(False).alias("is_add"), "change_time")
        log.unionByName(added).unionByName(withdrawn).write.mode("overwrite").parquet(f"{root}/out/batch={batch}")

    arrival = F.when(F.col("input") == "order", F.unix_micros("arrival_time")).otherwise(F.col("update_time") * 1000)
    return OrderedStream(root, arrival, work, clocks=["order", "version"], delay=delay)


def version_at_order(root: str, delay: int = 0) -> OrderedStream:
    """Each order with the version of its owner that was valid at its time, in ``<root>/out``.

    An order waits until the versions have passed its time, so its row is never revised. It is never late
    itself: all versions are kept. Orders without a time or a version give no row. Repeated orders
    must be dropped from the stream before."""
    def work(rows: DataFrame, stretch: Stretch) -> None:
        orders, versions = _side(rows, "order", ORDER_COLUMNS), _side(rows, "version", VERSION_COLUMNS)
        held = History(f"{root}/versions", "owner")
        held.add(versions, stretch.batch_id)
        known = held.read(versions, stretch.batch_id, [orders]).drop("batch")
        order_jobs.owner_version_asof(orders, known).write.mode("overwrite").parquet(f"{root}/out/batch={stretch.batch_id}")

    time = F.unix_micros(F.when(F.col("input") == "order", F.col("order_time")).otherwise(F.col("update_ts")))
    return OrderedStream(root, time, work, clocks=["version"], delay=delay)

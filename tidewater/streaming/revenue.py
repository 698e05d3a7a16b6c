"""Hourly revenue per shop: published when the hour has closed, and again for every order that comes late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordering
from tidewater.plans.orders import DISTINCT_ORDERS_SQL, with_event_time
from tidewater.streaming.ordered import OrderedStream, Stretch
from tidewater.streaming.stored import KeyedTable, read_note, write_note

KEYS = ["shop", "window_end"]
BEHIND_MICROS = 3_000_000


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("on_time", "on_time_sum", "late", "late_sum")])


def revenue_revisions(root: str, delay: int = 0) -> OrderedStream:
    """Revisions of each shop's hourly revenue in ``<root>/out``: (window_end, shop, revision, order_count, amount_sum).

    Orders count in order of arrival. An hour closes once an order has come whose time is 3 seconds past it; then
    revision 0 covers all its orders so far. Each later order adds a revision that covers all up to it, and rows
    once published stay. An hour to which all orders came late starts with revision 1. Orders without a time
    count for 1970. The totals of every shop and hour are kept, as an order can be late by any time."""
    def work(rows: DataFrame, stretch: Stretch) -> None:
        spark, batch = rows.sparkSession, stretch.batch_id
        table = KeyedTable(spark, f"{root}/totals", KEYS)
        newest = (read_note(spark, f"{root}/newest/{batch - 1}") or {"time": None})["time"]
        orders = with_event_time(rows.dropDuplicates(["order_id"])).select(
            "order_id", "shop", "amount", "arrival_time", F.unix_micros("event_time").alias("time"), F.window("event_time", "1 hour").end.alias("window_end"))
        order, bucket = [F.col("arrival_time"), F.col("order_id")], ordering.quantile_bucket(orders, F.col("arrival_time"))
        seen = ordering.running_aggs(orders, [], order, bucket, {"seen": (F.col("time"), "max", False)})
        watermark = F.greatest("seen", F.lit(newest).cast("long")) - BEHIND_MICROS
        orders = seen.withColumn("is_late", F.coalesce(F.unix_micros("window_end") <= watermark, F.lit(False))).persist()
        try:
            late, count, amount = F.col("is_late"), F.lit(1).cast("long"), F.coalesce("amount", F.lit(0.0))
            before = table.read(before=batch)
            table.merge(_added_up(orders.select(
                *KEYS, F.when(~late, count).otherwise(0).alias("on_time"), F.when(~late, amount).otherwise(0).alias("on_time_sum"),
                F.when(late, count).otherwise(0).alias("late"), F.when(late, amount).otherwise(0).alias("late_sum"))), _added_up, batch)
            totals = table.read(before=batch + 1)
            reached = max((t for t in (newest, orders.agg(F.max("time")).first()[0]) if t is not None), default=None)
            end = F.unix_micros("window_end")
            closed = F.lit(True) if stretch.until is None else F.coalesce(end <= F.lit(reached).cast("long") - BEHIND_MICROS, F.lit(False))
            fresh = F.coalesce(end > F.lit(newest).cast("long") - BEHIND_MICROS, F.lit(True))
            first = totals.where(closed & fresh & (F.col("on_time") > 0)).select(
                *KEYS, F.lit(0).alias("revision"), F.col("on_time").alias("order_count"), F.col("on_time_sum").alias("amount_sum"))

            later = ordering.running_aggs(orders.where(late), KEYS, order, bucket, {"n": (count, "sum", True), "sum": (amount, "sum", True)})
            later = later.select(*KEYS, "n", "sum").join(totals.select(*KEYS, "on_time", "on_time_sum"), KEYS)
            if before is not None:
                later = later.join(before.select(*KEYS, F.col("late").alias("n0"), F.col("late_sum").alias("sum0")), KEYS, "left").select(
                    *KEYS, "on_time", "on_time_sum", (F.col("n") + F.coalesce("n0", F.lit(0))).alias("n"), (F.col("sum") + F.coalesce("sum0", F.lit(0.0))).alias("sum"))
            later = later.select(*KEYS, F.col("n").cast("int").alias("revision"), (F.col("on_time") + F.col("n")).alias("order_count"),
                                 (F.col("on_time_sum") + F.col("sum")).alias("amount_sum"))
            first.unionByName(later).write.mode("overwrite").parquet(f"{root}/out/batch={batch}")
            write_note(spark, f"{root}/newest/{batch}", {"time": reached})
        finally:
            orders.unpersist()

    return OrderedStream(root, F.unix_micros("arrival_time"), work, delay=delay)


REVENUE_REVISIONS_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
w AS (SELECT *, (CAST(floor(et / 3600000000.0) AS BIGINT) + 1) * 3600000000 AS we,
             max(et) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM e),
l AS (SELECT *, coalesce(we <= seen - 3000000, false) AS late FROM w),
r AS (SELECT we, shop, late, sum(late::INTEGER) OVER p AS revision, count(*) OVER p AS order_count, coalesce(sum(amount) OVER p, 0) AS amount_sum
      FROM l WINDOW p AS (PARTITION BY shop, we ORDER BY arrival_time, order_id))
SELECT make_timestamp(we) AS window_end, shop, 0 AS revision, count(*) AS order_count, coalesce(sum(amount), 0) AS amount_sum
FROM l WHERE NOT late GROUP BY ALL
UNION ALL SELECT make_timestamp(we), shop, revision, order_count, amount_sum FROM r WHERE late
"""

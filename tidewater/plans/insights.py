"""Follow-on analytics built from the core jobs: alert rates per address, late-order share
per owner, change mix per table and hour, and hot categories per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ranking, state_machine, windows
from tidewater.plans import addresses, changes, clickstream, orders
from tidewater.sources.tables import read_table, spread_rows


def address_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: events, invalid events and the invalid share, to rank noisy senders.

    One validation pass labels every event, so events and alerts come from the same scan.
    """
    ev = addresses.distinct_events(spark, data_dir, "address", "symbol")
    labelled = state_machine.validate(ev, ["address"], "event_id", "symbol")
    return labelled.groupBy("address").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("bigint").alias("alerts")
    ).withColumn("alert_share", F.col("alerts") / F.col("events"))


ADDRESS_ALERT_RATES_SQL = f"""{addresses.WALK_SQL}
SELECT address, count(*) AS events,
       CAST(sum(CASE WHEN NOT {addresses.VALID_MOVE_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS alerts,
       sum(CASE WHEN NOT {addresses.VALID_MOVE_SQL} THEN 1 ELSE 0 END) / count(*) AS alert_share
FROM walk GROUP BY address
"""


def owner_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: orders, orders that arrived after their 3-second window had closed, and
    the late share, from the lateness labels of the arrival-order watermark."""
    labelled = orders.late_orders(orders.distinct_orders(spark, data_dir, "owner", "order_time",
                                                         "arrival_time"))
    return labelled.groupBy("owner").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("is_late").cast("int")).cast("bigint").alias("late_orders")
    ).withColumn("late_share", F.col("late_orders") / F.col("orders"))


OWNER_LATE_SHARE_SQL = f"""{orders.LATE_WATERMARK_SQL}
SELECT owner, count(*) AS orders, CAST(sum(CAST(is_late AS INTEGER)) AS BIGINT) AS late_orders,
       sum(CAST(is_late AS INTEGER)) / count(*) AS late_share
FROM l GROUP BY owner
"""


def table_change_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table, change type and hour of execute time: records and row images."""
    recs = changes.change_records(spark, data_dir).withColumn("_t", F.timestamp_millis("es"))
    w = windows.tumbling_agg(recs, ["table", "type"], "_t", "1 hour",
                             [F.count(F.lit(1)).alias("records"),
                              F.sum(F.coalesce(F.size("data"), F.lit(0))).cast("bigint").alias("images")])
    return w.select("table", "type", "window_start", "records", "images")


TABLE_CHANGE_MIX_SQL = """
WITH m AS (SELECT DISTINCT ON (message_id) * FROM change_messages),
e AS (SELECT unnest(entries) AS e FROM m)
SELECT e."table" AS "table", e.event_type AS type,
       make_timestamp(CAST(floor(e.execute_time / 3600000.0) AS BIGINT) * 3600000000) AS window_start,
       count(*) AS records,
       CAST(sum(CASE WHEN e.event_type IN ('INSERT', 'UPDATE', 'DELETE') THEN
         len(list_filter(list_transform(e.rows, lambda r: CASE WHEN e.event_type = 'DELETE' THEN r.before ELSE r.after END),
                         lambda img: len(img) > 0)) ELSE 0 END) AS BIGINT) AS images
FROM e WHERE e.entry_type = 'ROWDATA' GROUP BY ALL
"""


def hot_categories_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most viewed categories per 60-minute window sliding by 5 minutes (views
    with a known category), ties to the smaller category id."""
    b = read_table(spark, data_dir, "user_behavior").where(F.col("category_id").isNotNull())
    v = spread_rows(b.where(F.col("behavior") == "pv").select(
        "category_id", F.timestamp_seconds("ts").alias("event_time")))
    counts = windows.sliding_keyed_count(v, ["category_id"], "event_time", clickstream.HOT_WINDOW,
                                         clickstream.HOT_SLIDE, "view_count")
    ranked = ranking.top_n_by_count(counts, "window_end", "category_id", "view_count", 3)
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "view_count")


HOT_CATEGORIES_TOP3_SQL = """
WITH v AS (SELECT category_id, ts FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
c AS (SELECT (CAST(floor(ts / 300.0) AS BIGINT) + n) * 300 AS we, category_id, count(*) AS view_count
      FROM v, range(1, 13) AS r(n) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY view_count DESC, category_id) AS rnk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, category_id, view_count
FROM r WHERE rnk <= 3
"""

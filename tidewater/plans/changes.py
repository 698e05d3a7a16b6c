"""Change-log jobs over ``change_messages``: record counts per table and window (with and
without an arrival cutoff), normalized records, previous values, typed tables, a stock
mirror, redelivery collapse and a watermark audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import cdc, event_time, ordering
from tidewater.operators.cdc import CellType
from tidewater.sources.tables import read_table

# Column types of the mirrored source tables, by cell name.
STOCK_LEVEL_COLUMNS = {
    "sku_id": CellType("integer", "bigint"),
    "warehouse": CellType("text", "string"),
    "qty": CellType("integer", "int"),
    "price": CellType("decimal", "decimal(12,2)"),
    "active": CellType("boolean", "boolean"),
    "barcode": CellType("integer", "decimal(20,0)"),
    "restock_date": CellType("date", "date"),
    "updated_at": CellType("timestamp", "timestamp"),
    "level": CellType("integer", "tinyint"),
    "ratio": CellType("float", "float"),
    "note": CellType("text", "string"),
}
PURCHASE_ORDER_COLUMNS = {
    "po_id": CellType("integer", "bigint"),
    "status": CellType("text", "string"),
    "amount": CellType("decimal", "decimal(14,2)"),
    "created_at": CellType("timestamp", "timestamp"),
    "flag": CellType("integer", "tinyint"),
    "thumb": CellType("binary", "binary"),
}
SUPPLIER_CONTACT_COLUMNS = {
    "contact_id": CellType("integer", "int"),
    "name": CellType("text", "string"),
    "email": CellType("text", "string"),
    "verified": CellType("integer", "tinyint"),
}

CHANGE_WINDOW = "5 seconds"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.normalize(cdc.dedup_messages(messages(spark, data_dir)))


def cdc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change record per data entry, row images as column->text maps."""
    return change_records(spark, data_dir)


_ENTRIES_SQL = """
  m AS (SELECT DISTINCT ON (message_id) * FROM change_messages),
  e AS (SELECT message_id, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_index,
               unnest(entries) AS e FROM m)"""

CDC_NORMALIZE_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT message_id, entry_index, e.database, e."table", e.event_type AS type, e.execute_time AS es, e.sql,
       CASE WHEN e.event_type IN ('INSERT', 'UPDATE', 'DELETE') THEN
         list_transform(
           list_filter(list_transform(e.rows, lambda r: CASE WHEN e.event_type = 'DELETE' THEN r.before ELSE r.after END),
                       lambda img: len(img) > 0),
           lambda img: map_from_entries(list_transform(img, lambda c: {{'k': c.name, 'v': c.value}})))
       END AS data
FROM e WHERE e.entry_type = 'ROWDATA'
"""


def cdc_table_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records per source table per 5-second window of execution time."""
    return cdc.table_update_counts(cdc.record_heads(messages(spark, data_dir)), CHANGE_WINDOW)


CDC_TABLE_UPDATE_COUNTS_SQL = f"""
WITH {_ENTRIES_SQL}
SELECT make_timestamp((CAST(floor(e.execute_time / 5000.0) AS BIGINT) + 1) * 5000000) AS time_window_end,
       e."table" AS table_name, count(*) AS update_times
FROM e WHERE e.entry_type = 'ROWDATA' GROUP BY ALL
"""


def counts_with_arrival_cutoff(msgs: DataFrame, lag: str = "3 seconds") -> DataFrame:
    """Change counts per table and window, counting a record only when its message first
    arrived before the window's end plus ``lag``."""
    records = cdc.record_heads(msgs).withColumn("_t", F.timestamp_millis("es"))
    return cdc.table_update_counts(event_time.arrival_cutoff(records, "_t", "first_arrival", CHANGE_WINDOW, lag), CHANGE_WINDOW)


def cdc_counts_arrival_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change counts per table and 5-second window, for records arriving within 3 s of
    the window's end."""
    return counts_with_arrival_cutoff(messages(spark, data_dir))


CDC_COUNTS_ARRIVAL_CUTOFF_SQL = """
WITH f AS (SELECT message_id, min(arrival_ts) AS fa, any_value(entries) AS entries
           FROM change_messages GROUP BY message_id),
e AS (SELECT message_id, fa, unnest(entries) AS e FROM f)
SELECT make_timestamp((CAST(floor(e.execute_time / 5000.0) AS BIGINT) + 1) * 5000000) AS time_window_end,
       e."table" AS table_name, count(*) AS update_times
FROM e WHERE e.entry_type = 'ROWDATA'
  AND fa < make_timestamp((CAST(floor(e.execute_time / 5000.0) AS BIGINT) + 1) * 5000000 + 3000000)
GROUP BY ALL
"""


def cdc_old_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous values of flagged columns per UPDATE row, the flags accumulating."""
    return cdc.old_values(cdc.dedup_messages(messages(spark, data_dir)))


CDC_OLD_VALUES_SQL = f"""
WITH {_ENTRIES_SQL},
r AS (SELECT message_id, entry_index, CAST(generate_subscripts(e.rows, 1) - 1 AS INTEGER) AS row_index,
             unnest(e.rows) AS r FROM e WHERE e.entry_type = 'ROWDATA' AND e.event_type = 'UPDATE'),
f AS (SELECT message_id, entry_index, row_index, r,
             list_transform(list_filter(r.after, lambda c: c.updated), lambda c: c.name) AS flags FROM r),
cum AS (SELECT message_id, entry_index, row_index, r,
               list_distinct(flatten(list(flags) OVER (PARTITION BY message_id, entry_index ORDER BY row_index
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) AS fs FROM f),
o AS (SELECT message_id, entry_index, row_index,
             map_from_entries(list_transform(list_filter(r.before, lambda c: list_contains(fs, c.name)),
                                             lambda c: {{'k': c.name, 'v': c.value}})) AS old FROM cum)
SELECT * FROM o WHERE cardinality(old) > 0
"""


def typed_stock_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.typed_table(change_records(spark, data_dir), "stock_level", STOCK_LEVEL_COLUMNS)


def cdc_typed_stock_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of the stock_level source table."""
    return typed_stock_level(spark, data_dir).drop("es")


def cdc_typed_purchase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of the purchase_order source table."""
    return cdc.typed_table(change_records(spark, data_dir), "purchase_order",
                           PURCHASE_ORDER_COLUMNS).drop("es")


def cdc_typed_supplier_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of the supplier_contact source table."""
    return cdc.typed_table(change_records(spark, data_dir), "supplier_contact",
                           SUPPLIER_CONTACT_COLUMNS).drop("es")


def cdc_stock_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock_level mirror after applying every change in execute-time order."""
    return cdc.latest_images(typed_stock_level(spark, data_dir), "sku_id",
                             ["es", "message_id", "entry_index", "row_index"])


def stock_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a stock_level row, with the time of the row's next change in ``_next``."""
    entries = cdc.change_entries(messages(spark, data_dir)).select(F.col("execute_time").alias("es"))  # repeats don't matter here
    changed = typed_stock_level(spark, data_dir).where("sku_id IS NOT NULL")
    return ordering.following(changed, ["sku_id"], ["es", "message_id", "entry_index", "row_index"],
                              ordering.quantile_bucket(entries, F.col("es")), F.col("es"), "_next")


def stock_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stock_level row, with the time from which and to which it was valid. A deletion
    ends a version and starts none."""
    return stock_versions(spark, data_dir).where("type != 'DELETE'").select(
        "message_id", "entry_index", "row_index", *STOCK_LEVEL_COLUMNS, F.timestamp_millis("es").alias("valid_from"),
        F.timestamp_millis("_next.value").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def warehouse_stock_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, pieces and their worth in each warehouse at the end of every hour in which its stock changed.

    A version adds to its warehouse when it starts and takes the same away when it ends. These differences are
    summed by hour first, so only a row per warehouse and hour is put in order."""
    hour = lambda t: F.floor(t / 3_600_000) + 1
    put = F.struct(hour(F.col("es")).alias("hour"), F.lit(1).alias("n"))
    taken = F.struct(hour(F.col("_next.value")).alias("hour"), F.lit(-1).alias("n"))
    moves = stock_versions(spark, data_dir).where("type != 'DELETE'").select(
        "warehouse", "qty", (F.col("qty") * F.col("price")).alias("value"),
        F.explode(F.when(F.col("_next").isNull(), F.array(put)).otherwise(F.array(put, taken))).alias("m"))
    sums = {"sku_count": F.col("m.n"), "qty_total": F.col("qty") * F.col("m.n"), "value_total": (F.col("value") * F.col("m.n")).cast("decimal(28,2)")}
    hourly = moves.groupBy("warehouse", "m.hour").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(n) for n, v in sums.items()])
    so_far = Window.partitionBy("warehouse").orderBy("hour")
    return hourly.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_end"), "warehouse", F.sum("sku_count").over(so_far).alias("sku_count"),
                         F.sum("qty_total").over(so_far).alias("qty_total"), F.sum("value_total").over(so_far).cast("decimal(38,2)").alias("value_total"))


def change_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message from its first delivery, with the number of deliveries."""
    return cdc.first_deliveries(messages(spark, data_dir))


CHANGE_MESSAGE_DEDUP_SQL = """
SELECT message_id, arg_min(topic_partition, (arrival_ts, topic_partition, topic_offset)) AS topic_partition,
       arg_min(topic_offset, (arrival_ts, topic_partition, topic_offset)) AS topic_offset,
       min(arrival_ts) AS arrival_ts, count(*) AS deliveries
FROM change_messages GROUP BY message_id
"""


def watermark_audit(msgs: DataFrame, partitions: list[int]) -> DataFrame:
    """Each delivery's event time beside its partition's watermark and the combined one.

    A partition's watermark is the largest event time seen on it so far minus 1 ms; the
    combined watermark is the smallest of those over ``partitions``, null until each has
    had a row. Both are running maxima over the global arrival order, computed per
    partition in one bucketed pass.
    """
    order = [F.col("arrival_ts"), F.col("topic_partition"), F.col("topic_offset")]
    timed = msgs.select("topic_partition", "topic_offset", "arrival_ts",
                        F.timestamp_millis(F.get("entries", F.lit(0))["execute_time"]).alias("event_time"))
    if not partitions:
        empty = F.lit(None).cast("timestamp")
        return timed.select("topic_partition", "topic_offset", "event_time",
                            empty.alias("partition_watermark"), empty.alias("global_watermark"))
    micros = F.unix_micros("event_time")
    specs = {f"_p{i}": (F.when(F.col("topic_partition") == p, micros), "max", True)
             for i, p in enumerate(partitions)}
    specs["_own"] = (micros, "max", True)
    scanned = ordering.running_aggs(timed, [], order, ordering.quantile_bucket(timed, F.col("arrival_ts")),
                                    {k: v for k, v in specs.items() if k != "_own"})
    own = F.lit(None).cast("bigint")
    for i, p in enumerate(partitions):
        own = F.when(F.col("topic_partition") == p, F.col(f"_p{i}")).otherwise(own)
    cols = [F.col(f"_p{i}") for i in range(len(partitions))]
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | c.isNull()
    low = F.least(*cols) if len(cols) > 1 else cols[0]
    return scanned.select(
        "topic_partition", "topic_offset", "event_time",
        F.timestamp_micros(own - 1000).alias("partition_watermark"),
        F.when(~any_missing, F.timestamp_micros(low - 1000)).alias("global_watermark"))


def change_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered message: event time, partition watermark and combined watermark."""
    msgs = messages(spark, data_dir)
    # The set of topic partitions is a property of the topic: a handful of values.
    parts = sorted(r[0] for r in msgs.select("topic_partition").distinct().collect())
    return watermark_audit(msgs, parts)


CHANGE_WATERMARK_AUDIT_SQL = """
WITH t AS (SELECT topic_partition, topic_offset, arrival_ts,
                  make_timestamp(entries[1].execute_time * 1000) AS event_time FROM change_messages),
p AS (SELECT DISTINCT topic_partition AS p FROM t),
w AS (SELECT t.*, max(event_time) OVER (PARTITION BY topic_partition ORDER BY arrival_ts, topic_partition, topic_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm FROM t),
g AS (SELECT a.topic_partition, a.topic_offset,
             min(b_last) AS lo, count(b_last) AS n
      FROM w a, p,
           LATERAL (SELECT max(event_time) AS b_last FROM t b
                    WHERE b.topic_partition = p.p
                      AND (b.arrival_ts, b.topic_partition, b.topic_offset) <= (a.arrival_ts, a.topic_partition, a.topic_offset))
      GROUP BY a.topic_partition, a.topic_offset)
SELECT w.topic_partition, w.topic_offset, w.event_time, w.pm - INTERVAL 1 MILLISECOND AS partition_watermark,
       CASE WHEN g.n = (SELECT count(*) FROM p) THEN g.lo - INTERVAL 1 MILLISECOND END AS global_watermark
FROM w JOIN g USING (topic_partition, topic_offset)
"""

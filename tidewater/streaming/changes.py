"""Change-log streams: redelivery dedup, and change counts per source table and window, from raw
topic records into a keyed table or as finished windows into a JDBC table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import cdc
from tidewater.sources.jdbc import replace_batch
from tidewater.sources.schemas import SCHEMAS
from tidewater.streaming.stored import KeyedTable

#: What the value of a topic record holds, as JSON.
MESSAGE = T.StructType([SCHEMAS["change_messages"][name] for name in ("message_id", "entries")])
COUNT_KEYS = ("time_window_end", "table_name")


def first_delivery_stream(messages: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Drop redeliveries of a message_id seen within ``horizon`` of arrival time; the
    seen ids live in the checkpointed state store, so a restart still drops them."""
    return (messages.withWatermark("arrival_ts", horizon)
                    .dropDuplicatesWithinWatermark(["message_id"]))


def record_stream(messages: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Change records with event time ``execute_time`` and a watermark ``delay`` behind it.

    Entries are deduplicated per (message_id, entry_index) within the watermark, so a
    redelivered message adds nothing while its windows are open.
    """
    e = (cdc.change_entries(messages).where(F.col("entry_type") == "ROWDATA")
         .withColumn("event_time", F.timestamp_millis("execute_time"))
         .withWatermark("event_time", delay)
         .dropDuplicatesWithinWatermark(["message_id", "entry_index"]))
    return e.select("message_id", "entry_index", F.col("table"), "event_time")


def window_count_stream(records: DataFrame, size: str = "5 seconds") -> DataFrame:
    return (records.groupBy("table", F.window("event_time", size).alias("w"))
                   .agg(F.count(F.lit(1)).alias("update_times"))
                   .select(F.col("w.end").alias("time_window_end"),
                           F.col("table").alias("table_name"), "update_times"))


def start_counts_to_jdbc(messages: DataFrame, url: str, table: str, checkpoint: str,
                         available_now: bool = True, properties: dict | None = None):
    """Finished window counts appended to ``table`` (time_window_end, table_name,
    update_times, sink_thread). ``sink_thread`` holds the micro-batch id; a replayed batch
    first deletes its own rows, so restarts never duplicate counts."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("sink_thread", F.lit(str(batch_id)))
        replace_batch(rows, url, table, "sink_thread", str(batch_id), properties or {})

    writer = (window_count_stream(record_stream(messages)).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def decoded_messages(records: DataFrame) -> DataFrame:
    """The change message in each topic record's ``value``, JSON in UTF-8. A record that doesn't decode,
    or lacks the id or the entries, fails the job."""
    message = F.from_json(F.col("value").cast("string"), MESSAGE, {"mode": "FAILFAST"})
    bad = F.raise_error(F.concat(F.lit("not a change message: "), F.coalesce(F.substring(F.col("value").cast("string"), 1, 200), F.lit("null"))))
    found = records.select(message.alias("m"), "value")
    whole = F.col("m.message_id").isNotNull() & F.col("m.entries").isNotNull()
    return found.select(F.when(whole, F.col("m")).otherwise(bad.cast(MESSAGE)).alias("m")).select("m.*")


def start_topic_counts(records: DataFrame, table: KeyedTable, checkpoint: str, size: str = "5 seconds",
                       available_now: bool = True) -> StreamingQuery:
    """Count change records per source table and window of their execute time, from raw topic records.

    ``table`` has the keys COUNT_KEYS and holds ``update_times`` and ``sink_thread``, the batch that last
    raised the count. Windows never close, so no record is too late. The ids of all messages are kept in
    the checkpointed state, so a repeated message never counts again; a batch that runs again starts from the
    counts of the batch before it."""
    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*COUNT_KEYS).agg(F.sum("update_times").alias("update_times"), F.max(F.col("sink_thread").cast("long")).cast("string").alias("sink_thread"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = (cdc.change_entries(batch).where("entry_type = 'ROWDATA' AND execute_time IS NOT NULL")
                .select(F.window(F.timestamp_millis("execute_time"), size).end.alias("time_window_end"), F.col("table").alias("table_name"),
                        F.lit(1).alias("update_times"), F.lit(str(batch_id)).alias("sink_thread")))
        table.merge(add_up(rows), add_up, batch_id)

    writer = (decoded_messages(records).dropDuplicates(["message_id"]).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return (writer.trigger(availableNow=True) if available_now else writer).start()

"""Per-editor byte messages published to an output topic, or to files standing in for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import tuple_line


def editor_message_stream(edits: DataFrame, size: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Finished windows of net bytes per editor as a ``value`` column ('(editor,sum)')."""
    w = (edits.withWatermark("arrival_time", delay)
              .groupBy("editor", F.window("arrival_time", size).alias("w"))
              .agg(F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("bigint").alias("byte_sum")))
    return w.select(tuple_line(F.col("editor"), F.col("byte_sum")).alias("value"))


def start_topic_sink(messages: DataFrame, checkpoint: str, topic: str | None = None,
                     servers: str | None = None, path: str | None = None, available_now: bool = True):
    """Publish ``value`` rows with no key: to Kafka when ``servers`` is given, otherwise
    as JSON files under ``path``. Both sinks commit with the checkpoint, so a restarted
    query does not publish a window twice."""
    w = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if servers:
        w = w.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    else:
        w = w.format("json").option("path", path)
    return (w.trigger(availableNow=True) if available_now else w).start()

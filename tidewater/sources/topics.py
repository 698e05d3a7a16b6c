"""Message topics: Kafka when brokers are configured, otherwise folders of records with the
same columns (``key, value, partition, offset, timestamp``) standing in for a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType())])


def topic_source(spark: SparkSession, topic: str | None = None, servers: str | None = None,
                 path: str | None = None, streaming: bool = True,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Raw topic records. With ``servers`` this reads Kafka; otherwise the Parquet record
    files under ``path``."""
    if servers:
        reader = spark.readStream if streaming else spark.read
        return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
                .select("key", "value", "partition", "offset", "timestamp"))
    reader = spark.readStream.schema(RECORD_SCHEMA) if streaming else spark.read.schema(RECORD_SCHEMA)
    return reader.parquet(path)


def decode_json_values(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode JSON message values with a declared schema, keeping the topic coordinates.
    A value that does not parse becomes a row of nulls plus its raw text in ``_corrupt``."""
    text = F.col("value").cast("string")
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE"})
    return records.select("partition", "offset", "timestamp", parsed.alias("_m"),
                          text.alias("_raw")).select(
        "partition", "offset", "timestamp", "_m.*",
        F.when(F.col("_m").isNull(), F.col("_raw")).alias("_corrupt"))


def to_records(messages: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Shape rows for publishing: ``value`` (and optional ``key``) as UTF-8 text bytes."""
    def as_bytes(c: str):
        return F.encode(F.col(c).cast("string"), "UTF-8")

    key_col = as_bytes(key) if key else F.lit(None).cast("binary")
    return messages.select(key_col.alias("key"), as_bytes(value).alias("value"))

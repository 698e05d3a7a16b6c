"""Parquet table scans with declared schemas, and named-table registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Binding the schema up front means a file whose columns do not fit fails the scan
    instead of silently changing types, and column pruning and filter pushdown still
    reach the Parquet reader.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_table(df: DataFrame, name: str, fields: list[str] | None = None,
                   rowtime: str | None = None, watermark_delay: str | None = None) -> DataFrame:
    """Expose a DataFrame as a named table, optionally with an event-time attribute.

    ``fields`` picks and orders the columns. ``rowtime`` names the event-time column; on a
    stream it gets a watermark of ``watermark_delay`` so windowed SQL over the view can
    finalise results.
    """
    out = df.select(*fields) if fields else df
    if rowtime is not None and out.isStreaming:
        out = out.withWatermark(rowtime, watermark_delay or "0 seconds")
    out.createOrReplaceTempView(name)
    return out


def spread_rows(df: DataFrame, per_slot: int = 2) -> DataFrame:
    """Round-robin rows over ``per_slot`` partitions per task slot when the scan produced
    fewer, so CPU-heavy row work (tokenising, parsing, Python batches) uses every core.

    A large input already arrives in many splits and is returned unchanged: the extra
    shuffle is only paid when there are too few splits to keep the cluster busy.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_slot
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def create_sink_table(spark: SparkSession, name: str, ddl: str, location: str | None = None) -> None:
    """Declare a result table with fixed column names and types (Parquet storage)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{where}")


def table_insert_into(df: DataFrame, name: str) -> None:
    """Append rows to a registered table by column position; the table's declared types
    apply, and a column that cannot be stored fails the write."""
    df.write.insertInto(name)


def stream_into_table(df: DataFrame, name: str, checkpoint: str, available_now: bool = True):
    """Append a stream's rows to a registered table, exactly once per micro-batch."""
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).toTable(name)

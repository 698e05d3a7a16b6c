"""Event time, watermarks and late data as table operations.

A streaming watermark trails the largest event time seen so far. In batch the same rule is
a running maximum over arrival order, which lets jobs label rather than silently drop
rows that a stream would have found late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordering


def ascending_time(df: DataFrame, value: str, unit: str = "seconds", name: str = "event_time") -> DataFrame:
    """Event time from an epoch field (``seconds`` or ``millis``)."""
    conv = F.timestamp_seconds if unit == "seconds" else F.timestamp_millis
    return df.withColumn(name, conv(F.col(value)))


def watermark_column(df: DataFrame, ts: str, order: Sequence[Column], bucket: Column,
                     delay_micros: int, name: str = "watermark",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Watermark per row: largest ``ts`` among rows strictly earlier in ``order`` minus
    ``delay_micros``; null for the first row (of each key, when ``keys`` are given)."""
    out = ordering.running_agg(df, list(keys), order, bucket, F.unix_micros(F.col(ts)), "max",
                               "_mx", inclusive=False)
    return out.withColumn(name, F.timestamp_micros(F.col("_mx") - F.lit(delay_micros))).drop("_mx")


def late_labels(df: DataFrame, ts: str, order: Sequence[Column], arrival: Column, size: str,
                delay_seconds: int) -> DataFrame:
    """Adds ``watermark``, ``window_end`` and ``is_late``.

    A row is late when its tumbling window of ``size`` had already ended at the watermark
    (largest earlier event time minus the delay) when it arrived.
    """
    bucket = ordering.quantile_bucket(df, arrival)
    out = watermark_column(df, ts, order, bucket, delay_seconds * 1_000_000)
    out = out.withColumn("window_end", F.window(F.col(ts), size).end)
    return out.withColumn("is_late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def split_late(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route labelled rows into ``(on_time, late)`` outputs instead of dropping late ones."""
    return labelled.where(~F.col("is_late")), labelled.where(F.col("is_late"))


def arrival_cutoff(df: DataFrame, ts: str, arrival: str, size: str, lag: str) -> DataFrame:
    """Keep rows that arrived before their tumbling window's end plus ``lag``.

    This is a wall-clock watermark replayed from a stored arrival time: a window is
    closed ``lag`` after its end, and rows arriving later are not counted.
    """
    end = F.window(F.col(ts), size).end
    return df.where(F.col(arrival) < end + F.expr(f"INTERVAL {lag}"))


def processing_time_stamp(df: DataFrame, arrival: str | None = None, name: str = "processing_time") -> DataFrame:
    """Processing time as a column: the stored arrival time when there is one (so replays
    give the same windows), otherwise the query's current time (fixed per micro-batch)."""
    return df.withColumn(name, F.col(arrival) if arrival else F.current_timestamp())

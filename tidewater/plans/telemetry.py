"""Car telemetry jobs over ``telemetry_lines``: line parsing with quarantine, and the
distance-triggered top speed per car."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import triggers
from tidewater.sources.tables import read_table, spread_rows

# '(car,speed,distance,time)': int, int, decimal number, bigint; nothing else, no spaces.
LINE_PATTERN = r"^\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+)\)\z"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed fields of every line, with ``error`` null, 'malformed' or 'null'.

    A field that matches the pattern but overflows its type also counts as malformed.
    """
    line = F.col(line_col)
    ok = line.rlike(LINE_PATTERN)
    car = F.regexp_extract(line, LINE_PATTERN, 1).try_cast("int")
    speed = F.regexp_extract(line, LINE_PATTERN, 2).try_cast("int")
    dist = F.regexp_extract(line, LINE_PATTERN, 3).try_cast("double")
    t = F.regexp_extract(line, LINE_PATTERN, 4).try_cast("bigint")
    good = ok & car.isNotNull() & speed.isNotNull() & dist.isNotNull() & t.isNotNull()
    return lines.select(
        "*",
        F.when(good, car).alias("car_id"), F.when(good, speed).alias("speed"),
        F.when(good, dist).alias("distance"), F.when(good, t).alias("time_ms"),
        F.when(line.isNull(), F.lit("null")).when(~good, F.lit("malformed")).alias("error"))


def split_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed_rows, quarantined_rows)``: bad lines keep their reason instead of failing."""
    return parsed.where(F.col("error").isNull()), parsed.where(F.col("error").isNotNull())


def telemetry_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry fields per line, malformed lines flagged."""
    return parse_lines(spread_rows(read_table(spark, data_dir, "telemetry_lines"))).select(
        "line_id", "car_id", "speed", "distance", "time_ms", "error")


TELEMETRY_LINE_PARSE_SQL = r"""
WITH p AS (SELECT line_id, line,
       regexp_matches(line, '^\((-?[0-9]+),(-?[0-9]+),(-?[0-9]+(\.[0-9]+)?),(-?[0-9]+)\)$') AS ok
  FROM telemetry_lines)
SELECT line_id,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '^\((-?[0-9]+),', 1) AS INTEGER) END AS car_id,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '^\(-?[0-9]+,(-?[0-9]+),', 1) AS INTEGER) END AS speed,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, '^\(-?[0-9]+,-?[0-9]+,(-?[0-9]+(\.[0-9]+)?),', 1) AS DOUBLE) END AS distance,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(line, ',(-?[0-9]+)\)$', 1) AS BIGINT) END AS time_ms,
  CASE WHEN line IS NULL THEN 'null' WHEN NOT ok THEN 'malformed' END AS error
FROM p
"""


TRIGGER_METRES = 50.0
KEEP_MS = 10_000
# Largest per-car row count handled by one ordered scan per car; above it the chunked
# parallel form is used.
SEQUENTIAL_LIMIT = 2_000_000


def _best(recent: deque, t: int):
    while recent and recent[0][0] <= t - KEEP_MS:
        recent.popleft()
    return max(recent, key=lambda x: (x[2], -x[0], -x[1]))


def _top_speed_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Rows sorted by (car_id, time_ms, line_id). A firing at time t is reported once all
    # rows with time t are in, since they all belong to its (t - 10 s, t] window.
    car, anchor, recent, pending = None, None, deque(), []
    names = ["car_id", "fire_time_ms", "speed", "distance", "time_ms"]

    def flush(out):
        if pending:
            t = pending[0]
            b = _best(recent, t)
            out.extend((car, t, b[2], b[3], b[0]) for _ in pending[1:])
            pending.clear()

    for pdf in batches:
        out: list = []
        for c, t, lid, speed, d in zip(pdf["car_id"].tolist(), pdf["time_ms"].tolist(), pdf["line_id"].tolist(),
                                       pdf["speed"].tolist(), pdf["distance"].tolist()):
            if c != car:
                flush(out)
                car, anchor, recent = c, None, deque()
            elif pending and t != pending[0]:
                flush(out)
            recent.append((t, lid, speed, d))
            if anchor is None:
                anchor = d
                continue
            if d - anchor > TRIGGER_METRES:
                anchor = d
                if not pending:
                    pending.append(t)
                pending.append(lid)
        yield pd.DataFrame(out, columns=names)
    out = []
    flush(out)
    yield pd.DataFrame(out, columns=names)


def top_speed(parsed: DataFrame) -> DataFrame:
    """Per car, each time it has gone more than 50 m past the last trigger point, its
    fastest reading of the last 10 seconds.

    The trigger point depends on the previous firing. When every car fits one task, one
    ordered scan per car finds firings and fastest readings together. A car above
    ``SEQUENTIAL_LIMIT`` rows switches to ``triggers.firing_rows`` (chunked, parallel
    within the car) joined with a bucketed range window for the fastest reading.
    """
    # Used by the size probe and the scans; kept once rather than re-parsed per branch
    # (a lost block is recomputed from lineage).
    rows = parsed.select("line_id", "car_id", "speed", "distance", "time_ms").persist(
        StorageLevel.MEMORY_AND_DISK)
    largest = rows.groupBy("car_id").count().agg(F.max("count")).first()[0] or 0
    if largest <= SEQUENTIAL_LIMIT:
        return (rows.repartition("car_id").sortWithinPartitions("car_id", "time_ms", "line_id")
                    .mapInPandas(_top_speed_scan,
                                 "car_id int, fire_time_ms bigint, speed int, distance double, time_ms bigint"))
    return top_speed_parallel(rows)


def top_speed_parallel(rows: DataFrame) -> DataFrame:
    """The chunked form of ``top_speed``, for cars too large for one task."""
    fires = triggers.firing_rows(rows, "car_id", "time_ms", TRIGGER_METRES, sequential_limit=0)
    best = triggers.fastest_recent(rows, "car_id", "time_ms", KEEP_MS)
    return best.join(fires, ["car_id", "line_id"]).select(
        "car_id", F.col("time_ms").alias("fire_time_ms"), F.col("_best.speed").alias("speed"),
        F.col("_best.distance").alias("distance"), F.col("_best._t").alias("time_ms"))


def top_speed_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-triggered fastest reading per car."""
    parsed = parse_lines(read_table(spark, data_dir, "telemetry_lines")).where(F.col("error").isNull())
    # Repeated line text counts once, under its smallest line_id.
    first = parsed.groupBy("line").agg(F.min("line_id").alias("line_id"))
    return top_speed(parsed.join(first, ["line", "line_id"], "left_semi"))

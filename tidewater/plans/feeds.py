"""Two-feed window join (grades and salaries) and meter usage deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import joins, windows
from tidewater.sources.tables import read_table


def grade_salary_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grade and salary of the same name arriving in the same 5-second window."""
    grades = read_table(spark, data_dir, "grade_feed")
    salaries = read_table(spark, data_dir, "salary_feed")
    joined = joins.tumbling_window_join(grades.select("name", "grade", "arrival_time"),
                                        salaries.select("name", "salary",
                                                        F.col("arrival_time").alias("s_arrival")),
                                        ["name"], "arrival_time", "s_arrival", "5 seconds")
    return joined.select("name", "grade", "salary", "window_end")


GRADE_SALARY_WINDOW_JOIN_SQL = """
SELECT g.name, g.grade, s.salary,
       make_timestamp((CAST(floor(epoch_us(g.arrival_time) / 5000000.0) AS BIGINT) + 1) * 5000000) AS window_end
FROM grade_feed g JOIN salary_feed s ON g.name = s.name
 AND floor(epoch_us(g.arrival_time) / 5000000.0) = floor(epoch_us(s.arrival_time) / 5000000.0)
"""


def usage_deltas(readings: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per meter and window: the largest reading and its rise over the meter's previous
    non-empty window (from 0 for the first).

    The window maxima are a partial aggregate; the delta is a ``lag`` over the (much
    smaller) table of one row per meter and window.
    """
    maxima = windows.tumbling_agg(readings.where(F.col("reading").isNotNull()), ["meter_id"],
                                  "reading_time", size, [F.max("reading").alias("max_reading")])
    prev = F.lag("max_reading", 1, 0).over(Window.partitionBy("meter_id").orderBy("window_start"))
    return maxima.select("meter_id", "window_start", "window_end", "max_reading",
                         (F.col("max_reading") - prev).alias("delta"))


def meter_usage_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage per meter from cumulative readings."""
    return usage_deltas(read_table(spark, data_dir, "meter_readings"))


METER_USAGE_DELTA_SQL = """
WITH m AS (SELECT meter_id, CAST(floor(epoch_us(reading_time) / 3600000000.0) AS BIGINT) AS h, max(reading) AS mx
           FROM meter_readings WHERE reading IS NOT NULL GROUP BY ALL)
SELECT meter_id, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       mx AS max_reading, mx - coalesce(lag(mx) OVER (PARTITION BY meter_id ORDER BY h), 0) AS delta
FROM m
"""

"""Page-edit jobs over ``page_edits``: bytes per editor in processing-time windows (as
messages), the sliding load-test sum, hourly page stats, their daily roll-up, per-minute
concatenations and re-timestamped re-windowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import tuple_line
from tidewater.operators import windows
from tidewater.sources.tables import read_table


def editor_byte_messages(edits: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Net bytes per editor per tumbling window of arrival time, folded from 0, with the
    '(editor,sum)' message to publish."""
    w = windows.tumbling_agg(edits, ["editor"], "arrival_time", size,
                             [F.coalesce(F.sum("byte_diff"), F.lit(0)).cast("bigint").alias("byte_sum")])
    return w.select("editor", "window_end", "byte_sum",
                    tuple_line(F.col("editor"), F.col("byte_sum")).alias("message"))


def edit_bytes_per_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net bytes changed per editor in 5-second processing-time windows."""
    return editor_byte_messages(read_table(spark, data_dir, "page_edits"))


EDIT_BYTES_PER_EDITOR_SQL = """
WITH w AS (SELECT editor, (CAST(floor(epoch_us(arrival_time) / 5000000.0) AS BIGINT) + 1) * 5000000 AS we,
                  coalesce(sum(byte_diff), 0)::BIGINT AS byte_sum FROM page_edits GROUP BY ALL)
SELECT editor, make_timestamp(we) AS window_end, byte_sum, '(' || editor || ',' || byte_sum || ')' AS message FROM w
"""


def editor_sliding_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor, bytes and edits over 2.5-second windows sliding by 0.5 seconds. Edits are added up by
    half seconds first, and only those sums are copied into the windows."""
    slices = windows.tumbling_agg(read_table(spark, data_dir, "page_edits"), ["editor"], "arrival_time", "500 milliseconds",
                                  [F.sum("byte_diff").alias("bytes"), F.count(F.lit(1)).alias("edits")])
    w = windows.sliding_agg(slices, ["editor"], "window_start", "2500 milliseconds", "500 milliseconds",
                            [F.sum("bytes").cast("bigint").alias("byte_sum"), F.sum("edits").alias("edit_count")])
    return w.select("editor", "window_end", "byte_sum", "edit_count")


EDITOR_SLIDING_BYTES_SQL = """
SELECT editor, make_timestamp((CAST(floor(epoch_us(arrival_time) / 500000.0) AS BIGINT) + n) * 500000) AS window_end,
       sum(byte_diff)::BIGINT AS byte_sum, count(*) AS edit_count
FROM page_edits, range(1, 6) AS r(n) GROUP BY ALL
"""


def hourly_page_stats(edits: DataFrame) -> DataFrame:
    """Per page and hour of edit time: bytes (null if all null), edits and the editor of
    the hour's first edit (smallest edit_id)."""
    w = windows.tumbling_agg(edits, ["page_title"], "edit_time", "1 hour",
                             [F.sum("byte_diff").cast("bigint").alias("byte_sum"),
                              F.count(F.lit(1)).alias("edit_count"),
                              F.min_by("editor", "edit_id").alias("first_editor")])
    return w.select("page_title", "window_start", "window_end", "byte_sum", "edit_count", "first_editor")


def page_hourly_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, bytes changed and edits per hour, with the hour's first editor."""
    return hourly_page_stats(read_table(spark, data_dir, "page_edits"))


PAGE_HOURLY_BYTES_SQL = """
WITH e AS (SELECT *, CAST(floor(epoch_us(edit_time) / 3600000000.0) AS BIGINT) AS h FROM page_edits)
SELECT page_title, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       sum(byte_diff)::BIGINT AS byte_sum, count(*) AS edit_count, arg_min(editor, edit_id) AS first_editor
FROM e GROUP BY page_title, h
"""


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Hourly page results rolled up into UTC days (a window over window results)."""
    w = windows.window_over_windows(hourly, ["page_title"], "window_start", "1 day",
                                    [F.sum("byte_sum").alias("byte_sum"),
                                     F.sum("edit_count").alias("edit_count")])
    return w.select("page_title", F.col("window_start").alias("day_start"), "byte_sum", "edit_count")


def page_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-page totals from the hourly results."""
    return daily_rollup(page_hourly_bytes(spark, data_dir))


PAGE_DAILY_ROLLUP_SQL = """
SELECT page_title, make_timestamp(CAST(floor(epoch_us(edit_time) / 86400000000.0) AS BIGINT) * 86400000000) AS day_start,
       sum(byte_diff)::BIGINT AS byte_sum, count(*) AS edit_count
FROM page_edits GROUP BY ALL
"""


def page_window_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and minute, '(editor,edit_id);' pieces in edit_id order."""
    edits = read_table(spark, data_dir, "page_edits")
    piece = F.concat(tuple_line(F.col("editor"), F.col("edit_id")), F.lit(";"))
    w = windows.concat_in_window(edits, ["page_title"], "edit_time", "1 minute", "edit_id", piece)
    return w.select("page_title", "window_end", "joined")


PAGE_WINDOW_CONCAT_SQL = """
SELECT page_title, make_timestamp((CAST(floor(epoch_us(edit_time) / 60000000.0) AS BIGINT) + 1) * 60000000) AS window_end,
       string_agg('(' || editor || ',' || edit_id || ');', '' ORDER BY edit_id) AS joined
FROM page_edits GROUP BY ALL
"""


def retimestamp_rewindow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-page results re-timed by their window end (the moment each result is
    complete) and re-windowed into 6-hour totals across pages: bytes, edits and the
    number of page-hours that reported."""
    hourly = page_hourly_bytes(spark, data_dir).withColumn(
        "result_time", F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"))
    w = windows.tumbling_agg(hourly, None, "result_time", "6 hours",
                             [F.sum("byte_sum").alias("byte_sum"), F.sum("edit_count").alias("edit_count"),
                              F.count(F.lit(1)).alias("page_hours")])
    return w.select("window_start", "window_end", "byte_sum", "edit_count", "page_hours")


RETIMESTAMP_REWINDOW_SQL = """
WITH h AS (SELECT page_title, CAST(floor(epoch_us(edit_time) / 3600000000.0) AS BIGINT) AS h,
                  sum(byte_diff) AS b, count(*) AS c FROM page_edits GROUP BY ALL),
s AS (SELECT CAST(floor(((h + 1) * 3600000000 - 1000) / 21600000000.0) AS BIGINT) AS k, b, c FROM h)
SELECT make_timestamp(k * 21600000000) AS window_start, make_timestamp((k + 1) * 21600000000) AS window_end,
       sum(b)::BIGINT AS byte_sum, sum(c)::BIGINT AS edit_count, count(*) AS page_hours FROM s GROUP BY k
"""

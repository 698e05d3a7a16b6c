"""Colour/shape jobs over ``shape_lines``: enumeration checks with reasons, and running
counts per colour and per shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import tuple_line
from tidewater.operators import aggregates, ordering
from tidewater.sources.tables import read_table

# Allowed values, compared exactly.
COLORS = ("green", "red", "yellow", "grey")
SHAPES = ("triangle", "rectangle", "pentagon", "trapezoid", "circle")


def validate_enum_lines(lines: DataFrame, fields: list[tuple[str, tuple[str, ...]]],
                        line_col: str = "line", sep: str = ",") -> DataFrame:
    """Split delimited lines into named fields checked against allowed values.

    Trailing empty fields are dropped before counting. ``reason`` is 'empty' (null or
    empty line), 'field_count' (not exactly one field per name), or 'bad_<name>' for the
    first field outside its allowed values; comparison is exact. Valid rows carry the
    field values, invalid rows nulls and the reason.
    """
    line = F.col(line_col)
    body = F.regexp_replace(line, f"{sep}+\\z", "")
    parts = F.split(body, sep, -1)
    n = F.when(body == "", 0).otherwise(F.size(parts))
    reason = F.when(line.isNull() | (line == ""), "empty").when(n != len(fields), "field_count")
    for i, (name, allowed) in enumerate(fields):
        reason = reason.when(~parts[i].isin(*allowed), f"bad_{name}")
    return lines.select("*", *[F.when(reason.isNull(), parts[i]).alias(name) for i, (name, _) in enumerate(fields)],
                        reason.alias("reason"))


def validate_lines(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """'color,shape' lines checked against the colour and shape enumerations."""
    return validate_enum_lines(lines, [("color", COLORS), ("shape", SHAPES)], line_col, sep)


def shape_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed colour and shape per line, or the reason the line is invalid."""
    return validate_lines(read_table(spark, data_dir, "shape_lines")).select(
        "line_id", "color", "shape", "reason")


_VALIDATED_CTE = """
f AS (SELECT line_id, line, regexp_replace(line, ',+$', '') AS body FROM shape_lines),
s AS (SELECT line_id, line, CASE WHEN body = '' THEN [] ELSE string_split(body, ',') END AS parts FROM f),
r AS (SELECT line_id, parts,
        CASE WHEN line IS NULL OR line = '' THEN 'empty'
             WHEN len(parts) <> 2 THEN 'field_count'
             WHEN parts[1] NOT IN ('green', 'red', 'yellow', 'grey') THEN 'bad_color'
             WHEN parts[2] NOT IN ('triangle', 'rectangle', 'pentagon', 'trapezoid', 'circle') THEN 'bad_shape'
        END AS reason FROM s)"""

SHAPE_LINE_VALIDATION_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT line_id, CASE WHEN reason IS NULL THEN parts[1] END AS color,
       CASE WHEN reason IS NULL THEN parts[2] END AS shape, reason FROM r
"""


def dimension_running_counts(valid: DataFrame, order: str = "line_id") -> DataFrame:
    """Two rows per valid line, ``dim`` 'color' and 'shape', with the running count of its
    value in ``order``. Few distinct values carry all rows, so the count runs in ordered
    buckets of ``order`` rather than one task per value."""
    long = valid.select(order, F.explode(F.array(
        F.struct(F.lit("color").alias("dim"), F.col("color").alias("value")),
        F.struct(F.lit("shape").alias("dim"), F.col("shape").alias("value")))).alias("_d")
    ).select(order, "_d.dim", "_d.value")
    return aggregates.running_keyed_count(long, ["dim", "value"], [F.col(order)],
                                          ordering.quantile_bucket(long, F.col(order)),
                                          "running_count")


def write_dimension_counts(counts: DataFrame, path: str) -> None:
    """One text output per dimension (``dim=color/``, ``dim=shape/``), one '(value,count)'
    line per row."""
    (counts.select("dim", tuple_line(F.col("value"), F.col("running_count")).alias("value"))
           .write.mode("overwrite").partitionBy("dim").text(path))


def color_shape_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per colour and per shape over valid lines in line order."""
    v = validate_lines(read_table(spark, data_dir, "shape_lines")).where(F.col("reason").isNull())
    return dimension_running_counts(v).select("line_id", "dim", "value", "running_count")


COLOR_SHAPE_RUNNING_COUNTS_SQL = f"""
WITH {_VALIDATED_CTE},
v AS (SELECT line_id, parts[1] AS color, parts[2] AS shape FROM r WHERE reason IS NULL),
l AS (SELECT line_id, 'color' AS dim, color AS value FROM v UNION ALL SELECT line_id, 'shape', shape FROM v)
SELECT line_id, dim, value, row_number() OVER (PARTITION BY dim, value ORDER BY line_id) AS running_count FROM l
"""

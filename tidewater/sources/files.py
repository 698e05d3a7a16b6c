"""Text and CSV files: scans with declared schemas and line-oriented sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import csv_line, tuple_line

# Keep values exactly as written: no trimming, empty field means null.
_CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row (``value``) per line of the text files under ``path``."""
    return (spark.readStream if streaming else spark.read).text(path)


def csv_typed_scan(spark: SparkSession, path: str, schema: T.StructType,
                   streaming: bool = False) -> DataFrame:
    """Headerless CSV bound to ``schema`` by position; any line that does not fit fails
    the read (``FAILFAST``). Nothing is inferred, trimmed or re-cased."""
    reader = (spark.readStream if streaming else spark.read).schema(schema).options(
        mode="FAILFAST", **_CSV_OPTIONS)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rows as headerless CSV; nulls and empty strings become empty fields."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def text_sink(df: DataFrame, path: str, style: str = "csv", cols: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """One line per row, formatted 'a,b' (``style='csv'``) or '(a,b)' (``'tuple'``)."""
    cols = cols or df.columns
    fmt = csv_line if style == "csv" else tuple_line
    line: Column = fmt(*[F.col(c) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_outputs(df: DataFrame, column: str, values: Sequence[str], path: str) -> dict[str, DataFrame]:
    """Write the rows of each of ``values`` of ``column`` to a folder of their own in one pass, and return them."""
    df.write.partitionBy(column).parquet(path)
    return {v: df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(column) == v) for v in values}

"""Raw lines that fail validation, kept apart with their text and reason so that they can be repaired."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.shapes import validate_lines
from tidewater.plans.telemetry import parse_lines
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table


def write_apart(checked: DataFrame, reason: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows once, into ``rejected=false`` and ``rejected=true`` below ``path``, and
    return ``(accepted, rejected)`` as read from there. A row is rejected if it has a ``reason``."""
    flagged = checked.withColumn("rejected", F.col(reason).isNotNull())
    flagged.write.partitionBy("rejected").parquet(path)
    written = checked.sparkSession.read.schema(flagged.schema).parquet(path)
    return written.where("NOT rejected").drop("rejected"), written.where("rejected").drop("rejected")


def rejected_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry and shape line that fails validation: its feed, id, unchanged text and reason.

    Accepted and rejected lines are written to a new folder below the checkpoint folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/checked-lines/{uuid.uuid4().hex}"
    telemetry = parse_lines(read_table(spark, data_dir, "telemetry_lines").select("line_id", "line"))
    shapes = validate_lines(read_table(spark, data_dir, "shape_lines").select("line_id", "line"))
    _, bad_telemetry = write_apart(telemetry.withColumnRenamed("error", "reason"), "reason", f"{folder}/telemetry")
    _, bad_shapes = write_apart(shapes, "reason", f"{folder}/shape")
    return bad_telemetry.select(F.lit("telemetry").alias("feed"), "line_id", "line", "reason").unionByName(
        bad_shapes.select(F.lit("shape").alias("feed"), "line_id", "line", "reason"))

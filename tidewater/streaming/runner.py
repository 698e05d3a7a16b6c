"""Helpers to start, drain and locate streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import checkpoint_root
from tidewater.sources.schemas import SCHEMAS
from tidewater.sources.tables import table_path


def query_dir(spark: SparkSession, name: str, kind: str) -> str:
    """``<checkpoint root>/streams/<name>/<kind>``: where a query keeps its checkpoint
    (``kind='checkpoint'``) or its file output (``kind='output'``)."""
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{name}/{kind}"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``<data_dir>/<name>.parquet`` or, when that
    is a folder of files, each file as it appears."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return folder_stream(spark, table_path(data_dir, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def folder_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file in ``path`` (one table's files) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait, however long it takes, for an ``availableNow`` query to finish, and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

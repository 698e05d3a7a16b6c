"""What a stream keeps between micro-batches: notes and keyed tables in its own folder.

Everything is written under the number of its batch and read from the batches before it. So a
batch that runs again after a failure starts from the same state and replaces its own files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file wherever Spark can write."""
    files, target = _hadoop_path(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(json.dumps(note).encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    files, source = _hadoop_path(spark, path)
    return json.loads(spark.read.text(path, wholetext=True).first()[0]) if files.exists(source) else None


def last_batch(spark: SparkSession, folder: str) -> int:
    """The greatest number among the notes in ``folder``; -1 without any."""
    files, source = _hadoop_path(spark, folder)
    return max((int(f.getPath().getName()) for f in files.listStatus(source)), default=-1) if files.exists(source) else -1


class KeyedTable:
    """A table with one row a key that a stream changes batch by batch.

    Rows lie in ``buckets`` by a hash of their key, and a batch writes anew only the buckets in
    which it changes something. A note for each batch names the newest files of every bucket."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def _note(self, batch_id: int) -> str:
        return f"{self.root}/versions/{batch_id}"

    def _rows(self, versions: dict[str, int], only: Sequence[int] | None = None) -> DataFrame | None:
        paths = [f"{self.root}/rows/stored_batch={batch}/stored_bucket={bucket}" for bucket, batch in versions.items()
                 if only is None or int(bucket) in only]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/rows").parquet(*paths).drop("stored_batch", "stored_bucket")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as the batches before ``before`` left it, or all; None if no batch ever ended."""
        newest = last_batch(self.spark, f"{self.root}/versions") if before is None else before - 1
        note = read_note(self.spark, self._note(newest))
        if note and not note["buckets"]:
            return self.spark.createDataFrame([], T.StructType.fromJson(note["schema"]))
        return self._rows(note["buckets"]) if note else None

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Store ``combine(stored rows and changes)``, which returns one row a key with the same columns.
        Batches come with consecutive numbers, each with its changes, be they none."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        versions = (read_note(self.spark, self._note(batch_id - 1)) or {"buckets": {}})["buckets"]
        changes = changes.persist()
        try:
            touched = [r[0] for r in changes.select(bucket).distinct().collect()]
            if touched:
                stored = self._rows(versions, touched)
                rows = combine(changes if stored is None else stored.unionByName(changes))
                (rows.withColumn("stored_bucket", bucket).repartition("stored_bucket").write.mode("overwrite").partitionBy("stored_bucket")
                 .parquet(f"{self.root}/rows/stored_batch={batch_id}"))
            versions |= {str(b): batch_id for b in touched}
            write_note(self.spark, self._note(batch_id), {"buckets": versions, "schema": changes.schema.jsonValue()})
        finally:
            changes.unpersist()


class History:
    """All rows that a stream has stored, by a hash of ``key``, so that a batch reads only the buckets it asks for."""

    def __init__(self, root: str, key: str, buckets: int = 32):
        self.root, self.bucket = root.rstrip("/"), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("bucket", self.bucket)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batch={batch_id}")

    def read(self, like: DataFrame, batch_id: int, asked: Sequence[DataFrame]) -> DataFrame:
        """Rows of the batches up to ``batch_id`` for the keys in ``asked``, with their batch's number as
        ``batch``. ``like`` has the columns that were stored."""
        buckets = {r[0] for rows in asked for r in rows.select(self.bucket).distinct().collect()}
        schema = like.withColumn("bucket", F.lit(0)).withColumn("batch", F.lit(0)).schema
        rows = like.sparkSession.read.schema(schema).parquet(self.root)
        return rows.where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).drop("bucket")

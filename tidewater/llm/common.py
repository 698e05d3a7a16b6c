"""Helpers the corpus operators share: lineage cuts, text batches and keyed array shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: A word is a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def partitions(spark: SparkSession) -> int:
    """How many parts to cut a shuffle into: the session's setting for the size of its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors reach. A session must name one."""
    return checkpoint_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where it survives lost
    executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component, x as double. One that doesn't fit 64 bits fails the job."""
    whole = lambda x: F.floor(x.cast("double") * scale)
    return F.transform(vector, lambda x: F.when(F.abs(x.cast("double") * scale) < 2.0 ** 63, whole(x)).otherwise(
        F.raise_error(F.lit("a vector component is too large for an integer score")).cast("long")))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; bytes.split() cuts at exactly the characters WORD leaves out."""
    return text.encode().split() if text else []


def slices(batch: pa.RecordBatch, text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text, one row at least, so
    that the arrays made from a run stay small however long the texts are."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, its part of each column) for every bucket that occurs."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    for a, b in zip(cuts, cuts[1:]):
        yield int(bucket[a]), *(c[a:b] for c in columns)


def map_buckets(rows: DataFrame, count: int, schema: str,
                work: Callable[[dict[str, list]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Bring together the rows of each ``bucket`` (0 to ``count`` - 1), one bucket to a task, and
    run ``work`` on the lists of their other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns):
                if name != "bucket":
                    held.setdefault(name, []).extend(column.to_pylist())
        if held and any(held.values()):
            yield from work(held)

    return rows.repartitionById(count, "bucket").mapInArrow(run, schema)


def joined(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype=kind)

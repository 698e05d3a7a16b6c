"""Mirror of a changing source table, kept up to date from its change log batch by batch.

The latest change of a key wins, whatever order changes arrive in. A deleted row leaves a
tombstone, so that an older change that comes later can't bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.stored import KeyedTable

CHANGE_ORDER = ("es", "message_id", "entry_index", "row_index")


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The last change of each key; rows with a null key are left out."""
    columns = [c for c in changes.columns if c != key]
    last = changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*CHANGE_ORDER)).alias("last"))
    return last.select(key, "last.*").select(*changes.columns)


def start_mirror(typed_changes: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of typed change rows (see ``operators.cdc.typed_table``) into ``table``, which has
    one key. Reading changes again alters nothing."""
    key, = table.keys

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_changes(batch, key), lambda rows: latest_changes(rows, key), batch_id)

    writer = typed_changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def mirrored_rows(table: KeyedTable) -> DataFrame:
    """The mirror with its tombstones: the typed columns (null once deleted), ``is_deleted`` and ``last_execute_time``."""
    key, = table.keys
    rows, deleted = table.read(), F.col("type") == "DELETE"
    values = [F.when(~deleted, F.col(c)).alias(c) for c in rows.columns if c not in (key, "type", "cast_errors", *CHANGE_ORDER)]
    return rows.select(key, *values, deleted.alias("is_deleted"), F.col("es").alias("last_execute_time"))

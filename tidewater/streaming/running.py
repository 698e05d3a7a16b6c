"""Running totals per key over a stream, in order, carried from batch to batch in a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordering
from tidewater.streaming.ordered import OrderedStream, Stretch
from tidewater.streaming.stored import KeyedTable


def with_running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, carried: DataFrame | None) -> DataFrame:
    """``rows`` with ``total_before`` and ``total`` of their key, on top of the totals in ``carried`` (keys, carried).
    A total is null while all values so far are null."""
    rows = rows.withColumn("_value", value)
    found = ordering.running_aggs(rows, keys, [F.col(c) for c in order], ordering.quantile_bucket(rows, F.col(order[0])),
                                  {"total_before": (F.col("_value"), "sum", False), "total": (F.col("_value"), "sum", True)})
    if carried is None:
        return found.drop("_value")
    found = found.join(carried, list(keys), "left")
    for name in ("total_before", "total"):
        found = found.withColumn(name, F.coalesce(F.col(name) + F.col("carried"), name, "carried"))
    return found.drop("carried", "_value")


def changes_of_totals(totals: DataFrame, value: Column) -> DataFrame:
    """One row for each change: a row with a value withdraws the total before it, if there was one, and adds its
    own (``is_add``, ``total``)."""
    change = lambda is_add, total: F.struct(F.lit(is_add).alias("is_add"), F.col(total).alias("total"))
    both = F.when(F.col("total_before").isNull(), F.array(change(True, "total"))).otherwise(
        F.array(change(False, "total_before"), change(True, "total")))
    kept = [c for c in totals.columns if c not in ("total", "total_before")]
    return totals.where(value.isNotNull()).select(*kept, F.explode(both).alias("_c")).select(*kept, "_c.*")


def running_totals(root: str, position: Column, prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str], order: Sequence[str],
                   value: Column, publish: Callable[[DataFrame], DataFrame], delay: int = 0) -> OrderedStream:
    """A job that writes ``publish(rows with their running totals)`` to ``<root>/out``.

    ``prepare`` makes the rows to add up from those of the stream; keys must not be null. ``position`` is where
    a row of the stream stands (see ``OrderedStream``), and ``order`` sorts the prepared rows."""
    def work(rows: DataFrame, stretch: Stretch) -> None:
        table = KeyedTable(rows.sparkSession, f"{root}/totals", keys)
        rows = prepare(rows).persist()  # read four times
        try:
            totals = with_running_totals(rows, keys, order, value, table.read(before=stretch.batch_id))
            publish(totals).write.mode("overwrite").parquet(f"{root}/out/batch={stretch.batch_id}")
            add_up = lambda found: found.groupBy(*keys).agg(F.sum("carried").alias("carried"))
            table.merge(add_up(rows.withColumn("carried", value)), add_up, stretch.batch_id)
        finally:
            rows.unpersist()

    return OrderedStream(root, position, work, delay=delay)

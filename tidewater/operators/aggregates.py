"""Aggregations: global and grouped sums, distinct sums, running and re-keyed running sums,
chained counters, fan-out counts and count windows over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import ordering


def global_sum(df: DataFrame, col: str, name: str, scale: int | None = None,
               count_name: str | None = None) -> DataFrame:
    """One row: the sum of ``col`` over the whole table (and optionally the row count).

    With ``scale`` each value is first rounded half-up to that many fractional digits and
    summed as ``decimal(38, scale)``, so the total is exact. Each task sums its rows and
    only one partial per task reaches the final aggregate.
    """
    v = F.col(col)
    if scale is not None:
        v = F.round(v, scale).cast(f"decimal(38,{scale})")
    aggs = [F.sum(v).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.agg(*aggs)


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Sum per group (the final state of a continuously updated group sum)."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def group_sum_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Sum of the distinct values of ``col`` per group.

    Spark plans this as an aggregate on ``(keys, col)`` followed by a sum per group, so
    duplicates are dropped map-side before the shuffle.
    """
    return df.groupBy(*keys).agg(F.sum_distinct(col).alias(name))


def running_keyed_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        bucket: Column, name: str) -> DataFrame:
    """1-based position of each row among its key's rows along ``order``."""
    return ordering.running_agg(df, keys, order, bucket, F.lit(1), "count", name)


def rekeyed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        bucket: Column, col: str, name: str,
                        first_fields: dict[str, str]) -> DataFrame:
    """Running sum per key whose other fields stay those of the key's first row.

    Nulls add nothing and a key whose values so far are all null sums to 0. The first
    row's fields come from a per-key ``min_by`` aggregate joined back on the key.
    """
    running = ordering.running_agg(df, keys, order, bucket, F.col(col), "sum", name)
    running = running.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("double")))
    firsts = df.groupBy(*keys).agg(F.min_by(
        F.struct(*[F.col(src).alias(out) for out, src in first_fields.items()]),
        F.struct(*order)).alias("_first"))
    return running.join(firsts, list(keys)).select(
        "*", *[F.col(f"_first.{out}").alias(out) for out in first_fields]).drop("_first")


def count_window_global(df: DataFrame, order: Sequence[Column], bucket: Column, size: int,
                        col: str, first_fields: dict[str, str]) -> DataFrame:
    """Sums over consecutive groups of ``size`` rows in a global order.

    Rows are numbered over the whole table (bucketed, see ``ordering.global_index``);
    group ``n`` holds rows ``size*(n-1)+1`` to ``size*n``. An incomplete last group is not
    emitted. ``first_fields`` are taken from each group's first row.
    """
    indexed = ordering.global_index(df, order, bucket, "_idx")
    grouped = (indexed.withColumn("group_no", F.floor((F.col("_idx") - 1) / size) + 1)
                      .groupBy("group_no")
                      .agg(F.count(F.lit(1)).alias("_n"), F.sum(col).alias(f"{col}_sum"),
                           F.min_by(F.struct(*[F.col(src).alias(out)
                                               for out, src in first_fields.items()]),
                                    F.col("_idx")).alias("_first")))
    return (grouped.where(F.col("_n") == size)
                   .select(F.col("group_no").cast("bigint"), F.col(f"{col}_sum"),
                           *[F.col(f"_first.{out}").alias(out) for out in first_fields]))


def retract_changelog(updates: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      bucket: Column, value_cols: Sequence[str]) -> DataFrame:
    """Encode a table of successive values per key as a retract changelog.

    Each row after the first of its key yields a withdrawal of the key's previous values
    (``is_add`` false) followed by an addition of its own; the first row yields only the
    addition. ``change_in_order`` orders the pair. The previous row is a ``lag`` inside
    each (key, bucket) and, for a bucket's first row, the last row of the key's earlier
    buckets, so a heavy key is split over its buckets.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in value_cols])
    d = updates.withColumn("_b", bucket).withColumn("_p", payload)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = d.withColumn("_prev", F.lag("_p").over(w))
    last = d.groupBy(*keys, "_b").agg(F.max_by("_p", F.struct(*order)).alias("_last"))
    carry = last.withColumn("_carry", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).drop("_last")
    both = local.join(carry, [*keys, "_b"], "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    base = [c for c in updates.columns if c not in value_cols]
    change = F.when(F.col("_prev").isNull(), F.array(
        F.struct(F.lit(True).alias("is_add"), F.col("_p").alias("v"), F.lit(1).alias("change_in_order")))
    ).otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("_prev").alias("v"), F.lit(0).alias("change_in_order")),
        F.struct(F.lit(True).alias("is_add"), F.col("_p").alias("v"), F.lit(1).alias("change_in_order"))))
    out = both.select(*base, F.explode(change).alias("_c"))
    return out.select(*base, "_c.is_add", *[F.col(f"_c.v.{c}").alias(c) for c in value_cols],
                      "_c.change_in_order")


def count_window_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                     size: int, slide: int, col: str, name: str = "window_sum") -> DataFrame:
    """Count windows per key: on every ``slide``-th row of a key, the sum of ``col`` over
    its last ``size`` rows (fewer at the start). Keys with fewer than ``slide`` rows give
    nothing.

    Rows are numbered and prefix-summed per key in ordered buckets; the window sum at row
    ``n`` is ``S(n) - S(n - size)``, the second term fetched by an equi-join on
    ``(key, n - size)``, so no task holds a whole key. Sums of integer columns are exact.
    """
    keys = list(keys)
    numbered = ordering.running_aggs(df, keys, order, bucket, {
        "_n": (F.lit(1), "count", True), "_s": (F.col(col), "sum", True)})
    numbered = numbered.withColumn("_s", F.coalesce(F.col("_s"), F.lit(0)))
    fired = numbered.where(F.col("_n") % slide == 0)
    back = numbered.select(*keys, (F.col("_n") + size).alias("_n"), F.col("_s").alias("_s0"))
    out = fired.join(back, [*keys, "_n"], "left")
    return (out.withColumn(name, F.col("_s") - F.coalesce(F.col("_s0"), F.lit(0)))
               .withColumnRenamed("_n", "row_number").drop("_s", "_s0"))

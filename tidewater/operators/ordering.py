"""Order-dependent scans that stay parallel: global row numbers, running aggregates and
range frames over an order that is not partitioned by any key.

An unpartitioned window would pull every row into one task, and a running aggregate per
key would do the same for a key holding a large share of the rows. Instead rows are cut
into ordered buckets; each bucket is scanned on its own and starts from a carry computed
from the buckets before it. The carry tables have one row per bucket (or per key and
bucket), so they stay small however large the input grows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bucket_count(df: DataFrame) -> int:
    """Number of order buckets: a few per task slot."""
    return max(16, 4 * df.sparkSession.sparkContext.defaultParallelism)


def quantile_bucket(df: DataFrame, value: Column, n: int | None = None,
                    rel_err: float = 0.001) -> Column:
    """An expression giving each row an ordered bucket from approximate quantiles of
    ``value`` (numeric or timestamp). Equal values always share a bucket, and the bucket
    number never decreases as ``value`` grows. Only the ``n - 1`` boundaries reach the
    driver.

    A row's bucket is looked up, not searched: the range between the outer boundaries is cut into
    even cells, 16 a bucket, and a table names the bucket in which each cell starts. So the cost
    of a row doesn't depend on ``n``."""
    n = n or bucket_count(df)
    v = value.cast("double") if not _is_timestamp(df, value) else F.unix_micros(value).cast("double")
    probe = df.select(v.alias("_q")).where(F.col("_q").isNotNull())
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(probe.stat.approxQuantile("_q", probs, rel_err)))
    if not bounds:
        return F.lit(0)
    low, width = bounds[0], (bounds[-1] - bounds[0]) / (16 * n) or 1.0
    starts = [bisect_right(bounds, low + width * cell) for cell in range(16 * n + 1)]
    table = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<int>")  # folded to one constant
    cell = F.least(F.floor((v - low) / width), F.lit(16 * n)).cast("int")
    return F.when(v.isNull(), F.lit(-1)).when(v < low, F.lit(0)).otherwise(F.get(table, cell))


def _is_timestamp(df: DataFrame, value: Column) -> bool:
    dtype = df.select(value.alias("_t")).schema["_t"].dataType.simpleString()
    return dtype.startswith("timestamp")


def global_index(df: DataFrame, order: Sequence[Column], bucket: Column,
                 name: str = "idx") -> DataFrame:
    """Number rows 1, 2, 3, ... over the whole table in ``order``.

    ``bucket`` must never decrease along ``order`` (see ``quantile_bucket``). Rows are
    numbered inside their bucket and shifted by the row count of all earlier buckets.
    """
    d = df.withColumn("_b", bucket)
    local = d.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    offsets = (d.groupBy("_b").count()
                .withColumn("_off", F.coalesce(
                    F.sum("count").over(Window.orderBy("_b").rowsBetween(
                        Window.unboundedPreceding, -1)), F.lit(0)))
                .select("_b", "_off"))
    # One row per bucket: a bounded table, safe to replicate.
    out = local.join(F.broadcast(offsets), "_b")
    return out.withColumn(name, (F.col("_r") + F.col("_off")).cast("bigint")).drop("_b", "_r", "_off")


_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
_CARRY = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how in ("sum", "count"):
        merged = F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    elif how == "max":
        merged = F.greatest(local, carry)
    else:
        merged = F.least(local, carry)
    return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(merged)


def running_aggs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                 specs: dict[str, tuple[Column, str, bool]]) -> DataFrame:
    """Running aggregates per key along ``order``, computed in one bucketed pass.

    ``specs`` maps an output name to ``(value, how, inclusive)`` with ``how`` one of
    ``sum``, ``max``, ``min`` or ``count``; ``inclusive`` counts the row itself, otherwise
    only earlier rows count. The result is null when no row (with a non-null value)
    counts yet, 0 never stands in for "nothing" (coalesce where that is wanted).

    The scan is split by ``keys`` and ``bucket``: each bucket is aggregated on its own
    and then combined with the aggregate of the key's earlier buckets, taken from a table
    with one row per key and bucket. A key holding a third of the rows is therefore spread
    over as many tasks as it has buckets.
    """
    keys = list(keys)
    d = df.withColumn("_b", bucket)
    names = list(specs)
    for i, name in enumerate(names):
        d = d.withColumn(f"_v{i}", specs[name][0])
    local = d
    for i, name in enumerate(names):
        _, how, inclusive = specs[name]
        w_in = (Window.partitionBy(*keys, "_b").orderBy(*order)
                      .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        local = local.withColumn(f"_l{i}", _AGG[how](f"_v{i}").over(w_in))
    per_bucket = d.groupBy(*keys, "_b").agg(
        *[_AGG[specs[n][1]](f"_v{i}").alias(f"_t{i}") for i, n in enumerate(names)])
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", *[
        _CARRY[specs[n][1]](f"_t{i}").over(w_b).alias(f"_c{i}") for i, n in enumerate(names)])
    out = local.join(carry, [*keys, "_b"], "left")
    for i, name in enumerate(names):
        out = out.withColumn(name, _combine(specs[name][1], F.col(f"_l{i}"), F.col(f"_c{i}")))
    drop = ["_b"] + [f"_{p}{i}" for i in range(len(names)) for p in "vlc"]
    return out.drop(*drop)


def running_agg(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                value: Column, how: str, name: str, inclusive: bool = True) -> DataFrame:
    """One running aggregate; see ``running_aggs``."""
    return running_aggs(df, keys, order, bucket, {name: (value, how, inclusive)})


def following(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: Column, name: str) -> DataFrame:
    """``value`` of the key's next row along ``order``, as a struct ``name`` with the field ``value``. The struct is
    null for the last row of a key. Keys must not be null.

    The last row of a bucket takes the first row of the key's next bucket, from a table with one row per key and
    bucket, so a busy key is spread over its buckets."""
    keys, d = list(keys), df.withColumn("_b", bucket)
    row = F.struct(value.alias("value"))
    local = d.withColumn("_near", F.lead(row).over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    first = d.groupBy(*keys, "_b").agg(F.min_by(row, F.struct(*order)).alias("_first"))
    carry = first.select(*keys, "_b", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_far"))
    return local.join(carry, [*keys, "_b"]).withColumn(name, F.coalesce("_near", "_far")).drop("_b", "_near", "_far")


def range_frame_agg(df: DataFrame, ts: str, preceding_micros: int, aggs: dict[str, Column],
                    bucket_micros: int = 60_000_000) -> DataFrame:
    """For each row, aggregates over all rows with time in ``[t - preceding, t]``.

    There is no partition key, so rows are cut into fixed time buckets; each bucket also
    receives copies of the rows in the last ``preceding`` of the bucket before it, which
    are context only. ``aggs`` maps output names to aggregate columns applied over the
    frame. ``bucket_micros`` must be at least ``preceding_micros``.
    """
    assert bucket_micros >= preceding_micros
    t = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", t).withColumn("_bk", F.floor(F.col("_t") / bucket_micros))
    own = base.withColumn("_ctx", F.lit(False))
    ctx = (base.where(F.col("_t") - F.col("_bk") * bucket_micros
                      >= bucket_micros - preceding_micros)
               .withColumn("_bk", F.col("_bk") + 1).withColumn("_ctx", F.lit(True)))
    both = own.unionByName(ctx)
    w = Window.partitionBy("_bk").orderBy("_t").rangeBetween(-preceding_micros, 0)
    out = both
    for out_name, agg_col in aggs.items():
        out = out.withColumn(out_name, agg_col.over(w))
    return out.where(~F.col("_ctx")).drop("_t", "_bk", "_ctx")

"""Sequence patterns over an ordered stream of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import ordering


def next_n_within(df: DataFrame, order: Sequence[Column], bucket: Column, id_col: str,
                  ts_col: str, n: int, within_micros: int) -> DataFrame:
    """For each row ``e_i``: does ``e_i`` with the next ``n`` rows span less than ``within``?

    Rows are numbered along ``order`` (bucketed global numbering), and each row is copied
    to the ``n + 1`` starts whose candidate it belongs to, so every candidate is a group of
    at most ``n + 1`` rows. Result per start: ``start_id``, ``start_time``, ``status``
    (``match`` or ``timeout``), ``ids`` (all ``n + 1`` ids for a match; for a timeout the
    start and those of the next ``n - 1`` rows before ``start + within``), ``end_time``
    (time of the last row of a match) and ``timeout_time`` (start plus ``within``).
    Matches overlap: every row starts its own candidate.
    """
    indexed = ordering.global_index(df.select(id_col, ts_col), order, bucket, "_i")
    spread = indexed.select(
        F.col(id_col).alias("_id"), F.col(ts_col).alias("_ts"),
        F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_k"), "_i"
    ).withColumn("_start", F.col("_i") - F.col("_k")).where(F.col("_start") >= 1)
    grouped = spread.groupBy("_start").agg(
        F.array_sort(F.collect_list(F.struct("_k", "_id", "_ts"))).alias("_c"))
    first = F.col("_c")[0]
    last = F.col("_c")[n]
    within = F.expr(f"make_dt_interval(0, 0, 0, {within_micros / 1_000_000})")
    is_match = (F.size("_c") == n + 1) & (
        F.unix_micros(F.element_at("_c", -1)["_ts"]) - F.unix_micros(first["_ts"]) < within_micros)
    timeout_time = first["_ts"] + within
    partial = F.filter(F.slice("_c", 1, n), lambda e: e["_ts"] < timeout_time)
    return grouped.where(first["_k"] == 0).select(
        first["_id"].alias("start_id"), first["_ts"].alias("start_time"),
        F.when(is_match, F.lit("match")).otherwise(F.lit("timeout")).alias("status"),
        F.when(is_match, F.transform("_c", lambda e: e["_id"]))
         .otherwise(F.transform(partial, lambda e: e["_id"])).alias("ids"),
        F.when(is_match, last["_ts"]).alias("end_time"),
        F.when(~is_match, timeout_time).alias("timeout_time"))


def staged_sequences(df: DataFrame, keys: Sequence[str], ts_col: str, id_col: str, stages: Sequence[Column],
                     within_micros: int) -> DataFrame:
    """Sequences of consecutive rows of a key, the first of which meets ``stages[0]``, the next
    ``stages[1]`` and so on, in less than ``within_micros``.

    Every row that meets the first stage starts a sequence: (keys, start_id, outcome, outcome_time, ids). A
    'match' has a row for each stage and the time of the last. A 'timeout' has the rows that came in time, and the
    time at which it ran out. A sequence that a row in time breaks, as it doesn't meet its stage, has no outcome.
    Rows go by time, then id; null times are left out.

    Each key is cut into chunks of time, and a chunk also gets the rows just after it that may end its
    sequences. So one pass over one shuffle finds all outcomes, and a busy key is spread over its chunks.
    """
    chunk, count = 4 * within_micros, len(stages)
    rows = df.where(F.col(ts_col).isNotNull()).select(
        *keys, F.unix_micros(ts_col).alias("_t"), F.struct(F.col(id_col).alias("id"), F.unix_micros(ts_col).alias("t"), F.array(
            *[F.coalesce(s, F.lit(False)) for s in stages]).alias("meets")).alias("_row"))
    home = F.floor(F.col("_t") / chunk)
    early = F.col("_t") - home * chunk < within_micros
    rows = rows.select("*", F.explode(F.when(early, F.array(home, home - 1)).otherwise(F.array(home))).alias("_chunk"))
    ahead = Window.partitionBy(*keys, "_chunk").orderBy("_t", "_row.id").rowsBetween(0, count - 1)
    start, end = F.col("_seq")[0], F.col("_t") + within_micros
    found = rows.withColumn("_seq", F.collect_list("_row").over(ahead)).where(home == F.col("_chunk")).where(start["meets"][0])
    found = found.withColumn("_in", F.filter("_seq", lambda r: r["t"] < end))
    broken = F.exists(F.transform("_in", lambda r, i: r["meets"][i]), lambda met: ~met)
    match = F.size("_in") == count
    return found.where(~broken).select(
        *keys, start["id"].alias("start_id"), F.when(match, "match").otherwise("timeout").alias("outcome"),
        F.timestamp_micros(F.when(match, F.element_at("_in", -1)["t"]).otherwise(end)).alias("outcome_time"),
        F.transform("_in", lambda r: r["id"]).alias("ids"))

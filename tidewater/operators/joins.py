"""Joins: left outer, cross, window joins, interval joins, as-of joins and broadcast enrich.

No join forces a broadcast: Spark copies a side to every task only if its size in bytes is
below the session's broadcast threshold, and otherwise shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import ordering


def left_outer_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column,
                    hint: str | None = "shuffle_hash") -> DataFrame:
    """Every left row with its matches, or once with nulls when there is none."""
    lhs = left.hint(hint) if hint else left
    return lhs.join(right, on, "left")


def each_with_matches(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """``left_outer_join`` for a left side that has each key once and a right side that may have one very often.

    A left outer join can't divide the rows of a busy key on its right. An inner join can, so only keys without
    a match are looked for apart."""
    alone = left.join(right.select(*on).distinct(), list(on), "left_anti")
    return right.join(left, list(on)).unionByName(alone, allowMissingColumns=True)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product. Meant for small dimension tables only; the row count is the
    product of both sides."""
    return left.crossJoin(right)


def tumbling_window_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         left_ts: str, right_ts: str, size: str) -> DataFrame:
    """Inner join of rows with equal keys whose times fall in the same tumbling window.

    The window is just another equi-join key, so this is a plain shuffle (or broadcast)
    hash join on ``(*keys, window_end)``; ``window_end`` is kept in the output.
    """
    lw = left.withColumn("window_end", F.window(left_ts, size).end)
    rw = right.withColumn("window_end", F.window(right_ts, size).end)
    return lw.join(rw, [*keys, "window_end"], "inner")


def interval_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str | tuple[str, str]],
                       left_ts: str, right_ts: str, lower_micros: int, upper_micros: int) -> DataFrame:
    """Left join where ``right_ts + lower <= left_ts < right_ts + upper``.

    ``keys`` are shared column names or ``(left_name, right_name)`` pairs. Time is cut into slices as long as the
    interval, and a right row goes to the two slices that its interval may touch. The slice is part of the join
    key, so a row only meets rows of about its own time, and a busy key is spread over its slices.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    size = upper_micros - lower_micros
    first = F.floor((F.unix_micros(right_ts) + lower_micros) / size)
    lhs = left.withColumn("_slice", F.floor(F.unix_micros(left_ts) / size))
    rhs = right.withColumn("_in_slice", F.explode(F.array(first, first + 1)))
    past = F.unix_micros(lhs[left_ts]) - F.unix_micros(rhs[right_ts])
    cond = [lhs[a] == rhs[b] for a, b in pairs] + [lhs["_slice"] == rhs["_in_slice"], past >= lower_micros, past < upper_micros]
    return lhs.join(rhs, cond, "left").drop("_slice", "_in_slice")


def latest_before(facts: DataFrame, versions: DataFrame, keys: Sequence[str], fact_ts: str, version_ts: str,
                  columns: Sequence[str]) -> DataFrame:
    """Each fact with ``version_ts`` and ``columns`` of the last version of its key at or before its time, or nulls.

    Of versions at the same time, the one with the greatest ``columns`` counts, nulls being least. Both sides are
    put in order of time together and the version is carried forward, bucket by bucket. So the cost doesn't depend
    on how many versions a key has, and a busy key is spread over its buckets.
    """
    known = [F.col(c).isNotNull() for c in (*keys, version_ts)]
    rows = versions.where(reduce(Column.__and__, known)).select(
        *keys, F.col(version_ts).alias("_t"), F.lit(0).alias("_side"), F.struct(version_ts, *columns).alias("_version"))
    rows = rows.unionByName(facts.select(*keys, F.col(fact_ts).alias("_t"), F.lit(1).alias("_side"), F.struct("*").alias("_fact")),
                            allowMissingColumns=True)
    found = ordering.running_aggs(rows, keys, [F.col("_t"), F.col("_side")], ordering.quantile_bucket(rows, F.col("_t")),
                                  {"_latest": (F.col("_version"), "max", True)})
    return found.where("_side = 1").select("_fact.*", "_latest.*")


def interval_table(versions: DataFrame, keys: Sequence[str], valid_from: str,
                   pick: Sequence[Column]) -> DataFrame:
    """Turn a version history into non-overlapping validity intervals.

    Among versions with equal keys and ``valid_from`` the first under ``pick`` wins; its
    interval runs until the next distinct ``valid_from`` of the key (open-ended for the
    last). The result has ``_valid_from`` and ``_valid_to`` columns.
    """
    w_tie = Window.partitionBy(*keys, valid_from).orderBy(*pick)
    winners = (versions.withColumn("_tie", F.row_number().over(w_tie))
                       .where("_tie = 1").drop("_tie"))
    w_next = Window.partitionBy(*keys).orderBy(valid_from)
    return (winners.withColumn("_valid_from", F.col(valid_from))
                   .withColumn("_valid_to", F.lead(valid_from).over(w_next)))


def asof_join_intervals(facts: DataFrame, intervals: DataFrame, keys: Sequence[str | tuple[str, str]],
                        fact_ts: Column, how: str = "left") -> DataFrame:
    """Attach to each fact the interval row of its key that contains ``fact_ts``.

    ``keys`` are shared names or ``(fact_name, interval_name)`` pairs. Intervals do not
    overlap, so every fact matches at most one row and the fact count is preserved
    (``how='left'``) or facts without a version are dropped (``how='inner'``).
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    cond = [facts[a] == intervals[b] for a, b in pairs]
    cond += [fact_ts >= intervals["_valid_from"],
             intervals["_valid_to"].isNull() | (fact_ts < intervals["_valid_to"])]
    return facts.join(intervals, cond, how)

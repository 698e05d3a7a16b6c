"""Sorting, limits and per-group top-N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``, which already trims each
    group to ``n`` rows on the map side, so a group with millions of candidates ships only
    ``n`` rows per task through the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))


def top_n_by_count(df: DataFrame, group: str, item: str, count: str, n: int, rank_name: str = "rank") -> DataFrame:
    """The ``n`` items with the highest counts of each group, ties to the smaller item. ``df`` has one row a group and
    item; groups are few enough for a row each to be copied to every task.

    Ranking sorts its rows, so those that can't be among the first ``n`` are left out before. For that, the items are
    dealt into bins: the ``n``-th highest of a group's bin maxima is a count that at least ``n`` of its items reach."""
    bins = df.groupBy(group, F.pmod(F.xxhash64(item), F.lit(8 * n)).alias("_bin")).agg(F.max(count).alias("_enough"))
    enough = top_n_per_group(bins, [group], [F.col("_enough").desc(), F.col("_bin")], n).where(
        F.col(rank_name) == n).select(group, "_enough")
    hopeful = df.join(F.broadcast(enough), group, "left").where(F.coalesce(F.col(count) >= F.col("_enough"), F.lit(True)))
    return top_n_per_group(hopeful.drop("_enough"), [group], [F.col(count).desc(), F.col(item).asc()], n, rank_name)


def sort_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows inside each partition only; no shuffle."""
    return df.sortWithinPartitions(*order)


def first_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total order, with their 1-based rank.

    ``orderBy().limit(n)`` becomes a ``TakeOrderedAndProject``: every task keeps its own
    top ``n`` and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))

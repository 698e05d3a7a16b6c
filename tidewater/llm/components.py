"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``. Returns (node, component), one row for each
    node that a link names. Every pass points each node's larger neighbours, then its smaller
    ones, to its smallest neighbour; both are minimum aggregates and joins, so a node with very
    many links is summed before the shuffle and its join can be split. It ends, after about
    log(longest chain) passes, when the links no longer change. Nothing but a checksum of the
    links comes to the driver. No links give an empty table; a link of a node to itself or a
    null end is ignored.
    """
    edge = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = materialize(links.where("a != b").select(*edge("a", "b")).distinct())
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        stars = (both.where("b > a").join(lowest, "a").select(*edge("b", "low"))
                 .where("a != b").distinct())
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(stars.join(lowest, "a").select(*edge("b", "low"))
                            .union(lowest).where("a != b").distinct())
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

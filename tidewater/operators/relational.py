"""Projections, filters, derived columns, tokenising, redistribution and per-bucket lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DISTRIBUTIONS = ("round_robin", "hash", "range", "modulo")


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under new names: ``{new_name: source_column}``."""
    return df.select(*[F.col(src).alias(new) for new, src in mapping.items()])


def filter_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows matching ``predicate`` (pushed into the scan where the source allows)."""
    return df.where(predicate)


def map_derive(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """One output row per input row with added or replaced columns."""
    return df.withColumns(exprs)


def repartition_rows(df: DataFrame, how: str, n: int, col: str | None = None) -> DataFrame:
    """Redistribute rows without changing them.

    ``how`` is ``round_robin``, ``hash`` (on ``col``), ``range`` (on ``col``) or
    ``modulo`` (partition ``col mod n``, non-negative).
    """
    if how == "round_robin":
        return df.repartition(n)
    if how == "hash":
        return df.repartition(n, F.col(col))
    if how == "range":
        return df.repartitionByRange(n, F.col(col))
    if how == "modulo":
        return df.repartitionById(n, F.pmod(F.col(col), F.lit(n)).cast("int"))
    raise ValueError(f"unknown distribution {how!r}")


def bracketed_id_lists(df: DataFrame, key: str, id_col: str, name: str,
                       bucket_width: int = 1 << 16) -> DataFrame:
    """Per key, the distinct ids ascending as '[id,id,...]'.

    Ids are first deduplicated and joined per key and id range, then the range pieces are
    joined in order per key, so no single sort sees all of a heavy key's ids at once.
    """
    ids = df.select(key, id_col).distinct()
    pieces = (ids.groupBy(key, F.floor(F.col(id_col) / bucket_width).alias("_r"))
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list(id_col)),
                                               lambda x: x.cast("string")), ",").alias("_s")))
    joined = (pieces.groupBy(key)
                    .agg(F.array_sort(F.collect_list(F.struct("_r", "_s"))).alias("_p")))
    return joined.select(key, F.concat(F.lit("["), F.array_join(F.transform("_p", lambda x: x["_s"]), ","),
                                       F.lit("]")).alias(name))

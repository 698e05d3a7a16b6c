"""Iteration: feed rows back through a step until they leave, or apply a whole-table step
a fixed number of times. Lineage is cut with reliable checkpoints in the session's
checkpoint folder so long loops neither grow the plan nor depend on a lost executor."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from tidewater.session import checkpoint_root


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  again: Callable[[DataFrame], Column],
                  checkpoint_every: int = 8) -> DataFrame:
    """Apply ``step`` to the rows for which ``again`` holds, until none is left.

    Rows that fail ``again`` leave the loop unchanged and are collected into the result.
    One small count per round decides whether to go on.
    """
    checkpoint_root(df.sparkSession)
    exits = [df.where(~again(df))]
    active = df.where(again(df)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [active]
    for round_no in count(1):
        if active.isEmpty():
            out = exits[0]
            for part in exits[1:]:
                out = out.unionByName(part)
            return out
        stepped = step(active)
        # Each round is kept (and periodically checkpointed to cut lineage), so the next
        # round's count only computes one step. A lost block is recomputed from lineage.
        stepped = stepped.checkpoint() if round_no % checkpoint_every == 0 else \
            stepped.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(stepped)
        exits.append(stepped.where(~again(stepped)))
        active = stepped.where(again(stepped))


def iterate_fixed(df: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int,
                  checkpoint_every: int = 4) -> DataFrame:
    """Apply a whole-table ``step`` exactly ``rounds`` times."""
    checkpoint_root(df.sparkSession)
    out = df
    for round_no in range(1, rounds + 1):
        out = step(out)
        if round_no % checkpoint_every == 0 and round_no < rounds:
            out = out.checkpoint()
    return out

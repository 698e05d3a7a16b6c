"""Finite-state-machine validation of keyed event sequences, parallel within a key.

A machine with ``k`` states turns every event into a map ``state -> next state`` (an
invalid event maps a state to itself). The state before an event is the composition of
the maps of all earlier events of its key applied to the initial state. Composition is
associative, so the work splits like a prefix sum:

1. Each key's events are cut into chunks of consecutive ``order`` values. Within a chunk,
   a vectorised (Hillis-Steele) scan composes the maps, giving for every event the map
   from "state at chunk start" to "state before this event".
2. Each chunk's total map is chained over the key's chunks (a table with one small row
   per chunk) to find the state each chunk starts in.
3. A join brings the start state back to the events, and each event's state and validity
   follow with plain column expressions.

No step holds more than one chunk of a key in a task, so a key with a third of all events
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Machine:
    """States (the first is initial) and valid moves ``{state: {symbol: next_state}}``."""

    states: tuple[str, ...]
    moves: dict[str, dict[str, str]]

    def index(self, state: str) -> int:
        return self.states.index(state)

    def symbol_maps(self) -> dict[str, list[int]]:
        """Per symbol, the next-state index for every state (unchanged when invalid)."""
        symbols = sorted({s for m in self.moves.values() for s in m})
        out = {}
        for sym in symbols:
            out[sym] = [self.index(self.moves.get(st, {}).get(sym, st)) for st in self.states]
        return out

    def valid(self, state: Column, symbol: Column) -> Column:
        """Column expression: does ``symbol`` have a move from ``state`` (a state name)?"""
        cond = F.lit(False)
        for st, m in self.moves.items():
            if m:
                cond = cond | ((state == st) & symbol.isin(*m.keys()))
        return cond


# The address-validation machine: Terminal is entered by 'g' from Z and at once becomes
# Initial again, so it is folded into the move Z --g--> Initial.
ADDRESS_MACHINE = Machine(
    states=("Initial", "W", "X", "Y", "Z"),
    moves={
        "Initial": {"a": "W", "c": "X"},
        "W": {"b": "Y"},
        "X": {"b": "Y", "d": "Z"},
        "Y": {"e": "Z"},
        "Z": {"g": "Initial"},
    },
)


def segmented_prefix(maps: np.ndarray, new_segment: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of per-row state maps within segments.

    ``maps[i, s]`` is the state row ``i`` moves state ``s`` to. The result ``P[i, s]`` is
    the state after rows ``seg_start..i`` starting from ``s``. Log-depth, vectorised.
    """
    p = maps.copy()
    seg = np.cumsum(new_segment)
    n, d = len(p), 1
    while d < n:
        same = (seg[d:] == seg[:-d])[:, None]
        composed = np.take_along_axis(p[d:], p[:-d], axis=1)
        p[d:] = np.where(same, composed, p[d:])
        d *= 2
    return p


def _scan_partitions(key_cols: list[str], map_cols: list[str], k: int, emit_exclusive: bool):
    """mapInPandas body: prefix-compose ``map_cols`` per key over sorted partitions,
    carrying the open segment across Arrow batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry = None, None
        ident = np.arange(k, dtype=np.int8)
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key_cols].to_numpy()
            maps = pdf[map_cols].to_numpy(dtype=np.int8)
            new_seg = np.ones(len(pdf), dtype=bool)
            new_seg[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            inclusive = segmented_prefix(maps, new_seg)
            exclusive = np.empty_like(inclusive)
            exclusive[0] = ident
            exclusive[1:] = np.where(new_seg[1:, None], ident, inclusive[:-1])
            if carry is not None and tuple(keys[0]) == carry_key:
                first_seg = np.cumsum(new_seg) == 1
                inclusive[first_seg] = inclusive[first_seg][:, carry]
                exclusive[first_seg] = exclusive[first_seg][:, carry]
            carry_key, carry = tuple(keys[-1]), inclusive[-1].copy()
            out = pdf.drop(columns=map_cols)
            for s in range(k):
                out[f"_q{s}"] = inclusive[:, s].astype(np.int8)
                if emit_exclusive:
                    out[f"_p{s}"] = exclusive[:, s].astype(np.int8)
            yield out
    return run


def validate(events: DataFrame, keys: Sequence[str], order: str, symbol: str,
             machine: Machine = ADDRESS_MACHINE, chunk: int = 1 << 16, started: DataFrame | None = None) -> DataFrame:
    """Every event with ``state`` (before it) and ``valid``. ``started`` (keys, state) has the keys that don't
    start in the first state.

    ``order`` must be a unique integer within a key (such as an arrival id); chunks are
    ranges of ``chunk`` consecutive order values, so each holds at most ``chunk`` events.
    """
    keys = list(keys)
    k = len(machine.states)
    sym_maps = machine.symbol_maps()
    d = events.withColumn("_chunk", F.floor(F.col(order) / chunk))
    for s in range(k):
        m = F.lit(s)
        for sym, targets in sym_maps.items():
            m = F.when(F.col(symbol) == sym, F.lit(targets[s])).otherwise(m)
        d = d.withColumn(f"_m{s}", m.cast("byte"))
    map_cols = [f"_m{s}" for s in range(k)]
    seg_keys = [*keys, "_chunk"]
    scan_schema = d.drop(*map_cols).schema
    for s in range(k):
        scan_schema = scan_schema.add(f"_q{s}", "byte").add(f"_p{s}", "byte")
    scanned = (d.repartition(*[F.col(c) for c in seg_keys])
                .sortWithinPartitions(*seg_keys, order)
                .mapInPandas(_scan_partitions(seg_keys, map_cols, k, True), scan_schema))
    # Chunk totals, then the state each chunk starts in (chained per key).
    totals = scanned.groupBy(*seg_keys).agg(
        F.max_by(F.struct(*[F.col(f"_q{s}") for s in range(k)]), F.col(order)).alias("_t"))
    totals = totals.select(*seg_keys, *[F.col(f"_t._q{s}").alias(f"_m{s}") for s in range(k)])
    chain_schema = totals.drop(*map_cols).schema
    for s in range(k):
        chain_schema = chain_schema.add(f"_q{s}", "byte").add(f"_p{s}", "byte")
    chained = (totals.repartition(*[F.col(c) for c in keys])
                     .sortWithinPartitions(*keys, "_chunk")
                     .mapInPandas(_scan_partitions(keys, map_cols, k, True), chain_schema))
    initial = machine.index(machine.states[0])
    start = F.col(f"_p{initial}")
    if started is not None:
        chained = chained.join(started.withColumnRenamed("state", "_started"), keys, "left")
        for s, name in enumerate(machine.states):
            start = F.when(F.col("_started") == name, F.col(f"_p{s}")).otherwise(start)
    starts = chained.select(*seg_keys, start.alias("_start"))
    joined = scanned.join(starts, seg_keys)
    before = F.lit(None).cast("byte")
    for s in range(k):
        before = F.when(F.col("_start") == s, F.col(f"_p{s}")).otherwise(before)
    state_name = F.lit(None).cast("string")
    for i, name in enumerate(machine.states):
        state_name = F.when(F.col("_sb") == i, F.lit(name)).otherwise(state_name)
    out = joined.withColumn("_sb", before).withColumn("state", state_name)
    out = out.withColumn("valid", machine.valid(F.col("state"), F.col(symbol)))
    drop = ["_chunk", "_start", "_sb"] + [f"_{p}{s}" for s in range(k) for p in "qp"]
    return out.drop(*drop)


def alerts(events: DataFrame, keys: Sequence[str], order: str, symbol: str,
           machine: Machine = ADDRESS_MACHINE) -> DataFrame:
    """Only the invalid events, with the state they were rejected in."""
    return validate(events, keys, order, symbol, machine).where(~F.col("valid")).drop("valid")


def states_after(validated: DataFrame, keys: Sequence[str], order: str, symbol: str,
                 machine: Machine = ADDRESS_MACHINE) -> DataFrame:
    """The state each key is in after its last event: (keys, state)."""
    after = F.col("_last.state")
    for state, moves in machine.moves.items():
        for sym, target in moves.items():
            after = F.when((F.col("_last.state") == state) & (F.col("_last.symbol") == sym), F.lit(target)).otherwise(after)
    last = F.max_by(F.struct("state", F.col(symbol).alias("symbol")), order).alias("_last")
    return validated.groupBy(*keys).agg(last).select(*keys, after.alias("state"))


def step(machine: Machine, state: str, symbol: str) -> tuple[str, bool]:
    """One move in plain Python: ``(next_state, valid)``."""
    nxt = machine.moves.get(state, {}).get(symbol)
    return (state, False) if nxt is None else (nxt, True)

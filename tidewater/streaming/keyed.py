"""User keyed processors (``operators.custom.KeyedProcessor``) as streams.

The per-key context (value, list and pending timers) lives in ``transformWithStateInPandas``
value state, serialised with pickle, and timers are event-time timers, so the processor
sees the same callbacks as in the batch scan: rows in order within each micro-batch, and
``on_timer`` once the watermark passes a registered time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.custom import KeyedContext, KeyedProcessor, fire_until

_CTX = T.StructType([T.StructField("ctx", T.BinaryType())])


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


class KeyedProcessorAdapter(StatefulProcessor):
    def __init__(self, processor: KeyedProcessor, order: Sequence[str], time_col: str,
                 out_schema: T.StructType):
        self.processor, self.order, self.time_col = processor, list(order), time_col
        self.names = out_schema.fieldNames()

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("context", _CTX)

    def _load(self) -> KeyedContext:
        return pickle.loads(self.state.get()[0]) if self.state.exists() else KeyedContext()

    def _save(self, ctx: KeyedContext, before: set) -> None:
        for t in before - ctx.timers:
            self.handle.deleteTimer(_ms(t))
        for t in ctx.timers - before:
            self.handle.registerTimer(_ms(t))
        self.state.update((pickle.dumps(ctx),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        ctx = self._load()
        before = set(ctx.timers)
        out: list = []
        for row in pdf.itertuples(index=False):
            fire_until(self.processor, key, ctx, getattr(row, self.time_col), out)
            out.extend(self.processor.on_row(key, row, ctx))
        self._save(ctx, before)
        yield pd.DataFrame(out, columns=self.names)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ctx = self._load()
        before = set(ctx.timers)
        expiry = expiredTimerInfo.getExpiryTimeInMs()
        out: list = []
        fire_until(self.processor, key, ctx, pd.Timestamp(expiry + 1, unit="ms") - pd.Timedelta(microseconds=1), out)
        # Timers at or before the expiry have fired and are gone; compare with the rest.
        self._save(ctx, {d for d in before if _ms(d) > expiry})
        yield pd.DataFrame(out, columns=self.names)

    def close(self) -> None:
        pass


def keyed_process_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                         processor: KeyedProcessor, schema: str, delay: str = "0 seconds") -> DataFrame:
    """Run ``processor`` per key over a stream with an event-time watermark on ``time_col``."""
    out = T._parse_datatype_string(schema)
    return (stream.withWatermark(time_col, delay).groupBy(*keys)
                  .transformWithStateInPandas(statefulProcessor=KeyedProcessorAdapter(processor, order, time_col, out),
                                              outputStructType=out, outputMode="Append", timeMode="EventTime"))

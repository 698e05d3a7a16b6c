"""Streams whose rows are worked on in order, however they are cut into batches.

A row waits until no earlier one can come any more. Then it is handed on together with all others
that are due, so a job sees each stretch of the order once and whole. It can use the same DataFrame
code as a batch job and needs only to carry on from the stretch before. Rows that come too late go to
an output of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.runner import drain
from tidewater.streaming.stored import last_batch, read_note, write_note


@dataclass(frozen=True)
class Stretch:
    """The part of the order that a batch works on: from ``since`` up to, but without, ``until``. None
    is the beginning and the end of all input."""

    batch_id: int
    since: int | None
    until: int | None


def run_to_end(job: OrderedStream, stream: DataFrame, checkpoint: str) -> None:
    """Work through all that ``stream`` has now, then end the input."""
    drain(job.start(stream, checkpoint))
    job.finish(stream.sparkSession)


class OrderedStream:
    """Runs ``work(rows, stretch)`` over a stream in the order of ``position``.

    ``position`` is a whole number; rows at the same position stay together. ``clocks`` names the values of
    column ``input`` that come in order, each up to ``delay`` behind: a stretch ends where the slowest of them
    stands. Rows of other inputs only wait for those, and are never late. Without ``clocks`` the stream is one input.

    ``work`` writes below a folder of the batch's number, as a batch may run again. ``finish`` says that the
    input has ended and works on all that still waits; after it, every further row is late.
    """

    def __init__(self, root: str, position: Column, work: Callable[[DataFrame, Stretch], None],
                 clocks: Sequence[str] = (), delay: int = 0):
        self.root, self.position, self.work = root.rstrip("/"), position, work
        self.clocks, self.delay = list(clocks), delay

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._take)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def late_rows(self, spark: SparkSession) -> DataFrame | None:
        """Rows that came after their stretch; None if there was never a late one."""
        notes = [(n, read_note(spark, f"{self.root}/notes/{n}")) for n in range(last_batch(spark, f"{self.root}/notes") + 1)]
        paths = [f"{self.root}/late/{n}" for n, note in notes if note and note["late"]]
        return spark.read.parquet(*paths).drop("_at") if paths else None

    def finish(self, spark: SparkSession) -> None:
        last = last_batch(spark, f"{self.root}/notes")
        note = read_note(spark, f"{self.root}/notes/{last}") if last >= 0 else None
        if note and not note["ended"]:
            self._hand_on(spark.read.parquet(f"{self.root}/waiting/{last}"), Stretch(last + 1, note["until"], None))
            write_note(spark, f"{self.root}/notes/{last + 1}", note | {"ended": True, "late": 0})

    def _hand_on(self, rows: DataFrame, stretch: Stretch) -> None:
        self.work(rows.drop("_at"), stretch)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_note(spark, f"{self.root}/notes/{batch_id - 1}") or {"until": None, "seen": {}, "ended": False}
        if before["ended"]:
            raise ValueError("the input has been declared finished; start anew in another folder")
        since, clock = before["until"], F.col("input") if self.clocks else F.lit("")
        rows = batch.withColumn("_at", self.position.cast("long")).persist()
        try:
            seen = before["seen"]
            for name, last in rows.where("_at IS NOT NULL").groupBy(clock.alias("name")).agg(F.max("_at")).collect():
                seen[name] = max(last, seen.get(name, last))
            reached = [seen.get(name) for name in self.clocks or [""]]
            until = since
            if None not in reached:
                until = max(x for x in (min(reached) - self.delay, since) if x is not None)
            late = F.lit(False)
            if since is not None:
                late = F.coalesce(F.col("_at") < since, F.lit(True)) & (clock.isin(self.clocks) if self.clocks else F.lit(True))
            count = rows.where(late).count()
            if count:
                rows.where(late).write.mode("overwrite").parquet(f"{self.root}/late/{batch_id}")
            waiting = rows.where(~late)
            if batch_id:
                waiting = spark.read.parquet(f"{self.root}/waiting/{batch_id - 1}").unionByName(waiting)
            due = F.lit(False) if until is None else F.coalesce(F.col("_at") < until, F.lit(True))
            waiting.where(~due).write.mode("overwrite").parquet(f"{self.root}/waiting/{batch_id}")
            self._hand_on(waiting.where(due), Stretch(batch_id, since, until))
            write_note(spark, f"{self.root}/notes/{batch_id}", {"until": until, "seen": seen, "ended": False, "late": count})
        finally:
            rows.unpersist()

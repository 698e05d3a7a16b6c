"""Hot items as a stream: windows close as event time goes on, late rows no longer count in closed
windows, and each finished window is ranked once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ranking, windows
from tidewater.plans.clickstream import HOT_N
from tidewater.streaming.ordered import OrderedStream, Stretch
from tidewater.streaming.runner import drain, query_dir, table_stream
from tidewater.streaming.stored import read_note, write_note

#: Seconds of a window and of the slices that it is added up from.
WINDOW_SECONDS, SLICE_SECONDS = 3600, 300


def rank_batch(counts: DataFrame, n: int = HOT_N) -> DataFrame:
    """Top ``n`` of each window in a micro-batch of finished window counts. A window's
    counts are final when emitted, so every window is ranked exactly once."""
    ranked = ranking.top_n_by_count(counts, "window_end", "item_id", "view_count", n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count")


def report_closed_windows(rows: DataFrame, stretch: Stretch, open_slices: str, out: str, n: int = HOT_N) -> None:
    """Write the top ``n`` items of every window that ends after ``stretch.since`` and by ``stretch.until`` to
    ``<out>/batch=<id>``. Rows may lie anywhere in time; they count in those of their windows that are still open.

    Only counts per item and 5-minute slice are kept, for as long as one of the slice's windows is open. They lie
    in ``<open_slices>/<id>``, so a batch that runs again replaces its own files."""
    per_window = WINDOW_SECONDS // SLICE_SECONDS
    views = rows.where("behavior = 'pv'").groupBy("item_id", F.floor(F.col("ts") / SLICE_SECONDS).alias("slice")).agg(F.count("*").alias("views"))
    counts = views
    if stretch.batch_id:
        before = rows.sparkSession.read.schema(views.schema).parquet(f"{open_slices}/{stretch.batch_id - 1}")
        counts = views.unionByName(before).groupBy("item_id", "slice").agg(F.sum("views").alias("views"))
    end = F.lit(None) if stretch.until is None else F.lit(stretch.until // SLICE_SECONDS)  # windows up to this slice's start are closed
    still_open = F.col("slice") + per_window > end
    counts.where(F.coalesce(still_open, F.lit(False))).write.mode("overwrite").parquet(f"{open_slices}/{stretch.batch_id}")
    closed = windows.counts_over_slices(counts, ["item_id"], "slice", "views", per_window, "view_count", "end").where(
        F.coalesce(F.col("end") <= end, F.lit(True)))
    if stretch.since is not None:
        closed = closed.where(F.col("end") > stretch.since // SLICE_SECONDS)
    closed = closed.select("item_id", F.timestamp_seconds(F.col("end") * SLICE_SECONDS).alias("window_end"), "view_count")
    rank_batch(closed, n).write.mode("overwrite").parquet(f"{out}/batch={stretch.batch_id}")


def start_hot_items(spark: SparkSession, behavior_stream: DataFrame, output: str,
                    checkpoint: str, available_now: bool = True):
    """Start the streaming job writing ranked rows as Parquet to ``output``.

    A window closes when a view later than its end has come, and is reported with that micro-batch. Later batches
    leave it as it is. How far time has come and the counts of open slices are kept below ``checkpoint``. Each
    micro-batch replaces its own folders, so a batch replayed after a restart overwrites rather than
    duplicates its rows.
    """
    kept = f"{checkpoint.rstrip('/')}/hot_items"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        since = (read_note(batch.sparkSession, f"{kept}/notes/{batch_id - 1}") or {"until": None})["until"]
        newest = batch.where("behavior = 'pv'").agg(F.max("ts")).first()[0]
        until = max((t for t in (since, newest and newest - 1) if t is not None), default=None)
        report_closed_windows(batch, Stretch(batch_id, since, until), f"{kept}/open", output)
        write_note(batch.sparkSession, f"{kept}/notes/{batch_id}", {"until": until})

    writer = behavior_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def hot_items_top3_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming hot-items job over the clickstream files and read its output.

    Windows whose end the watermark has not passed when the input runs out stay open and
    are not reported, as in any event-time stream without a final watermark.
    """
    # A run of its own each time: callers that want to resume pass a checkpoint to start_hot_items.
    name = f"hot_items_top3/{uuid.uuid4().hex}"
    out = query_dir(spark, name, "output")
    q = start_hot_items(spark, table_stream(spark, data_dir, "user_behavior"), out,
                        query_dir(spark, name, "checkpoint"))
    drain(q)
    return spark.read.parquet(out).select("window_end", "rank", "item_id", "view_count")


def hot_items_in_order(root: str, n: int = HOT_N, delay_seconds: int = 0) -> OrderedStream:
    """Top ``n`` items of every sliding window in ``<root>/out``, each window once, as soon as the event times
    have reached its end. The end of the input closes the rest."""
    return OrderedStream(root, F.col("ts"), lambda rows, stretch: report_closed_windows(
        rows, stretch, f"{root}/open", f"{root}/out", n), delay=delay_seconds)

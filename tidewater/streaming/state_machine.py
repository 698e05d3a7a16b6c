"""State-machine validation as a stream: events in order, and each address's state kept between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.state_machine import ADDRESS_MACHINE, Machine, states_after, validate
from tidewater.streaming.ordered import OrderedStream, Stretch
from tidewater.streaming.stored import KeyedTable


def address_alerts(root: str, machine: Machine = ADDRESS_MACHINE, delay: int = 0) -> OrderedStream:
    """An alert for every invalid event of a stream of (event_id, address, symbol), in order of event_id, in
    ``<root>/out``. Copies of an event count once. Ids may come up to ``delay`` out of order."""
    def work(rows: DataFrame, stretch: Stretch) -> None:
        table = KeyedTable(rows.sparkSession, f"{root}/states", ["address"])
        newest = lambda found: found.groupBy("address").agg(F.max_by("state", "batch").alias("state"), F.max("batch").alias("batch"))
        started = table.read(before=stretch.batch_id)
        events = rows.select("event_id", "address", "symbol").distinct()
        checked = validate(events, ["address"], "event_id", "symbol", machine, started=None if started is None else started.drop("batch"))
        (checked.where("NOT valid").select("event_id", "address", "state", "symbol")
         .write.mode("overwrite").parquet(f"{root}/out/batch={stretch.batch_id}"))
        after = states_after(checked, ["address"], "event_id", "symbol", machine).withColumn("batch", F.lit(stretch.batch_id))
        table.merge(after, newest, stretch.batch_id)

    return OrderedStream(root, F.col("event_id"), work, delay=delay)

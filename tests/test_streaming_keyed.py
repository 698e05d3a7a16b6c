import os

import pyarrow.parquet as pq

from tidewater.plans import custom_jobs as cj
from tidewater.streaming import runner
from tidewater.streaming.keyed import keyed_process_stream

SCHEMA = ("address int, last_event_id long, last_event_time timestamp, last_symbols string, "
          "idle_at timestamp")


def test_idle_processor_stream_matches_batch_for_passed_timers(spark, sf001, scratch_dir):
    t = pq.read_table(f"{sf001}/address_events.parquet").sort_by("event_time")
    folder = os.path.join(scratch_dir, "ev")
    os.makedirs(folder)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(folder, "part-000.parquet"))
    pq.write_table(t.slice(half), os.path.join(folder, "part-001.parquet"))
    stream = runner.folder_stream(spark, folder, "address_events", 1).dropDuplicates(["event_id", "event_time"])
    q = (keyed_process_stream(stream.select("event_id", "address", "symbol", "event_time"), ["address"],
                              ["event_time", "event_id"], "event_time", cj.IDLE_ADDRESSES, SCHEMA)
         .writeStream.format("parquet").option("path", os.path.join(scratch_dir, "out"))
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    runner.drain(q)
    got = {(r.address, r.last_event_id) for r in spark.read.parquet(os.path.join(scratch_dir, "out")).collect()}
    batch = cj.keyed_process_job(spark, sf001)
    want = {(r.address, r.last_event_id) for r in batch.collect()}
    # The stream fires a timer once the watermark passes it; the batch also fires the
    # timers still pending at the end of input.
    assert got and got <= want
    assert len(got) >= 0.5 * len(want)

"""Smaller operators: retract changelog, topic records, processing time, sorts and limits."""

import os

from pyspark.sql import functions as F

from tidewater.operators import aggregates, event_time, ranking
from tidewater.sources import topics
from tidewater.sources.schemas import SCHEMAS


def test_retract_changelog_matches_lag(spark):
    rows = [(k, i, float(i * 10 + k)) for k in range(3) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "k int, seq long, v double")
    out = aggregates.retract_changelog(df, ["k"], [F.col("seq")], F.floor(F.col("seq") / 7), ["v"])
    got = sorted((r.k, r.seq, r.is_add, r.v) for r in out.collect())
    want = []
    for k in range(3):
        prev = None
        for i in range(1, 40):
            v = float(i * 10 + k)
            if prev is not None:
                want.append((k, i, False, prev))
            want.append((k, i, True, v))
            prev = v
    assert got == sorted(want)


def test_topic_records_round_trip(spark, sf001, scratch_dir):
    msgs = spark.read.parquet(f"{sf001}/change_messages.parquet")
    recs = topics.to_records(msgs.select("message_id", F.to_json(F.struct(*msgs.columns)).alias("j")), "j", "message_id")
    recs = recs.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()) \
               .withColumn("timestamp", F.current_timestamp())
    path = os.path.join(scratch_dir, "topic")
    recs.write.parquet(path)
    back = topics.decode_json_values(topics.topic_source(spark, path=path, streaming=False), SCHEMAS["change_messages"])
    assert back.where("_corrupt IS NOT NULL").count() == 0
    cols = ["message_id", "topic_partition", "topic_offset"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(tuple(r) for r in msgs.select(*cols).collect())


def test_processing_time_prefers_stored_arrival(spark):
    df = spark.createDataFrame([(1, "2025-03-03 00:00:00")], "i int, a string").withColumn("a", F.col("a").cast("timestamp"))
    assert event_time.processing_time_stamp(df, "a").first().processing_time == df.first().a
    assert event_time.processing_time_stamp(df).first().processing_time is not None


def test_sort_within_partitions_and_first_n(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 7)], "id long").repartition(2)
    parts = ranking.sort_partitions(df, [F.col("id").desc()]).rdd.glom().collect()
    assert all(p == sorted(p, reverse=True) for p in parts)
    top = ranking.first_n(df, 3, [F.col("id").desc()]).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 6), (2, 5), (3, 4)]


def test_count_window_sum_matches_walk(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), i, rnd.randint(-5, 9)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    out = aggregates.count_window_sum(df, ["k"], [F.col("seq")], F.floor(F.col("seq") / 17), 10, 5, "v")
    got = sorted((r.k, r.row_number, r.window_sum) for r in out.collect())
    want, seen = [], {}
    for k, seq, v in rows:
        seen.setdefault(k, []).append(v)
        n = len(seen[k])
        if n % 5 == 0:
            want.append((k, n, sum(seen[k][-10:])))
    assert got == sorted(want)


def test_enum_validation_generic(spark):
    from tidewater.plans.shapes import validate_enum_lines
    # Made-up status lines for the test.
    df = spark.createDataFrame([("up,eu",), ("down,us,",), ("UP,eu",), ("up",), ("",), (None,), ("up,mars",)], "line string")
    out = validate_enum_lines(df, [("state", ("up", "down")), ("region", ("eu", "us"))])
    assert [r.reason for r in out.collect()] == [None, None, "bad_state", "field_count", "empty", "empty", "bad_region"]

"""Order-dependent jobs without a SQL reference, checked against direct Python walks."""

import os

from pyspark.sql import functions as F

from tidewater.plans import catalog, shapes, telemetry, text


def brute_top_speed(rows):
    out, by_car = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[4])):
        by_car.setdefault(r[0], []).append(r)
    for car, rs in by_car.items():
        anchor = None
        for i, (c, speed, dist, t, lid) in enumerate(rs):
            if anchor is None:
                anchor = dist
                continue
            if dist - anchor > 50:
                anchor = dist
                window = [x for x in rs if t - 10000 < x[3] <= t]
                best = sorted(window, key=lambda x: (-x[1], x[3], x[4]))[0]
                out.append((car, t, best[1], best[2], best[3]))
    return sorted(out)


def test_top_speed_fixture(spark):
    rows = [(1, 0, 90, 0.0, 0), (2, 0, 60, 50.0, 4000), (3, 0, 55, 51.0, 8000),
            (4, 0, 55, 101.0, 12000), (5, 0, 40, 102.0, 14000)]
    df = spark.createDataFrame(rows, "line_id long, car_id int, speed int, distance double, time_ms long")
    got = sorted(tuple(r) for r in telemetry.top_speed(df).collect())
    assert got == [(0, 8000, 90, 0.0, 0), (0, 14000, 55, 51.0, 8000)]


def test_top_speed_matches_walk(spark, sf001):
    got = sorted(tuple(r) for r in telemetry.top_speed_per_car(spark, sf001).collect())
    parsed = telemetry.parse_lines(spark.read.parquet(f"{sf001}/telemetry_lines.parquet")).where("error IS NULL")
    seen, rows = {}, []
    for r in parsed.orderBy("line_id").collect():
        if r.line in seen:
            continue
        seen[r.line] = r.line_id
        rows.append((r.car_id, r.speed, r.distance, r.time_ms, r.line_id))
    assert got == brute_top_speed(rows)


def test_top_speed_parallel_path_matches_walk(spark, sf001):
    parsed = telemetry.parse_lines(spark.read.parquet(f"{sf001}/telemetry_lines.parquet")).where("error IS NULL")
    first = parsed.groupBy("line").agg(F.min("line_id").alias("line_id"))
    rows = parsed.join(first, ["line", "line_id"], "left_semi")
    seq = sorted(tuple(r) for r in telemetry.top_speed(rows).collect())
    par = sorted(tuple(r) for r in telemetry.top_speed_parallel(
        rows.select("line_id", "car_id", "speed", "distance", "time_ms")).collect())
    assert seq == par


def test_iterate_fixed_matches_loop(spark, sf001):
    out = {r.p_partkey: r.smoothed_price for r in catalog.iterate_fixed_smoothing(spark, sf001, rounds=5).collect()}
    parts = spark.read.parquet(f"{sf001}/part.parquet").select("p_partkey", "p_brand", "p_retailprice").collect()
    price = {r.p_partkey: r.p_retailprice for r in parts}
    brand = {r.p_partkey: r.p_brand for r in parts}
    for _ in range(5):
        sums = {}
        for k, v in price.items():
            s = sums.setdefault(brand[k], [0.0, 0])
            s[0] += v
            s[1] += 1
        price = {k: (v + sums[brand[k]][0] / sums[brand[k]][1]) / 2 for k, v in price.items()}
    assert set(out) == set(price)
    assert all(abs(out[k] - price[k]) < 1e-6 for k in price)


def test_word_count_text_round_trip(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    src = os.path.join(scratch_dir, "docs")
    docs.where(F.col("text").isNotNull()).select("text").write.text(src)
    out = os.path.join(scratch_dir, "counts")
    text.word_count_files(spark, src, out)
    lines = {r.value for r in spark.read.text(out).collect()}
    want = {f"{r.word},{r['count']}" for r in text.word_count_batch(spark, sf001).collect()}
    assert lines == want


def test_dimension_outputs_written_separately(spark, sf001, scratch_dir):
    counts = shapes.color_shape_running_counts(spark, sf001)
    out = os.path.join(scratch_dir, "dims")
    shapes.write_dimension_counts(counts, out)
    colors = spark.read.text(os.path.join(out, "dim=color")).collect()
    assert colors and all(r.value.startswith("(") and r.value.split(",")[0][1:] in shapes.COLORS for r in colors)
    assert spark.read.text(os.path.join(out, "dim=shape")).count() == counts.where("dim = 'shape'").count()


def test_telemetry_text_quarantine(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/telemetry_lines.parquet").where("line IS NOT NULL")
    path = os.path.join(scratch_dir, "lines")
    lines.select("line").write.text(path)
    good, bad = telemetry.split_quarantine(telemetry.parse_lines(spark.read.text(path), "value"))
    assert good.count() + bad.count() == lines.count()
    assert bad.where("error = 'malformed'").count() == bad.count() > 0

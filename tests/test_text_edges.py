"""Line breaks at the end of a text, null fields, odd numbers and dates, and bucket look-ups."""

import random

from pyspark.sql import functions as F

from tidewater.functions.text import csv_line, space_tokens, tuple_line
from tidewater.operators import cdc, ordering
from tidewater.plans import catalog, shapes, telemetry, text


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_a_final_line_break_is_part_of_the_text(spark):
    assert _one(spark, "foo  \n", space_tokens) == ["foo", "", "\n"]
    lines = spark.createDataFrame([(1, "f", "(1,2,3.5,4)\n"), (2, "f", "(1,2,3.5,4)")], "line_id long, file_name string, line string")
    assert {r.line_id: r.error for r in telemetry.parse_lines(lines).collect()} == {1: "malformed", 2: None}


def test_the_empty_text_is_one_token_and_spaces_are_none(spark):
    assert [_one(spark, v, space_tokens) for v in ("", " ", "  ", " a ", None)] == [[""], [], [], ["", "a"], None]


def test_null_fields_keep_their_place(spark):
    row = spark.createDataFrame([("a", None, "c")], "a string, b string, c string")
    assert tuple(row.select(csv_line(*map(F.col, "abc")), tuple_line(*map(F.col, "abc"))).first()) == ("a,,c", "(a,,c)")


def test_cells_out_of_range_or_without_a_date_fail(spark):
    cells = [("float", "float", "1e39", None, True), ("float", "float", "1.5", 1.5, False),
             ("timestamp", "timestamp", "12:30:00", None, True)]
    for kind, spark_type, text, value, failed in cells:
        found = spark.createDataFrame([(text,)], "v string").select(*cdc.convert_cell(F.col("v"), cdc.CellType(kind, spark_type))).first()
        assert tuple(found) == (value, failed)


def test_parts_without_a_brand_are_smoothed_together(spark):
    parts = spark.createDataFrame([(None, 1.0), (None, 3.0), ("b", 5.0)], "p_brand string, price double")
    assert sorted(r.price for r in catalog.smooth_toward_brand(parts).collect()) == [1.5, 2.5, 5.0]


def test_buckets_follow_the_order_and_share_the_rows(spark):
    rng = random.Random(1)
    rows = spark.createDataFrame([(rng.choice([rng.gauss(0, 1), 7.0]),) for _ in range(4000)] + [(None,), (1e9,)], "v double")
    for count in (4, 300):
        found = rows.select("v", ordering.quantile_bucket(rows, F.col("v"), count).alias("b")).orderBy("v").collect()
        buckets = [r.b for r in found]
        assert buckets == sorted(buckets) and buckets[0] == -1 and len({r.b for r in found if r.v == 7.0}) == 1
        assert len(set(buckets)) > count // 4


def test_running_counts_split_texts_once_and_go_on_over_buckets(spark):
    docs = spark.createDataFrame([(9, "b, A a"), (1, "a b a"), (4, None), (5, "A--c"), (2, "")], "doc_id long, text string")
    found = text.running_word_counts(docs, doc_bucket=4)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (5, 0, "a", 3), (5, 1, "c", 1), (9, 0, "b", 2), (9, 1, "a", 4), (9, 2, "a", 5)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()

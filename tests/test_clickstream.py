from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tidewater.operators import ranking, windows


def test_sliding_counts_across_gaps_and_stretches(spark):
    # Slices at, before and after the edges of the stretches of 240 slices that are worked on apart.
    at = [0, 1, 11, 12, 228, 229, 239, 240, 241, 251, 252, 479, 480, 800, -1, -300]
    rows = spark.createDataFrame([(k, s) for s in at for k in (None, 1, 1)], "k int, s long").selectExpr("k", "timestamp_seconds(s * 300 + 7) AS t")
    count = [F.count(F.lit(1)).alias("n")]
    want = windows.sliding_agg(rows, ["k"], "t", "60 minutes", "5 minutes", count)
    got = windows.sliding_keyed_count(rows, ["k"], "t", "60 minutes", "5 minutes", "n")
    assert got.columns == ["k", "n", "window_start", "window_end"]
    assert_same_rows(rows_of(got), rows_of(want.select(*got.columns)))


def test_top_n_by_count_with_ties_and_small_groups(spark):
    rows = spark.range(3_000).selectExpr("id % 7 AS g", "id AS i", "id * id % 11 AS c").union(spark.sql("SELECT 99L, 5L, 1L"))
    want = ranking.top_n_per_group(rows, ["g"], [F.col("c").desc(), F.col("i")], 4)
    got = ranking.top_n_by_count(rows, "g", "i", "c", 4)
    assert got.count() == 29 and got.exceptAll(want.select(*got.columns)).count() == 0

"""Jobs over the catalog tables: region x nation product, and the two iteration jobs
over ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import iterate, joins
from tidewater.sources.tables import read_table


def region_nation_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a region row and a nation row."""
    region = read_table(spark, data_dir, "region")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    return joins.cross_join(region, nation).select("r_regionkey", "r_name", "n_nationkey", "n_name")


REGION_NATION_CROSS_SQL = """
SELECT r_regionkey, r_name, n_nationkey, n_name FROM region, nation
"""


def subtract_three(df: DataFrame) -> DataFrame:
    return (df.withColumn("remainder", F.col("remainder") - 3)
              .withColumn("steps", F.col("steps") + 1))


def iterate_until_below_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated subtraction of 3 from each part's size until below 3."""
    start = (read_table(spark, data_dir, "part").where(F.col("p_size").isNotNull())
             .select("p_partkey", F.col("p_size").alias("n"), F.col("p_size").alias("remainder"),
                     F.lit(0).alias("steps")))
    return iterate.iterate_until(start, subtract_three, lambda d: d["remainder"] >= 3).select(
        "p_partkey", "n", "remainder", F.col("steps").cast("int"))


ITERATE_UNTIL_SQL = """
SELECT p_partkey, p_size AS n,
       CASE WHEN p_size >= 3 THEN p_size % 3 ELSE p_size END AS remainder,
       CAST(CASE WHEN p_size >= 3 THEN p_size // 3 ELSE 0 END AS INTEGER) AS steps
FROM part WHERE p_size IS NOT NULL
"""


def smooth_toward_brand(df: DataFrame) -> DataFrame:
    """One whole-table step: every part's price moves halfway to its brand's mean. Parts without a
    brand are a group too."""
    means = df.groupBy("p_brand").agg(F.avg("price").alias("_mean"))
    return (df.join(means.withColumnRenamed("p_brand", "_brand"), F.col("p_brand").eqNullSafe(F.col("_brand")))
              .withColumn("price", (F.col("price") + F.col("_mean")) / 2).drop("_mean", "_brand"))


def iterate_fixed_smoothing(spark: SparkSession, data_dir: str, rounds: int = 6) -> DataFrame:
    """Part prices after ``rounds`` whole-table smoothing steps toward their brand mean."""
    start = read_table(spark, data_dir, "part").select(
        "p_partkey", "p_brand", "p_retailprice", F.col("p_retailprice").alias("price"))
    return iterate.iterate_fixed(start, smooth_toward_brand, rounds).select(
        "p_partkey", "p_brand", "p_retailprice", F.col("price").alias("smoothed_price"))

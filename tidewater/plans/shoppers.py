"""What shoppers do next, over ``user_behavior``: carts bought or abandoned, the items viewed one after
another, unique users to date and buyers who come back."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import iterate, ranking
from tidewater.session import checkpoint_root
from tidewater.sources.files import write_outputs
from tidewater.sources.tables import read_table

DAY = 86_400
CART_SECONDS = DAY
STEP_SECONDS = 30 * 60


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / DAY)


def _date() -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), _day("ts").cast("int"))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settled_carts(behavior: DataFrame) -> DataFrame:
    """For each item put into a cart, whether the same user bought it within 24 hours, and when that was settled.

    Only the day of the addition and the next one matter, so a purchase is looked for within days: it is
    copied to the day before its own, and a user with very many actions is spread over days."""
    acts = behavior.where(F.col("behavior").isin("cart", "buy")).select(
        "user_id", "item_id", "ts", (F.col("behavior") == "buy").alias("bought")).distinct()
    days = F.when(F.col("bought"), F.array(_day("ts"), _day("ts") - 1)).otherwise(F.array(_day("ts")))
    # backwards in time, so that the least purchase so far is the next one; equal times count together
    later = Window.partitionBy("user_id", "item_id", "day").orderBy(F.desc("ts"))
    found = (acts.withColumn("day", F.explode(days)).withColumn("purchase", F.min(F.when(F.col("bought"), F.col("ts"))).over(later))
             .where(~F.col("bought")))
    in_time = F.coalesce(F.col("purchase") < F.col("ts") + CART_SECONDS, F.lit(False))
    return found.select("user_id", "item_id", F.timestamp_seconds("ts").alias("cart_time"),
                        F.when(in_time, "bought").otherwise("abandoned").alias("outcome"),
                        F.timestamp_seconds(F.when(in_time, F.col("purchase")).otherwise(F.col("ts") + CART_SECONDS)).alias("outcome_time"))


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item put into a cart, bought or abandoned; both are written as outputs of their own."""
    found = settled_carts(read_table(spark, data_dir, "user_behavior"))
    outputs = write_outputs(found, "outcome", ["bought", "abandoned"], _new_folder(spark, "carts"))
    return outputs["bought"].unionByName(outputs["abandoned"]).select(*found.columns)


CART_OUTCOMES_SQL = """
WITH c AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'cart'),
p AS (SELECT c.*, (SELECT min(b.ts) FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
                   AND b.item_id = c.item_id AND b.ts >= c.ts AND b.ts < c.ts + 86400) AS bought_at FROM c)
SELECT user_id, item_id, make_timestamp(ts * 1000000) AS cart_time,
       CASE WHEN bought_at IS NULL THEN 'abandoned' ELSE 'bought' END AS outcome,
       make_timestamp(coalesce(bought_at, ts + 86400) * 1000000) AS outcome_time
FROM p
"""


def view_steps(behavior: DataFrame) -> DataFrame:
    """How often users went from one item straight to another within 30 minutes: (item_id, next_item_id, step_count).

    A user's views are cut into days, and a day also gets the next one's first 30 minutes, in which its
    last view may find its successor. So no task sorts all views of a user."""
    views = behavior.where(F.col("behavior") == "pv").select("user_id", "item_id", "ts").distinct()
    home = _day("ts")
    days = F.when(F.col("ts") - home * DAY <= STEP_SECONDS, F.array(home, home - 1)).otherwise(F.array(home))
    following = F.lead(F.struct("item_id", "ts")).over(Window.partitionBy("user_id", "day").orderBy("ts", "item_id"))
    steps = (views.withColumn("day", F.explode(days)).withColumn("next", following).where(F.col("day") == home)
             .where((F.col("next.ts") - F.col("ts") <= STEP_SECONDS) & (F.col("next.item_id") != F.col("item_id"))))
    return steps.groupBy("item_id", F.col("next.item_id").alias("next_item_id")).agg(F.count("*").alias("step_count"))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three items that users most often view right after each item."""
    steps = view_steps(read_table(spark, data_dir, "user_behavior"))
    top = ranking.top_n_per_group(steps, ["item_id"], [F.desc("step_count"), F.col("next_item_id")], 3)
    return top.select("item_id", F.col("rank").cast("int"), "next_item_id", "step_count")


VIEW_STEPS_SQL = """
v AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
n AS (SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
steps AS (SELECT item_id, next_item_id, count(*) AS step_count FROM n
          WHERE next_ts - ts <= 1800 AND next_item_id != item_id GROUP BY ALL)"""

NEXT_VIEWED_ITEMS_SQL = f"""
WITH {VIEW_STEPS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY step_count DESC, next_item_id) AS rank FROM steps)
SELECT item_id, CAST(rank AS INTEGER) AS rank, next_item_id, step_count FROM r WHERE rank <= 3
"""


def path_scores(items: DataFrame, steps: DataFrame, rounds: int = 20, passed_on: float = 0.85) -> DataFrame:
    """Score ``items`` (item_id) by the ``steps`` (item_id, next_item_id, step_count) that lead to them.

    All start with the same score. In every round an item passes the share ``passed_on`` of its score along its
    steps, by their number; one without steps passes it to all items alike. The rest of all scores is dealt
    out evenly. Each round joins small rows, one an item or step, and ends in a checkpoint."""
    total = items.count()
    if not total:
        return items.select("item_id", F.lit(0.0).alias("score"))
    leaving = steps.groupBy("item_id").agg(F.sum("step_count").alias("leaving"))
    links = steps.join(leaving, "item_id").select("item_id", "next_item_id", (F.col("step_count") / F.col("leaving")).alias("share"))
    links = links.checkpoint()  # read in every round
    start = items.join(leaving, "item_id", "left").select("item_id", F.col("leaving").isNull().alias("is_end"), F.lit(1 / total).alias("score"))

    def pass_on(scores: DataFrame) -> DataFrame:
        at_ends = scores.agg(F.coalesce(F.sum(F.when(F.col("is_end"), F.col("score"))), F.lit(0.0)).alias("at_ends"))
        received = scores.join(links, "item_id").groupBy(F.col("next_item_id").alias("item_id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("received"))
        score = passed_on * (F.coalesce("received", F.lit(0.0)) + F.col("at_ends") / total) + (1 - passed_on) / total
        return scores.join(received, "item_id", "left").crossJoin(F.broadcast(at_ends)).select("item_id", "is_end", score.alias("score"))

    return iterate.iterate_fixed(start.checkpoint(), pass_on, rounds, checkpoint_every=1).select("item_id", "score")


def item_path_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewed items, scored by how strongly users' browsing paths lead to them."""
    checkpoint_root(spark)
    behavior = read_table(spark, data_dir, "user_behavior")
    steps = view_steps(behavior).checkpoint()
    return path_scores(behavior.where(F.col("behavior") == "pv").select("item_id").distinct(), steps)


def store_daily_users(behavior: DataFrame, path: str) -> None:
    """Write a sketch of the users of each category and day below ``path``. Days that ``behavior`` holds replace
    those stored before, so a day can be added, or done again, without the others."""
    sketches = behavior.where("category_id IS NOT NULL").groupBy("category_id", _date().alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(14)).alias("users"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def users_to_date(stored: DataFrame) -> DataFrame:
    """Users of each category on each day, and up to that day, from the stored sketches. Sketches with 2^14
    counters are off by less than 1% as a rule."""
    so_far = F.hll_union_agg("users").over(Window.partitionBy("category_id").orderBy("day"))
    return stored.select("category_id", "day", F.hll_sketch_estimate("users").alias("users"),
                         F.hll_sketch_estimate(so_far).alias("users_to_date"))


def category_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique users of each category, for each day and up to it, from stored daily results."""
    path = _new_folder(spark, "daily-users")
    store_daily_users(read_table(spark, data_dir, "user_behavior"), path)
    return users_to_date(spark.read.schema("category_id int, users binary, day date").parquet(path))


# Exact counts; the job's estimates come near them.
CATEGORY_UNIQUE_USERS_SQL = """
WITH d AS (SELECT DISTINCT category_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, user_id
           FROM user_behavior WHERE category_id IS NOT NULL),
g AS (SELECT category_id, day, count(*) AS users FROM d GROUP BY ALL)
SELECT g.category_id, g.day, g.users, (SELECT count(DISTINCT d.user_id) FROM d WHERE d.category_id = g.category_id AND d.day <= g.day) AS users_to_date
FROM g
"""


def repeat_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first bought on a day, how many bought on each later day."""
    bought = read_table(spark, data_dir, "user_behavior").where(F.col("behavior") == "buy").select(
        "user_id", _date().alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    buyers = bought.withColumn("cohort_day", cohort).groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count("*").alias("buyers"))
    size = F.first("buyers").over(Window.partitionBy("cohort_day").orderBy("days_later"))  # all buy on their first day
    return buyers.withColumn("cohort_size", size)


REPEAT_BUYER_COHORTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior WHERE behavior = 'buy'),
f AS (SELECT user_id, min(day) AS cohort_day FROM b GROUP BY ALL)
SELECT f.cohort_day, CAST(b.day - f.cohort_day AS INTEGER) AS days_later, count(*) AS buyers,
       (SELECT count(*) FROM f g WHERE g.cohort_day = f.cohort_day) AS cohort_size
FROM b JOIN f USING (user_id) GROUP BY ALL
"""

"""Jobs on what shoppers do next, against SQL, plain Python and rows at the edges of their rules."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql, duck
from tidewater.plans import shoppers

ACTIONS = "user_id long, item_id long, category_id int, behavior string, ts long"
CASES = [(shoppers.cart_outcomes, shoppers.CART_OUTCOMES_SQL), (shoppers.next_viewed_items, shoppers.NEXT_VIEWED_ITEMS_SQL),
         (shoppers.repeat_buyer_cohorts, shoppers.REPEAT_BUYER_COHORTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    compare_with_sql(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_a_cart_is_bought_within_a_day(spark):
    noon = 19_000 * 86_400 + 43_200
    rows = [(1, 7, None, "cart", noon), (1, 7, None, "cart", noon), (1, 7, None, "buy", noon + 86_399),
            (2, 7, None, "cart", noon), (2, 7, None, "buy", noon + 86_400), (2, 7, None, "buy", noon - 1),
            (3, 7, None, "cart", noon), (3, 7, None, "buy", noon), (3, 8, None, "cart", noon), (4, 7, None, "cart ", noon)]
    found = shoppers.settled_carts(spark.createDataFrame(rows, ACTIONS)).select(
        "user_id", "item_id", "outcome", (F.unix_seconds("outcome_time") - noon).alias("after")).collect()
    assert sorted(map(tuple, found)) == [(1, 7, "bought", 86_399), (2, 7, "abandoned", 86_400), (3, 7, "bought", 0), (3, 8, "abandoned", 86_400)]


def test_steps_across_midnight_and_after_a_long_pause(spark):
    midnight = 19_000 * 86_400
    times = [(1, midnight - 1), (2, midnight + 1_799), (3, midnight + 1_799), (3, midnight + 2_000), (1, midnight + 3_801)]
    rows = [(5, item, None, "pv", ts) for item, ts in times]
    steps = shoppers.view_steps(spark.createDataFrame(rows + rows, ACTIONS)).collect()
    assert sorted(map(tuple, steps)) == [(1, 2, 1), (2, 3, 1)]  # then the same item again, and 1801 seconds of nothing


def test_path_scores_match_plain_rounds(spark):
    steps = {(1, 2): 3, (1, 3): 1, (2, 3): 2, (3, 1): 1, (4, 1): 5}
    items = [1, 2, 3, 4, 5]  # 5 has no step at all
    scores, leaving = dict.fromkeys(items, 1 / 5), Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    for _ in range(20):
        ends = sum(s for i, s in scores.items() if not leaving[i])
        scores = {i: 0.15 / 5 + 0.85 * (ends / 5 + sum(scores[a] * n / leaving[a] for (a, b), n in steps.items() if b == i)) for i in items}
    found = shoppers.path_scores(spark.createDataFrame([(i,) for i in items], "item_id long"),
                                 spark.createDataFrame([(a, b, n) for (a, b), n in steps.items()], "item_id long, next_item_id long, step_count long"))
    assert {r.item_id: r.score for r in found.collect()} == pytest.approx(scores)


def test_path_scores_sum_to_one(spark, sf001):
    found = shoppers.item_path_score(spark, sf001).agg(F.sum("score"), F.min("score") * F.count("*")).first()
    assert found[0] == pytest.approx(1) and found[1] >= 0.15 - 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_users_are_near_the_exact_numbers(spark, data_root, folder):
    exact = {r[:2]: r[2:] for r in duck(f"{data_root}/{folder}").execute(shoppers.CATEGORY_UNIQUE_USERS_SQL).fetchall()}
    found = {(r.category_id, r.day): (r.users, r.users_to_date) for r in shoppers.category_unique_users(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == exact.keys()
    for key, counts in found.items():
        assert all(abs(a - b) <= max(2, 0.05 * b) for a, b in zip(counts, exact[key]))


def test_a_day_can_be_stored_again(spark, scratch_dir):
    day = lambda n, users: spark.createDataFrame([(u, 1, 9, "pv", n * 86_400) for u in users], ACTIONS)
    shoppers.store_daily_users(day(0, [1, 2]).union(day(1, [1])), f"{scratch_dir}/daily")
    shoppers.store_daily_users(day(1, [2, 3, 3]), f"{scratch_dir}/daily")
    start = datetime(1970, 1, 1, tzinfo=timezone.utc).date()
    assert sorted((r.day, r.users, r.users_to_date) for r in shoppers.users_to_date(spark.read.parquet(f"{scratch_dir}/daily")).collect()) == [
        (start, 2, 2), (start + timedelta(1), 2, 3)]

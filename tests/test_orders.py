import pytest

from tests.conftest import assert_same_rows, compare_with_sql, rows_of
from tidewater.plans import orders as od

CASES = [
    ("owner_order_window_counts", od.OWNER_ORDER_WINDOW_COUNTS_SQL),
    ("owner_order_window_start_shifted", od.OWNER_ORDER_WINDOW_START_SHIFTED_SQL),
    ("owner_amount_totals", od.OWNER_AMOUNT_TOTALS_SQL),
    ("owner_sum_distinct", od.OWNER_SUM_DISTINCT_SQL),
    ("owner_amount_changelog", od.OWNER_AMOUNT_CHANGELOG_SQL),
    ("owner_one_orders_filter", od.OWNER_ONE_ORDERS_FILTER_SQL),
    ("orders_total_amount", od.ORDERS_TOTAL_AMOUNT_SQL),
    ("orders_top_ids", od.ORDERS_TOP_IDS_SQL),
    ("orders_hourly_extremes", od.ORDERS_HOURLY_EXTREMES_SQL),
    ("owners_with_orders", od.OWNERS_WITH_ORDERS_SQL),
    ("orders_owner_all_versions", od.ORDERS_OWNER_ALL_VERSIONS_SQL),
    ("orders_owner_interval_join", od.ORDERS_OWNER_INTERVAL_JOIN_SQL),
    ("orders_owner_asof", od.ORDERS_OWNER_ASOF_SQL),
    ("orders_late_split", od.ORDERS_LATE_SPLIT_SQL),
    ("orders_rolling_5s", od.ORDERS_ROLLING_5S_SQL),
    ("shop_running_amount", od.SHOP_RUNNING_AMOUNT_SQL),
    ("orders_groups_of_three", od.ORDERS_GROUPS_OF_THREE_SQL),
    ("owner_one_pattern", od.OWNER_ONE_PATTERN_SQL),
    ("owner_one_pattern_timeouts", od.OWNER_ONE_PATTERN_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_orders_job_matches_sql(spark, sf001, name, sql):
    compare_with_sql(getattr(od, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_orders_job_odd_rows(spark, odd, name, sql):
    compare_with_sql(getattr(od, name)(spark, odd), odd, sql)


def test_window_counts_as_sql_and_as_dataframe(spark, odd):
    rows = od.distinct_orders(spark, odd, "owner", "order_time")
    assert_same_rows(rows_of(od.owner_window_counts_sql(spark, rows)), rows_of(od.owner_window_counts(rows)))

import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import insights as ins

CASES = [
    (ins.address_alert_rates, ins.ADDRESS_ALERT_RATES_SQL),
    (ins.owner_late_share, ins.OWNER_LATE_SHARE_SQL),
    (ins.table_change_mix, ins.TABLE_CHANGE_MIX_SQL),
    (ins.hot_categories_top3, ins.HOT_CATEGORIES_TOP3_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insight_matches_sql(spark, sf001, fn, sql):
    compare_with_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insight_odd_rows(spark, odd, fn, sql):
    compare_with_sql(fn(spark, odd), odd, sql)

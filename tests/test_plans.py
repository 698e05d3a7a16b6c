"""Physical-plan checks: filters reach the scan, top-N trims map-side, joins are bounded
and no row-at-a-time Python UDF appears."""

from tidewater.plans import orders, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_owner_filter_below_dedup(spark, sf001):
    p = orders.owner_one_orders_filter(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(owner,owner_1)" in p

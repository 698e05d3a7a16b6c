import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import changes as ch

CASES = [
    ("cdc_normalize", ch.CDC_NORMALIZE_SQL),
    ("cdc_table_update_counts", ch.CDC_TABLE_UPDATE_COUNTS_SQL),
    ("cdc_counts_arrival_cutoff", ch.CDC_COUNTS_ARRIVAL_CUTOFF_SQL),
    ("cdc_old_values", ch.CDC_OLD_VALUES_SQL),
    ("change_message_dedup", ch.CHANGE_MESSAGE_DEDUP_SQL),
    ("change_watermark_audit", ch.CHANGE_WATERMARK_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_change_job_matches_sql(spark, sf001, name, sql):
    compare_with_sql(getattr(ch, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_change_job_odd_rows(spark, odd, name, sql):
    compare_with_sql(getattr(ch, name)(spark, odd), odd, sql)


def test_watermark_audit_of_no_messages(spark):
    from tidewater.sources.schemas import SCHEMAS
    empty = spark.createDataFrame([], SCHEMAS["change_messages"])
    out = ch.watermark_audit(empty, [])
    assert out.count() == 0
    assert out.columns == ["topic_partition", "topic_offset", "event_time", "partition_watermark",
                           "global_watermark"]

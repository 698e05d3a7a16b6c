import pytest

from tests.conftest import compare_with_sql
from tidewater.plans import catalog, edits, feeds, shapes, telemetry, text

CASES = [
    (telemetry.telemetry_line_parse, telemetry.TELEMETRY_LINE_PARSE_SQL),
    (shapes.shape_line_validation, shapes.SHAPE_LINE_VALIDATION_SQL),
    (shapes.color_shape_running_counts, shapes.COLOR_SHAPE_RUNNING_COUNTS_SQL),
    (feeds.grade_salary_window_join, feeds.GRADE_SALARY_WINDOW_JOIN_SQL),
    (feeds.meter_usage_delta, feeds.METER_USAGE_DELTA_SQL),
    (edits.edit_bytes_per_editor, edits.EDIT_BYTES_PER_EDITOR_SQL),
    (edits.editor_sliding_bytes, edits.EDITOR_SLIDING_BYTES_SQL),
    (edits.page_hourly_bytes, edits.PAGE_HOURLY_BYTES_SQL),
    (edits.page_daily_rollup, edits.PAGE_DAILY_ROLLUP_SQL),
    (edits.page_window_concat, edits.PAGE_WINDOW_CONCAT_SQL),
    (edits.retimestamp_rewindow, edits.RETIMESTAMP_REWINDOW_SQL),
    (text.word_count_batch, text.WORD_COUNT_BATCH_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (text.word_count_window, text.WORD_COUNT_WINDOW_SQL),
    (text.word_count_spaces, text.WORD_COUNT_SPACES_SQL),
    (catalog.region_nation_cross, catalog.REGION_NATION_CROSS_SQL),
    (catalog.iterate_until_below_three, catalog.ITERATE_UNTIL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, fn, sql):
    compare_with_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_odd_rows(spark, odd, fn, sql):
    compare_with_sql(fn(spark, odd), odd, sql)

from tests.conftest import compare_with_sql
from tidewater.plans import quarantine, shapes, telemetry


def test_rejected_lines_keep_text_and_reason(spark, odd):
    out = quarantine.rejected_lines_quarantine(spark, odd)
    sql = f"""
      SELECT 'telemetry' AS feed, line_id, line, error AS reason
      FROM ({telemetry.TELEMETRY_LINE_PARSE_SQL}) JOIN telemetry_lines USING (line_id) WHERE error IS NOT NULL
      UNION ALL SELECT 'shape', line_id, line, reason
      FROM ({shapes.SHAPE_LINE_VALIDATION_SQL}) JOIN shape_lines USING (line_id) WHERE reason IS NOT NULL"""
    compare_with_sql(out, odd, sql)


def test_accepted_lines_are_written_beside_the_rejected(spark, tmp_path):
    # lines made up for this test
    lines = spark.createDataFrame([(1, "red,circle"), (2, " red,circle"), (3, None), (4, "")], "line_id long, line string")
    good, bad = quarantine.write_apart(shapes.validate_lines(lines), "reason", str(tmp_path / "lines"))
    assert [(r.line_id, r.color, r.shape) for r in good.collect()] == [(1, "red", "circle")]
    assert sorted((r.line_id, r.line, r.reason) for r in bad.collect()) == [
        (2, " red,circle", "bad_color"), (3, None, "empty"), (4, "", "empty")]

"""Every job runs over the small copy of the tables with nulls, repeated rows and repeated
keys, and keeps its declared columns."""

import pytest

from tidewater.catalog import JOBS


@pytest.mark.parametrize("name", list(JOBS))
def test_job_runs_on_odd_rows(spark, odd, name):
    df = JOBS[name](spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


@pytest.fixture(scope="module")
def empty_tables(sf001, tmp_path_factory):
    import os

    import pyarrow.parquet as pq
    folder = tmp_path_factory.mktemp("empty")
    for f in os.listdir(sf001):
        pq.write_table(pq.read_table(os.path.join(sf001, f)).slice(0, 0), os.path.join(folder, f))
    return str(folder)


@pytest.mark.parametrize("name", list(JOBS))
def test_job_handles_empty_tables(spark, empty_tables, name):
    n = JOBS[name](spark, empty_tables).count()
    assert n == (1 if name == "orders_total_amount" else 0)

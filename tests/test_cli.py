import os

from tidewater.__main__ import main
from tidewater.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in JOBS)


def test_run_writes_parquet(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert main(["run", "orders_top_ids", sf001, out]) == 0
    assert [r.rank for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3]


def test_unknown_job(capsys, sf001, scratch_dir):
    assert main(["run", "no_such_job", sf001, scratch_dir]) == 2

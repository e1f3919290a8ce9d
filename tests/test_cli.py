"""The command line runs any job and stores its result."""

from martwright.__main__ import main, runnable_jobs
from oracle import data_dir


def test_every_job_is_runnable_by_name():
    names = runnable_jobs()
    for expected in ("refresh_reports", "orders_report", "bad_dates", "scan_lake_uri", "lines_per_supplier"):
        assert expected in names


def test_job_result_is_stored(spark, scratch):
    out = f"{scratch}/bad_dates"
    assert main(["bad_dates", "--root", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_target_reaches_the_quarantine_folder(spark, scratch):
    target = f"{scratch}/rejects"
    assert main(["lineitem_rejects", "--root", data_dir("odd"), "--target", target]) == 0
    assert spark.read.parquet(target).where("L_ORDERKEY is not null").count() == 0
    assert spark.read.parquet(target).count() > 0

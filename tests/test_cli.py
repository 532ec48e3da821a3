"""The command-line runner writes a job's result as Parquet."""

import tempfile

from plantline import cli


def test_cli_writes_the_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="plantline-cli-") + "/result"
    assert cli.main(["top_scrap_products", sf001, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.count() == 10
    assert back.columns == ["rank", "ProductID", "total_scrap_qty", "total_actual_qty", "scrap_rate"]


def test_every_job_is_offered():
    names = cli.job_names()
    assert "daily_refresh_run" in names and "defect_pareto" in names
    assert not [n for n in names if n.startswith("_")]

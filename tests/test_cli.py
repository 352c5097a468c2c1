"""The command line runs a job and stores its result."""

from carousel_analytics.__main__ import main


def test_cli_runs_a_job_with_parameters(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["pay_history", sf001, out, "--param", "pivot=2025-04-08"]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["user_id", "value_prop", "q_pays_past", "sum_pays_past"]

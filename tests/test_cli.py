"""The command-line runner finds every job and runs one."""

from tickflow.__main__ import main


def test_run_writes_a_new_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "answers")
    assert main(["run", "max_price_requests", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/price_requests.parquet").count()

"""Physical plans: pruning reaches the scan, top-1 needs no shuffle, no Python UDFs."""

import io
from contextlib import redirect_stdout

import pytest

from tickflow.jobs import curated, quotes


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_max_price_is_one_pruned_scan_without_shuffle(spark, small_dir):
    text = plan_text(curated.max_price(spark, small_dir))
    assert "TakeOrderedAndProject" in text and "Exchange" not in text
    assert "EqualTo(base,BTC)" in text and "GreaterThanOrEqual(date," in text
    assert len([line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]) == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(curated.range_max(spark, small_dir))
    assert "ReadSchema: struct<amount:float,date:date,base:string>" in text


@pytest.mark.parametrize(
    "job",
    [
     curated.max_price_requests, curated.daily_peaks, quotes.spot_snapshot,
     quotes.record_encode],
)
def test_no_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text

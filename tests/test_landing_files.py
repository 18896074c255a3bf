"""Landing folders of real files: read whole, and curated into a table by name."""

import pytest
from pyspark.sql.streaming import DataStreamReader

from tickflow.plans import files
from tickflow.plans.files import curate_files

FOLDER = "currency={}/year=2024/month=03/day=05/{}"
# made-up tick
TICK = '{{"amount":"{}","base":"{}","currency":"USD","timestamp_utc":"2024-03-05T10:00:0{}Z"}}'


def land(root, objects):
    for key, body in objects.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())


def test_driver_keeps_no_file_names(spark, tmp_path, monkeypatch):
    """New files are found without a file stream, whose driver remembers every name."""
    monkeypatch.delattr(DataStreamReader, "load")
    objects = {FOLDER.format(coin, f"{i}.gz"): TICK.format(i, coin, i) * (i % 3) for coin in ("BTC", "ETH") for i in range(5)}
    land(tmp_path / "landing", objects)
    run = lambda **kw: {r.object_key: r.rows_added for r in curate_files(spark, str(tmp_path / "landing"), str(tmp_path / "t"), "ticks_in_batches", **kw).collect()}
    want = {key: body.count("{") for key, body in objects.items()}
    assert run(coins=["BTC"]) == {key: n for key, n in want.items() if "=BTC" in key}
    assert run(max_files_per_trigger=2) == run() == want
    assert len(list((tmp_path / "t_loads" / "batches").iterdir())) == 4
    assert spark.table("ticks_in_batches").count() == sum(want.values())
    spark.sql("DROP TABLE ticks_in_batches")

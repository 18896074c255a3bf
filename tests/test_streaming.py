"""Restarts of checkpointed queries neither lose nor repeat rows."""

import datetime as dt

from tickflow.plans.curate import curate_objects
from tickflow.plans.incremental import curate_increment, table_rows


def tick(base, ts, amount):
    return f'{{"amount":"{amount}","base":"{base}","currency":"USD","timestamp_utc":"{ts}"}}'


def write_stream(spark, folder, payloads):
    rows = [(f"k{i}", bytearray(p.encode()), dt.datetime(2024, 1, 5, 10, 0)) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "partition_key string, data binary, arrival_ts timestamp").write.mode(
        "append"
    ).parquet(folder)


def test_jobs_resume_in_their_work_folder(spark, tmp_path):
    from tickflow.jobs import streams

    root = str(tmp_path)
    write_stream(spark, f"{root}/tick_stream.parquet", [tick("BTC", "2024-01-05T10:00:00Z", "30000")])
    key = "currency=BTC/year=2024/month=01/day=05/a"
    objects = [(key, tick("BTC", "2024-01-05T10:00:00Z", "30000"), 1, dt.datetime(2024, 1, 5))]
    spark.createDataFrame(objects, "object_key string, body string, size_bytes bigint, last_modified timestamp").write.parquet(
        f"{root}/landed_objects.parquet"
    )
    jobs = [streams.stream_consume, streams.ingest_stream, streams.stream_to_table, streams.stream_to_alerts, streams.file_arrival_stream]
    run_all = lambda: [job(spark, root, work_dir=f"{root}/work/{job.__name__}").count() for job in jobs]
    assert run_all() == [1, 1, 1, 1, 1]
    assert run_all() == [1, 1, 1, 1, 1]  # nothing new: nothing added
    write_stream(spark, f"{root}/tick_stream.parquet", [tick("BTC", "2024-01-05T11:00:00Z", "31000")])
    assert run_all() == [2, 2, 2, 2, 1]


def test_incremental_curation_is_grouping_independent(spark, tmp_path):
    bodies = [
        ("currency=BTC/year=2024/month=01/day=01/a", tick("BTC", "2024-01-01T00:00:00Z", "1") * 2),
        ("currency=ETH/year=2024/month=01/day=01/b", tick("ETH", "2024-01-01T01:00:00Z", "2")),
        ("currency=WBTC/year=2024/month=01/day=01/c", tick("WBTC", "2024-01-01T01:00:00Z", "3")),
        ("currency=XRP/year=2023/month=12/day=31/d", tick("XRP", "2023-12-31T23:00:00Z", "n/a")),
        ("errors/year=2024/month=01/day=01/hour=00/x/e", "{}"),
        ("currency=BTC/year=2024/month=1/day=01/f", tick("BTC", "2024-01-01T02:00:00Z", "4")),
    ]
    schema = "object_key string, body string, size_bytes bigint, last_modified timestamp"
    rows = [(k, b, len(b), dt.datetime(2024, 1, 1)) for k, b in bodies]
    one = str(tmp_path / "one")
    spark.createDataFrame(rows, schema).write.parquet(f"{one}/src")
    assert curate_increment(spark, f"{one}/src", f"{one}/t", f"{one}/ck") == (4, 4)
    assert curate_increment(spark, f"{one}/src", f"{one}/t", f"{one}/ck") == (0, 4)
    assert curate_increment(spark, f"{one}/src", f"{one}/t", f"{one}/ck", rows_before=4) == (0, 4)
    many = str(tmp_path / "many")
    for row in rows:
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{many}/src")
        curate_increment(spark, f"{many}/src", f"{many}/t", f"{many}/ck")
    assert table_rows(spark, f"{many}/t") == 4
    batch = curate_objects(spark.createDataFrame(rows, schema)).collect()
    assert len(batch) == 4


def test_bounded_micro_batches_land_the_same_lines(spark, small_dir, tmp_path):
    from collections import Counter

    from tickflow.jobs import streams

    folder_dir = str(tmp_path)
    spark.read.parquet(f"{small_dir}/tick_stream.parquet").repartition(3).write.parquet(
        f"{folder_dir}/tick_stream.parquet"
    )
    whole = streams.ingest_stream(spark, small_dir).collect()
    bounded = streams.ingest_stream(spark, folder_dir, max_files_per_trigger=1).collect()
    assert Counter(tuple(r) for r in bounded) == Counter(tuple(r) for r in whole)

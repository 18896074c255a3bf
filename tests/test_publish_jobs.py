"""Jobs whose output has open parts (random keys, JSON text): checked by their laws."""

import json
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import duckdb_rows
from tickflow.jobs import curated, quotes, streams

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
SQL_DIR = Path(__file__).resolve().parent.parent / "tickflow" / "jobs" / "sql"


def test_record_encode_round_trip(spark, medium_dir):
    encoded = {r.quote_id: json.loads(bytes(r.data).decode("utf-8")) for r in quotes.record_encode(spark, medium_dir).collect()}
    source = spark.read.parquet(f"{medium_dir}/quotes.parquet").collect()
    assert len(encoded) == len(source)
    for q in source:
        payload = encoded[q.quote_id]
        assert set(payload) == {"amount", "base", "currency", "timestamp_utc"}
        base, _, currency = q.pair.partition("-")
        assert payload["amount"] == q.amount
        assert payload["base"] == base and payload["currency"] == (currency if "-" in q.pair else None)
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$", payload["timestamp_utc"])


def test_publish_ticks_matches_snapshot(spark, medium_dir):
    out = quotes.publish_ticks(spark, medium_dir).collect()
    _, snap = duckdb_rows((SQL_DIR / "spot_snapshot.sql").read_text(), medium_dir)
    _, stamps = duckdb_rows((SQL_DIR / "stamp_poll_time.sql").read_text(), medium_dir)
    stamp = dict(stamps)
    expected = {(p, b): {"amount": a, "base": b, "currency": "USD", "timestamp_utc": stamp[p]} for p, b, _, _, _, a in snap}
    got = {(r.poll_id, r.base): json.loads(bytes(r.data).decode()) for r in out}
    assert got == expected
    assert len({r.partition_key for r in out}) == len(out)


def test_max_price_responses(spark, medium_dir):
    answers = {r.request_id: r for r in curated.max_price_requests(spark, medium_dir).collect() if r.status == "ok"}
    bodies = {r.request_id: json.loads(r.body) for r in curated.max_price_responses(spark, medium_dir).collect()}
    assert set(bodies) == set(answers)
    for rid, body in bodies.items():
        assert list(body) == ["datetime", "amount"]
        assert body["datetime"] == answers[rid].datetime.strftime("%Y-%m-%d %H:%M:%S.") + f"{answers[rid].datetime.microsecond // 1000:03d}"
        assert np.float32(float(body["amount"])) == np.float32(answers[rid].amount)
        mantissa = body["amount"].split("E")[0].replace("-", "").replace(".", "").strip("0")
        assert len(mantissa) <= 9


def test_buffered_delivery_caps_files(spark, small_dir):
    files = streams.buffered_delivery(spark, small_dir, records_per_file=4)
    assert files.agg(F.max("records")).first()[0] <= 4
    landed = streams.ingest_stream(spark, small_dir).count()
    assert files.agg(F.sum("records")).first()[0] == landed


def test_table_query_binds_parameters(spark, medium_dir):
    rows = curated.table_query(spark, medium_dir, args={"coin": "x' OR '1'='1"}).collect()
    assert rows == []
    rows = curated.table_query(spark, medium_dir).collect()
    assert rows and all(r.base == "BTC" for r in rows)
    with pytest.raises(ValueError):
        curated.table_query(spark, medium_dir, args={"start_date": "2024-02-30"})


def test_table_query_leaves_the_catalog_name_free(spark, small_dir):
    curated.table_query(spark, small_dir).collect()
    rows = streams.landing_answers(spark, small_dir)
    assert rows.count() == spark.read.parquet(f"{small_dir}/price_requests.parquet").count()

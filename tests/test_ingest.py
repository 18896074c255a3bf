"""Splitting, routing and dead-lettering stream payloads, on hand-made records."""

import datetime as dt

from pyspark.sql import functions as F

from tickflow.operators import ingest

ARRIVAL = dt.datetime(2024, 1, 5, 10, 30, 0)


def tick(base="BTC", ts="2024-01-05T10:00:00Z", amount="28000.50", extra=""):
    fields = [f'"amount": "{amount}"']
    if base is not None:
        fields.append(f'"base": "{base}"')
    fields.append('"currency": "USD"')
    fields.append(f'"timestamp_utc": "{ts}"')
    if extra:
        fields.append(extra)
    return "{" + ", ".join(fields) + "}"


A = tick()
B = tick(base="ETH", amount="2300.25")
PAYLOADS = {
    "single": A,
    "back_to_back": A + B,
    "pretty": A.replace(", ", ",\n  ") + "\n" + B.replace(", ", ",\n  "),
    "extra_field": tick(extra='"note": "}{ \\"quoted\\""'),
    "truncated": A + B[:20],
    "wrapped": '{"tick": ' + A + "}",
    "empty": "",
    "plain": "hello",
    "no_base": tick(base=None),
    "space_time": tick(ts="2024-01-05 10:00:00"),
    "fraction": tick(ts="2024-01-05T10:00:00.5Z"),
    "offset": tick(ts="2024-01-05T23:30:00-02:00"),
    "impossible": tick(ts="2024-02-30T00:00:00Z"),
    "late": tick(ts="2023-12-31T23:59:59Z"),
}
EXPECTED = {
    "single": (1, None),
    "back_to_back": (2, None),
    "pretty": (2, None),
    "extra_field": (1, None),
    "truncated": (0, "deaggregation_failed"),
    "wrapped": (0, "deaggregation_failed"),
    "empty": (0, "deaggregation_failed"),
    "plain": (0, "deaggregation_failed"),
    "no_base": (0, "routing_failed"),
    "space_time": (0, "routing_failed"),
    "fraction": (0, "routing_failed"),
    "offset": (0, "routing_failed"),
    "impossible": (0, "routing_failed"),
    "late": (1, None),
}


def stream_df(spark):
    rows = [(name, bytearray(text.encode("utf-8")), ARRIVAL) for name, text in PAYLOADS.items()]
    return spark.createDataFrame(rows, "partition_key string, data binary, arrival_ts timestamp")


def test_every_payload_lands_or_is_dead_lettered(spark):
    stream = stream_df(spark)
    landed = ingest.landing_lines(ingest.routing_keys(ingest.deaggregate(stream)))
    # partition_key carries the payload name; landing lines drop it, so count through the routed records
    routed = ingest.routing_keys(ingest.deaggregate(stream)).where("ok").groupBy("partition_key").count()
    counts = {r.partition_key: r["count"] for r in routed.collect()}
    letters = {r.partition_key: r.error_type for r in ingest.dead_letters(stream).collect()}
    for name, (n_landed, error) in EXPECTED.items():
        assert counts.get(name, 0) == n_landed, name
        assert letters.get(name) == error, name
    assert landed.count() == sum(n for n, _ in EXPECTED.values())


def test_landing_keys_and_lines(spark):
    routed = ingest.landing_lines(ingest.routing_keys(ingest.deaggregate(stream_df(spark))))
    rows = routed.collect()
    assert {(r.currency, r.year, r.month, r.day) for r in rows} == {
        ("BTC", "2024", "01", "05"), ("ETH", "2024", "01", "05"), ("BTC", "2023", "12", "31"),
    }
    assert all("\n" not in r.value and "\r" not in r.value for r in rows)
    extra = [r.value for r in rows if "note" in r.value]
    assert extra == [tick(extra='"note": "}{ \\"quoted\\""')]


def test_dead_letters_use_arrival_hour_and_exact_text(spark):
    letters = ingest.dead_letters(stream_df(spark)).collect()
    assert {(r.year, r.month, r.day, r.hour) for r in letters} == {("2024", "01", "05", "10")}
    no_base = [r for r in letters if r.partition_key == "no_base"][0]
    assert bytes(no_base.data).decode() == tick(base=None)


def test_stage_counts_laws(spark):
    stream = stream_df(spark)
    stages = {r.stage: (r.row_count, r.bytes) for r in ingest.stage_counts(stream).collect()}
    assert set(stages) == {"payloads", "records", "landed", "deaggregation_failed", "routing_failed"}
    assert stages["payloads"][0] == len(PAYLOADS)
    assert stages["landed"][0] + stages["routing_failed"][0] == stages["records"][0]
    split_payloads = stream.count() - stages["deaggregation_failed"][0]
    assert stages["payloads"][0] == stages["deaggregation_failed"][0] + split_payloads
    assert stages["payloads"][1] == sum(len(t.encode()) for t in PAYLOADS.values())
    assert stages["landed"][0] == sum(n for n, _ in EXPECTED.values())


def test_stage_counts_on_empty_stream(spark):
    empty = spark.createDataFrame([], "partition_key string, data binary, arrival_ts timestamp")
    stages = {r.stage: (r.row_count, r.bytes) for r in ingest.stage_counts(empty).collect()}
    assert all(v == (0, 0) for v in stages.values()) and len(stages) == 5


def test_records_rebuild_payload(spark):
    payload = "  " + A + "\n\t" + B + " "
    df = spark.createDataFrame([("k", bytearray(payload.encode()), ARRIVAL)], "partition_key string, data binary, arrival_ts timestamp")
    records = [r.record for r in ingest.deaggregate(df).orderBy("record_index").collect()]
    assert records == [A, B]
    stripped = payload
    for rec in records:
        stripped = stripped.replace(rec, "", 1)
    assert stripped.strip(" \t\r\n") == ""


def test_late_ticks_keep_their_event_date(spark):
    late = ingest.late_ticks(stream_df(spark)).select("partition_key", "year", "month", "day", F.col("arrival_date").cast("string"))
    assert [tuple(r) for r in late.collect()] == [("late", "2023", "12", "31", "2024-01-05")]

"""Rejected records repaired and landed, and alerts at each rise above the threshold."""

import json
import re
from ast import literal_eval
from datetime import UTC, datetime
from tickflow.operators.ingest import dead_letters
from tickflow.operators.replay import repaired

TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"


def expected_value(data):
    """The repaired tick of a reject as a dictionary, or None."""
    try:
        text = bytes(data).decode()
        tick = literal_eval(text) if text.startswith("{'") else json.loads(text)
        time = tick["timestamp_utc"]
        if not isinstance(tick["base"], str) or not re.fullmatch(TIME, time, re.ASCII):
            return None
        found = datetime.fromisoformat(re.sub(r"\.\d+", "", time))
        found = found.replace(tzinfo=found.tzinfo or UTC).astimezone(UTC)
        return tick | {"timestamp_utc": found.strftime("%Y-%m-%dT%H:%M:%SZ")}
    except (ValueError, SyntaxError, KeyError, TypeError):
        return None


def test_repairs_of_single_payloads(spark):
    # payloads made up for this test
    tick = lambda time: json.dumps({"base": "BTC", "timestamp_utc": time, "amount": "1"})
    payloads = {
        "{'base': 'BTC', 'amount': 1.5, 'timestamp_utc': '2024-03-01T10:00:00Z', 'note': None}": "2024-03-01T10:00:00Z",
        """{'base': "it's \\\\ \\n é", 'x': True, 'timestamp_utc': '2024-03-01 10:00:00.999'}""": "2024-03-01T10:00:00Z",
        tick("2024-03-01 23:30:00-02:00"): "2024-03-02T01:30:00Z",
        tick("2024-03-01T00:10:59.9+00:30"): "2024-02-29T23:40:59Z",
        tick("2024-03-01T00:10:00-00:30"): "2024-03-01T00:40:00Z",
        tick("2024-02-30 10:00:00"): None, tick("2024-03-01"): None, tick("2024-03-01  10:00:00"): None, tick(5): None,
        '{"timestamp_utc": "2024-03-01 10:00:00"}': None, "{'base': 'BTC'": None, "{'a': {'b': 1}}": None, "{1, 2}": None, "": None,
        "{'base': 'BTC', 'timestamp_utc': '2024-03-01T10:00:00Z', 'amount': nan}": None, "plain": None, "{" * 5000: None,
    }
    rows = spark.createDataFrame([(str(i), p.encode()) for i, p in enumerate(payloads)], "partition_key string, data binary")
    got = {r.letter.partition_key: r for r in repaired(dead_letters(rows.selectExpr("*", "timestamp '2024-03-05 00:00:00' as arrival_ts"))).collect()}
    assert len(got) == len(payloads)
    for i, (payload, time) in enumerate(payloads.items()):
        row = got[str(i)]
        assert row.recovered == (time is not None), payload
        if time is None:
            assert (row.currency, row.year, row.month, row.day, row.value) == (None,) * 5
        else:
            assert json.loads(row.value) == expected_value(payload.encode()) and json.loads(row.value)["timestamp_utc"] == time
            assert f"{row.year}-{row.month}-{row.day}" == time[:10] and row.currency == json.loads(row.value)["base"]

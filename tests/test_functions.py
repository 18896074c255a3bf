"""Column expressions on small hand-made rows, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from tickflow.functions import (
    exact_utc_instant,
    field_is_string,
    field_text,
    read_double,
    read_float,
    split_objects,
    text_date,
    url_decode_or_keep,
    utc_text,
    valid_text,
)

A = '{"amount":"28000.50","base":"BTC","currency":"USD","timestamp_utc":"2024-01-01T12:00:00Z"}'
B = '{"amount": "2300.25", "base": "ETH", "currency": "USD", "timestamp_utc": "2024-01-01T00:00:00Z"}'
PRETTY_B = '{\n  "amount": "2300.25",\n  "base": "ETH"\n}'


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


@pytest.mark.parametrize(
    "text, expected",
    [
        (A, [A]),
        (A + B, [A, B]),
        (A + "\n" + PRETTY_B + "\n", [A, PRETTY_B]),
        ('  {"x": "}{ \\" {", "base": "BTC"}  ', ['{"x": "}{ \\" {", "base": "BTC"}']),
        ('{"a": 1.5e3, "b": true, "c": null, "d": -0}', ['{"a": 1.5e3, "b": true, "c": null, "d": -0}']),
        ("{}", ["{}"]),
        (A + B[: len(B) // 2], None),
        ('{"tick": ' + A + "}", None),
        ("", None),
        ("   ", None),
        ("ping", None),
        ("{'amount': '1', 'base': 'BTC'}", None),
        ('{"a": [1, 2]}', None),
        ('{"a": 01}', None),
        ('{"a": "x"} junk', None),
        ('{"a": "tab\there"}', None),
        ('{"a": "\\q"}', None),
    ],
)
def test_split_objects(spark, text, expected):
    got = one_col(spark, [text]).select(split_objects(F.col("v")).alias("r")).first().r
    assert got == expected


def test_invalid_utf8_does_not_split(spark):
    df = spark.createDataFrame([(bytearray(b'{"a": "\xc3\x28"}'),), (bytearray(A.encode()),)], "d binary")
    got = [r.r for r in df.select(split_objects(valid_text(F.col("d"))).alias("r")).collect()]
    assert got == [None, [A]]


def test_field_text_keeps_number_text_and_decodes_strings(spark):
    rec = '{"amount": 28000.50, "base": "B\\u0054C", "currency": null, "flag": true, "x": "\\"amount\\": 9"}'
    row = one_col(spark, [rec]).select(
        field_text(F.col("v"), "amount").alias("amount"),
        field_text(F.col("v"), "base").alias("base"),
        field_text(F.col("v"), "currency").alias("currency"),
        field_text(F.col("v"), "missing").alias("missing"),
        field_text(F.col("v"), "flag").alias("flag"),
        field_is_string(F.col("v"), "amount").alias("amount_is_string"),
        field_is_string(F.col("v"), "base").alias("base_is_string"),
    ).first()
    assert row.amount == "28000.50"
    assert row.base == "BTC"
    assert row.currency is None and row.missing is None
    assert row.flag == "true"
    assert row.amount_is_string is False and row.base_is_string is True


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_exact_utc_instant_ignores_session_zone(spark, tz):
    texts = [
        "2024-01-05T10:00:00Z",
        "2024-02-29T23:59:59Z",
        "2024-02-30T00:00:00Z",
        "2023-02-29T12:00:00Z",
        "2024-01-05 10:00:00",
        "2024-01-05T10:00:00.5Z",
        "2024-01-05T23:30:00-02:00",
        "2024-1-5T10:00:00Z",
        "2024-01-05T24:00:00Z",
        None,
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        got = [
            r.t
            for r in one_col(spark, texts).select(utc_text(exact_utc_instant(F.col("v"))).alias("t")).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-01-05T10:00:00Z", "2024-02-29T23:59:59Z"] + [None] * 8


def test_text_date_reads_first_ten_characters(spark):
    texts = ["2024-03-05T10:00:00Z", "2024-03-05 junk", "2024-02-30T00:00:00Z", "2024-3-5T1", "2024", None]
    got = [r.d for r in one_col(spark, texts).select(text_date(F.col("v")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-03-05", "2024-03-05", None, None, None, None]


def test_price_text_as_numbers(spark):
    texts = [" 12.5 ", "NaN", "n/a", "1,234.50", "", None, "-5", "0", "1e3", "Infinity", "12.5f", "0x10",
             "27500.0005"]
    rows = one_col(spark, texts).select(read_double(F.col("v")).alias("d"), read_float(F.col("v")).alias("f")).collect()
    d = [r.d for r in rows]
    f = [r.f for r in rows]
    assert d[0] == 12.5 and math.isnan(d[1]) and d[2:6] == [None] * 4
    assert d[6:9] == [-5.0, 0.0, 1000.0] and d[9:12] == [None] * 3
    assert d[12] > 27500 and f[12] == 27500.0
    assert math.isnan(f[1])


def test_float_rounding_merges_close_prices(spark):
    rows = one_col(spark, ["131072.01", "131072.02"]).select(read_float(F.col("v")).alias("f")).collect()
    assert rows[0].f == rows[1].f


def test_url_decode_keeps_malformed_keys(spark):
    keys = ["currency%3DBTC/a+b", "a%zz", "x%E2%82%AC", "trail%", "plain"]
    got = [r.k for r in one_col(spark, keys).select(url_decode_or_keep(F.col("v")).alias("k")).collect()]
    assert got == ["currency=BTC/a b", "a%zz", "x€", "trail%", "plain"]


def test_repeated_keys_use_the_first_member(spark):
    recs = ['{"base": "BTC", "base": "ETH"}', '{"base": 5, "base": "ETH"}', '{"base": "B\\"C", "x": "\\u00e9"}']
    rows = one_col(spark, recs).select(
        field_text(F.col("v"), "base").alias("base"),
        field_is_string(F.col("v"), "base").alias("is_string"),
        field_text(F.col("v"), "x").alias("x"),
    ).collect()
    assert [(r.base, r.is_string) for r in rows] == [("BTC", True), ("5", False), ('B"C', True)]
    assert rows[2].x == "é"

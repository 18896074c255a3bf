"""Polls, pairs and the as-of join against brute force on hand-made quotes."""

import datetime as dt
import random

from tickflow.operators import quotes as qo

QUOTE_SCHEMA = "quote_id bigint, pair string, quote_ts timestamp, amount string"
POLL_SCHEMA = "poll_id bigint, poll_ts timestamp, coins array<string>"


def T(s):
    return dt.datetime.fromisoformat(s)


def test_snapshot_carries_over_midnight_and_breaks_ties(spark):
    quotes = spark.createDataFrame(
        [
            (1, "BTC-USD", T("2023-12-31 23:59:30"), "100.00"),
            (2, "BTC-USD", T("2024-01-01 00:01:00"), "101.00"),
            (3, "BTC-USD", T("2024-01-01 00:01:00"), "102.00"),
            (4, "ETH-USD", T("2024-01-01 00:00:30"), "10.00"),
        ],
        QUOTE_SCHEMA,
    )
    polls = spark.createDataFrame(
        [(1, T("2024-01-01 00:00:00"), ["BTC", "ETH", "XRP"]), (2, T("2024-01-01 00:01:00"), ["BTC", "ETH", "BTC"])],
        POLL_SCHEMA,
    )
    got = sorted((r.poll_id, r.base, r.amount) for r in qo.spot_snapshot(polls, quotes).collect())
    assert got == [(1, "BTC", "100.00"), (2, "BTC", "102.00"), (2, "ETH", "10.00")]


def brute_force(polls, quotes):
    out = set()
    for poll_id, poll_ts, coins in polls:
        for coin in set(c for c in coins if c is not None):
            pair = coin + "-USD"
            cands = [q for q in quotes if q[1] == pair and q[2] <= poll_ts and q[3] is not None]
            if cands:
                best = max(cands, key=lambda q: (q[2], q[0]))
                out.add((poll_id, coin, pair, best[0], best[3]))
    return out


def test_snapshot_matches_brute_force(spark):
    rng = random.Random(7)
    start = T("2024-02-01 00:00:00")
    pairs = ["BTC-USD", "ETH-USD", "XRP-USD", "btc-USD"]
    quotes = []
    for qid in range(1, 400):
        ts = start + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        if rng.random() < 0.1:
            ts = quotes[rng.randrange(len(quotes))][2] if quotes else ts  # shared time, another price
        amount = None if rng.random() < 0.05 else rng.choice([f"{rng.uniform(1, 90000):.2f}", "n/a", ""])
        quotes.append((qid, rng.choice(pairs), ts, amount))
    polls = []
    for pid in range(1, 40):
        ts = start + dt.timedelta(seconds=rng.randrange(-3600, 3 * 86400 + 3600), microseconds=rng.randrange(10**6))
        coins = rng.sample(["BTC", "ETH", "XRP", "btc", "DOGE"], k=rng.randrange(0, 4)) + (["BTC"] if pid % 5 == 0 else [])
        polls.append((pid, ts, coins))
    got = {
        (r.poll_id, r.base, r.pair, r.quote_id, r.amount)
        for r in qo.spot_snapshot(
            spark.createDataFrame(polls, POLL_SCHEMA), spark.createDataFrame(quotes, QUOTE_SCHEMA), bucket_seconds=1800
        ).collect()
    }
    assert got == brute_force(polls, quotes)


def test_latest_spot_prices_uses_time_not_id(spark):
    quotes = spark.createDataFrame(
        [(1, "BTC-USD", T("2024-01-02 00:00:00"), "2"), (2, "BTC-USD", T("2024-01-01 00:00:00"), "1"),
         (3, "btc-usd", T("2024-01-01 00:00:00"), "x"), (4, "BTC-USD", T("2024-01-03 00:00:00"), None)],
        QUOTE_SCHEMA,
    )
    got = sorted((r.pair, r.quote_id) for r in qo.latest_spot_prices(quotes).collect())
    assert got == [("BTC-USD", 1), ("btc-usd", 3)]
    as_of = sorted((r.pair, r.quote_id) for r in qo.latest_spot_prices(quotes, "2024-01-01 12:00:00").collect())
    assert as_of == [("BTC-USD", 2), ("btc-usd", 3)]


def test_encode_round_trip(spark):
    from pyspark.sql import functions as F

    from tickflow.functions.records import field_text, split_objects

    quotes = spark.createDataFrame(
        [(1, "BTC-USD", T("2024-01-01 00:00:01.9"), "28000.50"), (2, "NOPAIR", T("2024-01-01 00:00:00"), None),
         (3, "A-B-C", T("2024-01-01 00:00:00"), 'we"ird')],
        QUOTE_SCHEMA,
    )
    enc = qo.encode_quotes(quotes).withColumn("rec", F.element_at(split_objects(F.col("data").cast("string")), 1))
    got = {
        r.quote_id: (r.amount, r.base, r.currency, r.ts)
        for r in enc.select(
            "quote_id",
            field_text(F.col("rec"), "amount").alias("amount"),
            field_text(F.col("rec"), "base").alias("base"),
            field_text(F.col("rec"), "currency").alias("currency"),
            field_text(F.col("rec"), "timestamp_utc").alias("ts"),
        ).collect()
    }
    assert got == {
        1: ("28000.50", "BTC", "USD", "2024-01-01T00:00:01Z"),
        2: (None, "NOPAIR", None, "2024-01-01T00:00:00Z"),
        3: ('we"ird', "A", "B-C", "2024-01-01T00:00:00Z"),
    }


def test_split_pair_on_any_column(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("BTC-USD",), ("A-B-C",), ("NOPAIR",), ("-X",)], "p string")
    base, currency = qo.split_pair(F.col("p"))
    got = [tuple(r) for r in df.select(base, currency).collect()]
    assert got == [("BTC", "USD"), ("A", "B-C"), ("NOPAIR", None), ("", "X")]

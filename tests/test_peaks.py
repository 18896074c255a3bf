"""Max-price questions on hand-made curated ticks (ties, other coins, boundaries)."""

import datetime as dt

import pytest

from tickflow.operators import peaks
from tickflow.operators.requests import answer_requests, parse_requests

# (row number, amount, base, datetime) -- made-up ticks around a year boundary
ROWS = [
    (1, 28000.5, "BTC", "2023-12-31 23:59:59"),
    (2, 27500.0, "BTC", "2024-01-01 00:00:00"),
    (3, 27500.0005, "BTC", "2024-01-01 00:01:00"),
    (4, 28000.5, "BTC", "2024-01-01 12:00:00"),
    (5, 28000.5, "BTC", "2024-01-02 23:59:59"),
    (6, 29000.0, "BTC", "2024-01-03 00:00:00"),
    (7, 28000.5, "ETH", "2024-01-01 06:00:00"),
    (8, 2300.25, "ETH", "2024-01-01 00:00:00"),
    (9, 2300.25, "ETH", "2024-01-01 00:00:00"),
    (10, 0.615, "XRP", "2024-02-29 05:00:00"),
    (11, None, "BTC", "2024-01-01 00:02:00"),
    (12, float("nan"), "BTC", "2024-01-01 00:03:00"),
]


@pytest.fixture(scope="module")
def ticks(spark):
    data = []
    for n, amount, base, when in ROWS:
        t = dt.datetime.fromisoformat(when)
        data.append((n, amount, "USD", t.date(), t, base, t.year, t.month, t.day, t.hour))
    return spark.createDataFrame(
        data,
        "n int, amount float, currency string, date date, datetime timestamp, base string, "
        "year int, month int, day int, hour int",
    )


def times(df):
    return sorted(str(r.datetime) for r in df.collect())


def test_max_price_earliest_tie(ticks):
    r = peaks.max_price(ticks, "BTC", "2024-01-01", "2024-01-02").collect()
    assert [(str(x.datetime), x.amount) for x in r] == [("2024-01-01 12:00:00", 28000.5)]
    r = peaks.max_price(ticks, "BTC", "2024-1-2", "2024-1-2").collect()
    assert [str(x.datetime) for x in r] == ["2024-01-02 23:59:59"]


def test_no_answer_cases(ticks):
    assert peaks.max_price(ticks, "btc", "2024-01-01", "2024-01-02").count() == 0
    assert peaks.max_price(ticks, "BTC", "2024-01-02", "2024-01-01").count() == 0
    assert peaks.max_price(ticks, "WBTC", "2024-01-01", "2024-01-01").count() == 0
    with pytest.raises(ValueError):
        peaks.max_price(ticks, "BTC", "2024-02-30", "2024-03-01")


def test_range_max_always_one_row(ticks):
    assert [r.max_amount for r in peaks.range_max(ticks, "BTC", "2025-01-01", "2025-01-02").collect()] == [None]
    assert [r.max_amount for r in peaks.range_max(ticks, "XRP", "2024-02-29", "2024-02-29").collect()] == [
        pytest.approx(0.615)
    ]


def test_ties_and_table_scope(ticks):
    assert times(peaks.max_price_all_ties(ticks, "BTC", "2024-01-01", "2024-01-02")) == [
        "2024-01-01 12:00:00", "2024-01-02 23:59:59",
    ]
    semi = times(peaks.peak_semi_join(ticks, "BTC", "2024-01-01", "2024-01-02"))
    assert semi == ["2023-12-31 23:59:59", "2024-01-01 06:00:00", "2024-01-01 12:00:00", "2024-01-02 23:59:59"]
    scope = peaks.max_price_table_scope(ticks, "ETH", "2024-01-01", "2024-01-01").collect()
    assert [str(r.datetime) for r in scope] == ["2023-12-31 23:59:59"]
    assert peaks.max_price_table_scope(ticks, "BTC", "2025-01-01", "2025-01-01").count() == 0


def test_float_storage_merges_threshold_neighbours(ticks):
    # 27500.0005 is stored as the float 27500.0, so both rows tie at the range's peak
    assert times(peaks.max_price_all_ties(ticks, "BTC", "2024-01-01", "2024-01-01")) == [
        "2024-01-01 12:00:00"
    ]
    rows = peaks.coin_date_filter(ticks, "BTC", "2024-01-01", "2024-01-01").collect()
    assert len(rows) == 5  # null and NaN rows are kept by the filter


def test_daily_peaks_law(ticks):
    daily = {(r.base, str(r.date)): (r.peak, str(r.peak_datetime), r.ticks) for r in peaks.daily_peaks(ticks).collect()}
    assert daily[("BTC", "2024-01-01")] == (28000.5, "2024-01-01 12:00:00", 5)
    assert daily[("ETH", "2024-01-01")][2] == 3
    coins = {r.base: (str(r.datetime), r.amount) for r in peaks.coin_peaks(ticks, "2024-01-01", "2024-01-02").collect()}
    assert coins == {"BTC": ("2024-01-01 12:00:00", 28000.5), "ETH": ("2024-01-01 06:00:00", 28000.5)}


def test_requests(spark, ticks):
    # made-up request parameters, including an injection attempt
    params = [
        {"coin": "BTC", "start_date": "2024-01-01", "end_date": "2024-01-02"},
        {"coin": "BTC", "start_date": "2024-1-2", "end_date": "2024-1-2"},
        {"coin": "BTC", "start_date": "2024-01-01", "end_date": "2024-01-03"},
        {"coin": "ETH", "start_date": "2024-01-01", "end_date": "2024-01-01"},
        {"coin": "XRP", "start_date": "2024-02-29", "end_date": "2024-02-29"},
        {"coin": "btc", "start_date": "2024-01-01", "end_date": "2024-01-02"},
        {"coin": "BTC", "start_date": "2024-01-02", "end_date": "2024-01-01"},
        {"coin": "WBTC", "start_date": "2024-01-01", "end_date": "2024-01-01"},
        {"coin": "x' OR '1'='1", "start_date": "2024-01-01", "end_date": "2024-01-02"},
        {"coin": "BTC", "start_date": "2024-02-30", "end_date": "2024-03-01"},
        {"start_date": "2024-01-01", "end_date": "2024-01-02"},
        {"coin": "BTC", "start_date": "2024/01/01", "end_date": "2024-01-02"},
        {"coin": "BTC", "start_date": " 2024-01-01", "end_date": "2024-01-02", "format": "json"},
        {"coin": None, "start_date": "2024-01-01", "end_date": "2024-01-02"},
    ]
    requests = spark.createDataFrame(
        [(i, p, dt.datetime(2024, 3, 1)) for i, p in enumerate(params)],
        "request_id bigint, params map<string,string>, received_ts timestamp",
    )
    got = {r.request_id: (r.status, str(r.datetime) if r.datetime else None) for r in answer_requests(requests, ticks).collect()}
    assert got == {
        0: ("ok", "2024-01-01 12:00:00"),
        1: ("ok", "2024-01-02 23:59:59"),
        2: ("ok", "2024-01-03 00:00:00"),
        3: ("ok", "2024-01-01 06:00:00"),
        4: ("ok", "2024-02-29 05:00:00"),
        5: ("no_data", None),
        6: ("no_data", None),
        7: ("no_data", None),
        8: ("no_data", None),
        9: ("invalid", None),
        10: ("invalid", None),
        11: ("invalid", None),
        12: ("invalid", None),
        13: ("invalid", None),
    }
    valid = {r.request_id: r.valid for r in parse_requests(requests).collect()}
    assert valid[6] is True and valid[9] is False


def test_scope_and_tie_modes(ticks):
    args = (ticks, "BTC", "2024-01-01", "2024-01-02")
    assert times(peaks.max_price(*args, ties="all")) == times(peaks.max_price_all_ties(*args))
    assert times(peaks.max_price(*args, scope="table", ties="all")) == times(peaks.peak_semi_join(*args))
    assert times(peaks.max_price(*args, scope="table")) == ["2023-12-31 23:59:59"]
    with pytest.raises(ValueError):
        peaks.max_price(*args, scope="everything")


def test_request_answers_agree_with_single_questions(spark, medium_dir):
    from tickflow.jobs import curated

    ticks = spark.read.parquet(f"{medium_dir}/curated_ticks.parquet")
    answers = [r for r in curated.max_price_requests(spark, medium_dir).collect() if r.status == "ok"]
    assert answers
    for r in sorted(answers, key=lambda a: a.request_id)[:12]:
        single = peaks.max_price(ticks, r.coin, r.start_date, r.end_date).collect()
        assert [(s.datetime, s.amount) for s in single] == [(r.datetime, r.amount)]

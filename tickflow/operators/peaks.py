"""Max-price questions over curated ticks.

``max_price`` finds a coin's highest price within an inclusive date range
and the earliest time it occurred.  The ``date`` column decides membership,
null and NaN prices never count, and coins compare exactly.  Variants:

* ``max_price_all_ties``  every counted row at the peak;
* ``peak_semi_join``      every row of the *whole* table priced at the
  range's peak, whatever its coin or date (the classic ``amount IN
  (SELECT max ...)`` form, kept for compatibility);
* ``max_price_table_scope`` the earliest row of that semi-join.

For many questions at once, ticks are first reduced to one peak per coin
and day (:func:`daily_peaks`), which shrinks the table to coins x days
rows; range questions then combine daily peaks.

Earliest-at-peak is computed as the minimum of ``struct(-amount,
datetime)``: one aggregate that map-side combines before the shuffle, so
a hot coin never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_PARAM = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def parse_date_param(value: str | dt.date) -> dt.date:
    """A date parameter written ``yyyy-M-d`` (month and day may be unpadded).

    Raises ``ValueError`` for anything else or an impossible date.
    """
    if isinstance(value, dt.date):
        return value
    m = _DATE_PARAM.fullmatch(str(value))
    if not m:
        raise ValueError(f"not a yyyy-M-d date: {value!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def valid_amount(amount: Column) -> Column:
    """A price that counts: neither null nor NaN."""
    return amount.isNotNull() & ~F.isnan(amount)


def _peak_key(amount: Column, when: Column) -> Column:
    # min over (-amount, datetime) = highest amount, then earliest time
    return F.struct((-amount).alias("neg_amount"), when.alias("datetime"))


def coin_date_filter(
    ticks: DataFrame, coin: str, start_date, end_date, prune_partitions: bool = False
) -> DataFrame:
    """Rows of ``coin`` (exact match) with ``start_date <= date <= end_date``.

    ``prune_partitions`` adds the same bounds on ``make_date(year, month,
    day)`` so that a table partitioned by those columns skips whole folders;
    use it only on tables whose partition values come from the same time
    as ``date``, as the curated table's do.
    """
    start, end = parse_date_param(start_date), parse_date_param(end_date)
    cond = (F.col("base") == F.lit(coin)) & F.col("date").between(F.lit(start), F.lit(end))
    if prune_partitions:
        cond = cond & F.make_date("year", "month", "day").between(F.lit(start), F.lit(end))
    return ticks.where(cond)


def range_max(ticks: DataFrame, coin: str, start_date, end_date, **kw) -> DataFrame:
    """Exactly one row: ``max_amount``, the highest counted price, null if none."""
    rows = coin_date_filter(ticks, coin, start_date, end_date, **kw)
    return rows.agg(F.max(F.when(valid_amount(F.col("amount")), F.col("amount"))).alias("max_amount"))


def max_price(
    ticks: DataFrame, coin: str, start_date, end_date, scope: str = "range", ties: str = "first", **kw
) -> DataFrame:
    """``(datetime, amount)`` of the coin's peak price in the inclusive date range.

    ``scope="range"`` matches the peak within the coin's range;
    ``scope="table"`` matches it against every row of the table.
    ``ties="first"`` keeps the earliest time; ``ties="all"`` every row at the
    peak.  The default is planned as a top-1 (``TakeOrderedAndProject``):
    one pruned scan, no shuffle.  No counted price gives no rows.
    """
    if (scope, ties) == ("range", "all"):
        return max_price_all_ties(ticks, coin, start_date, end_date, **kw)
    if (scope, ties) == ("table", "all"):
        return peak_semi_join(ticks, coin, start_date, end_date, **kw)
    if (scope, ties) == ("table", "first"):
        return max_price_table_scope(ticks, coin, start_date, end_date, **kw)
    if (scope, ties) != ("range", "first"):
        raise ValueError(f"scope must be 'range' or 'table' and ties 'first' or 'all', not {scope!r}, {ties!r}")
    rows = coin_date_filter(ticks, coin, start_date, end_date, **kw).where(valid_amount(F.col("amount")))
    return rows.select("datetime", "amount").orderBy(F.col("amount").desc(), F.col("datetime").asc()).limit(1)


def max_price_all_ties(ticks: DataFrame, coin: str, start_date, end_date, **kw) -> DataFrame:
    """Every counted row ``(datetime, amount)`` at the range's peak; repeats kept."""
    rows = coin_date_filter(ticks, coin, start_date, end_date, **kw)
    peak = range_max(ticks, coin, start_date, end_date, **kw).where(F.col("max_amount").isNotNull())
    # the peak is a single row, so broadcasting it is bounded by construction
    return rows.join(F.broadcast(peak), rows["amount"] == peak["max_amount"], "left_semi").select("datetime", "amount")


def peak_semi_join(ticks: DataFrame, coin: str, start_date, end_date, **kw) -> DataFrame:
    """``(datetime, amount)`` of every row of the whole table priced at the range's peak."""
    peak = range_max(ticks, coin, start_date, end_date, **kw).where(F.col("max_amount").isNotNull())
    return ticks.join(F.broadcast(peak), ticks["amount"] == peak["max_amount"], "left_semi").select(
        "datetime", "amount"
    )


def max_price_table_scope(ticks: DataFrame, coin: str, start_date, end_date, **kw) -> DataFrame:
    """The range's peak with the earliest time of any table row at that price; none if no peak."""
    matches = peak_semi_join(ticks, coin, start_date, end_date, **kw)
    return (
        matches.agg(F.min("datetime").alias("datetime"), F.max("amount").alias("amount"))
        .where(F.col("amount").isNotNull())
    )


def daily_peaks(ticks: DataFrame) -> DataFrame:
    """One row per ``(base, date)`` with a counted price.

    Columns: ``base, date, peak, peak_datetime, ticks``; ``ticks`` counts
    every row of that coin and date, null and NaN prices and repeats
    included.
    """
    amount = F.col("amount")
    best = F.min(F.when(valid_amount(amount), _peak_key(amount, F.col("datetime"))))
    agg = ticks.groupBy("base", "date").agg(best.alias("best"), F.count(F.lit(1)).alias("ticks"))
    return agg.where(F.col("best").isNotNull()).select(
        "base",
        "date",
        (-F.col("best.neg_amount")).cast("float").alias("peak"),
        F.col("best.datetime").alias("peak_datetime"),
        "ticks",
    )


def coin_peaks(ticks: DataFrame, start_date, end_date) -> DataFrame:
    """For every coin with a counted price in the range: ``base, datetime, amount``."""
    start, end = parse_date_param(start_date), parse_date_param(end_date)
    rows = ticks.where(F.col("date").between(F.lit(start), F.lit(end)) & valid_amount(F.col("amount")))
    best = rows.groupBy("base").agg(F.min(_peak_key(F.col("amount"), F.col("datetime"))).alias("best"))
    return best.select(
        "base", F.col("best.datetime").alias("datetime"), (-F.col("best.neg_amount")).cast("float").alias("amount")
    )

"""Hourly candles and gaps of the tick feed, from curated ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.peaks import valid_amount

MINUTES_A_DAY = 24 * 60


def hourly_candles(ticks: DataFrame) -> DataFrame:
    """``base, hour_start, open, high, low, close, ticks`` of each coin and UTC hour with a counted price.

    Null and NaN prices don't count.  Of several prices at the hour's first or
    last time, the highest is its opening or closing price.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("datetime") / 3600) * 3600)
    rows = ticks.where(valid_amount(F.col("amount"))).select("base", hour.alias("hour_start"), "datetime", "amount")
    return rows.groupBy("base", "hour_start").agg(
        F.min(F.struct("datetime", (-F.col("amount")).alias("below"))).alias("first"),
        F.max("amount").alias("high"), F.min("amount").alias("low"),
        F.max(F.struct("datetime", "amount")).alias("last"), F.count("*").alias("ticks"),
    ).select("base", "hour_start", (-F.col("first.below")).alias("open"), "high", "low", F.col("last.amount").alias("close"), "ticks")


def feed_gaps(ticks: DataFrame) -> DataFrame:
    """``base, gap_start, gap_end, minutes`` of each unbroken stretch of UTC minutes in which a coin got no tick.

    Ticks count whatever their price.  Only stretches between a coin's first and
    last tick are listed.  Minutes are compared within a day, and days by their
    first and last minutes, so no task sorts all ticks of one coin.
    """
    minute = F.floor(F.unix_seconds("datetime") / 60)
    covered = ticks.select("base", minute.alias("minute")).distinct().withColumn("day", F.floor(F.col("minute") / MINUTES_A_DAY))
    within = covered.select(
        "base", F.lag("minute").over(Window.partitionBy("base", "day").orderBy("minute")).alias("before"), F.col("minute").alias("after")
    )
    days = covered.groupBy("base", "day").agg(F.min("minute").alias("after"), F.max("minute").alias("last"))
    between = days.select("base", F.lag("last").over(Window.partitionBy("base").orderBy("day")).alias("before"), "after")
    time = lambda m: F.timestamp_seconds(m * 60)
    return within.unionAll(between).where("after - before > 1").select(
        "base", time(F.col("before") + 1).alias("gap_start"), time(F.col("after") - 1).alias("gap_end"),
        (F.col("after") - F.col("before") - 1).alias("minutes"),
    )

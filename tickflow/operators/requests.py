"""Max-price requests answered as one job.

A request is a parameter map with ``coin``, ``start_date`` and ``end_date``
(other keys are ignored).  The coin is taken unchanged and only ever bound
as a value, never pasted into SQL text.  Dates are ``yyyy-M-d``: four-digit
year, one- or two-digit month and day, a real date, nothing around it.

Answers come from daily peaks: ticks shrink to one row per coin and day,
requests join those rows on the coin and the inclusive date range, and the
best ``(-peak, earliest time)`` per request wins.  The join grows with the
number of requests times the days they span, never with the tick count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.render import shortest_float_text
from tickflow.functions.times import utc_text
from tickflow.operators.peaks import daily_peaks

REQUEST_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
ANSWER_COLUMNS = ["request_id", "coin", "start_date", "end_date", "status", "datetime", "amount"]

OK = "ok"
NO_DATA = "no_data"
INVALID = "invalid"


def request_date(text: Column) -> Column:
    """``yyyy-M-d`` text as a real date, else null."""
    return F.when(text.rlike(REQUEST_DATE), F.try_to_date(text, "yyyy-M-d"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, coin, start_date, end_date, valid`` for every request."""
    params = F.col("params")
    return requests.select(
        "request_id",
        F.try_element_at(params, F.lit("coin")).alias("coin"),
        request_date(F.try_element_at(params, F.lit("start_date"))).alias("start_date"),
        request_date(F.try_element_at(params, F.lit("end_date"))).alias("end_date"),
    ).withColumn(
        "valid", F.col("coin").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )


def answer_requests(requests: DataFrame, ticks: DataFrame | None = None, peaks: DataFrame | None = None) -> DataFrame:
    """One row per request with status ``ok``, ``no_data`` or ``invalid`` and the peak if ok.

    Give either the curated ``ticks`` or their precomputed daily ``peaks``.
    Columns: :data:`ANSWER_COLUMNS`.
    """
    parsed = parse_requests(requests)
    if peaks is None:
        peaks = daily_peaks(ticks)
    peaks = peaks.select("base", "date", "peak", "peak_datetime")
    askable = F.col("valid") & (F.col("start_date") <= F.col("end_date"))
    # a left join keeps every request; only askable ones meet the daily peaks of their coin and range
    joined = parsed.join(
        peaks,
        askable & (parsed["coin"] == peaks["base"]) & peaks["date"].between(parsed["start_date"], parsed["end_date"]),
        "left",
    )
    best = F.min(
        F.when(
            F.col("peak").isNotNull(),
            F.struct((-F.col("peak")).alias("neg_amount"), F.col("peak_datetime").alias("datetime")),
        )
    )
    answered = joined.groupBy("request_id", "coin", "start_date", "end_date", "valid").agg(best.alias("best"))
    status = (
        F.when(~F.col("valid"), F.lit(INVALID))
        .when(F.col("best").isNull(), F.lit(NO_DATA))
        .otherwise(F.lit(OK))
    )
    return answered.select(
        "request_id",
        "coin",
        "start_date",
        "end_date",
        status.alias("status"),
        F.col("best.datetime").alias("datetime"),
        (-F.col("best.neg_amount")).cast("float").alias("amount"),
    )


def response_bodies(answers: DataFrame) -> DataFrame:
    """JSON bodies ``{"datetime": ..., "amount": ...}`` (both strings) for ``ok`` answers."""
    body = F.to_json(
        F.struct(
            utc_text(F.col("datetime"), with_millis=True, iso=False).alias("datetime"),
            shortest_float_text(F.col("amount")).alias("amount"),
        )
    )
    return answers.where(F.col("status") == F.lit(OK)).select("request_id", body.alias("body"))

"""Tick time parsing and rendering, independent of the session time zone.

Ticks carry ``timestamp_utc`` text written ``yyyy-MM-ddTHH:mm:ssZ``.  Only
that exact form, naming a real instant, is accepted: no fractions, offsets
or space separators, and no impossible dates such as 2024-02-30.  The
instant is built with an explicit UTC zone, and rendering goes through
epoch arithmetic, so neither depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
ANY_UTC = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])(?:\.[0-9]+)?"
    r"(?:Z|([+-](?:[01][0-9]|2[0-3])):([0-5][0-9]))?\z"
)
TEXT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000


def _int_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def exact_utc_instant(text: Column) -> Column:
    """The instant named by exact ``yyyy-MM-ddTHH:mm:ssZ`` text, else null."""
    instant = F.try_make_timestamp(
        _int_at(text, 1, 4),
        _int_at(text, 6, 2),
        _int_at(text, 9, 2),
        _int_at(text, 12, 2),
        _int_at(text, 15, 2),
        _int_at(text, 18, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(EXACT_UTC), instant)


def any_utc_instant(text: Column) -> Column:
    """The instant, cut to whole seconds, of a date and time with ``T`` or a space between them, else null.

    A fraction and ``Z`` or an offset such as ``-02:00`` may follow; without
    either the time is UTC.
    """
    part = lambda n: F.regexp_extract(text, ANY_UTC, n)
    local = exact_utc_instant(F.concat(part(1), F.lit("T"), part(2), F.lit("Z")))
    minutes = F.concat(F.substring(part(3), 1, 1), part(4)).try_cast("int")  # the hours' sign counts for them too
    offset = F.coalesce(part(3).try_cast("int") * 3600 + minutes * 60, F.lit(0))
    return F.timestamp_seconds(F.unix_seconds(local) - offset)


def is_exact_utc_text(text: Column) -> Column:
    """True when ``text`` is exact ``yyyy-MM-ddTHH:mm:ssZ`` naming a real instant."""
    return F.coalesce(exact_utc_instant(text).isNotNull(), F.lit(False))


def text_date(text: Column) -> Column:
    """The first ten characters of ``text`` read as a real ``yyyy-MM-dd`` date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(TEXT_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(F.floor(_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_parts(ts: Column) -> dict[str, Column]:
    """UTC year, month, day, hour, minute and second of ``ts`` as integers."""
    day_start = F.floor(_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    second_of_day = F.floor((_micros(ts) - day_start) / F.lit(1_000_000)).cast("int")
    date = utc_date(ts)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": (second_of_day / 3600).cast("int"),
        "minute": ((second_of_day % 3600) / 60).cast("int"),
        "second": (second_of_day % 60).cast("int"),
    }


def utc_text(ts: Column, with_millis: bool = False, iso: bool = True) -> Column:
    """``ts`` in UTC cut to whole seconds: ``yyyy-MM-ddTHH:mm:ssZ``.

    With ``iso=False`` and ``with_millis=True`` it is ``yyyy-MM-dd HH:mm:ss.SSS``.
    """
    p = utc_parts(ts)
    date_text = F.date_format(utc_date(ts), "yyyy-MM-dd")
    if iso:
        text = F.format_string("%sT%02d:%02d:%02dZ", date_text, p["hour"], p["minute"], p["second"])
    elif with_millis:
        millis = F.floor(F.pmod(_micros(ts), F.lit(1_000_000)) / F.lit(1000)).cast("int")
        text = F.format_string("%s %02d:%02d:%02d.%03d", date_text, p["hour"], p["minute"], p["second"], millis)
    else:
        text = F.format_string("%s %02d:%02d:%02d", date_text, p["hour"], p["minute"], p["second"])
    return F.when(ts.isNotNull(), text)


def padded_utc_keys(ts: Column) -> dict[str, Column]:
    """Zero-padded year, month, day and hour strings of ``ts`` in UTC."""
    p = utc_parts(ts)
    return {
        "year": F.format_string("%04d", p["year"]),
        "month": F.format_string("%02d", p["month"]),
        "day": F.format_string("%02d", p["day"]),
        "hour": F.format_string("%02d", p["hour"]),
    }


def truncate_to_second(ts: Column) -> Column:
    """``ts`` cut down (never rounded) to whole seconds."""
    return F.timestamp_seconds(F.floor(_micros(ts) / F.lit(1_000_000)))

"""Typed curated ticks from landing records.

A curated tick keeps the payload's own ``base`` and ``currency``, its price
rounded to a 32-bit float (the table's storage type), the event ``datetime``
in UTC, the ``date`` read from the first ten characters of the time text,
and integer ``year, month, day, hour`` partition values.  Records without a
string ``base`` or an exact ``yyyy-MM-ddTHH:mm:ssZ`` time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import read_number
from tickflow.functions.times import exact_utc_instant, text_date

CURATED_COLUMNS = ["amount", "currency", "date", "datetime", "base", "year", "month", "day", "hour"]
CURATED_SCHEMA = (
    "amount FLOAT, currency STRING, date DATE, datetime TIMESTAMP, base STRING, "
    "year INT, month INT, day INT, hour INT"
)
PARTITION_COLUMNS = ["base", "year", "month", "day", "hour"]
DEFAULT_COINS = ("BTC", "ETH", "XRP")


def time_parts(records: DataFrame, ts_col: str = "timestamp_utc") -> DataFrame:
    """Add integer ``year, month, day, hour`` of an exact UTC time text; all null otherwise."""
    ts = F.col(ts_col)
    exact = exact_utc_instant(ts).isNotNull()
    return records.withColumns(
        {
            "year": F.when(exact, F.substring(ts, 1, 4).cast("int")),
            "month": F.when(exact, F.substring(ts, 6, 2).cast("int")),
            "day": F.when(exact, F.substring(ts, 9, 2).cast("int")),
            "hour": F.when(exact, F.substring(ts, 12, 2).cast("int")),
        }
    )


def event_date(records: DataFrame, ts_col: str = "timestamp_utc") -> DataFrame:
    """Add ``date``: the first ten characters of the time text read as ``yyyy-MM-dd``."""
    return records.withColumn("date", text_date(F.col(ts_col)))


def event_datetime(records: DataFrame, ts_col: str = "timestamp_utc") -> DataFrame:
    """Replace the time text with ``datetime``, the exact UTC instant or null."""
    return records.withColumn("datetime", exact_utc_instant(F.col(ts_col))).drop(ts_col)


def curated_schema(amount_type: str = "float") -> str:
    """The curated table's schema with prices stored as ``amount_type``."""
    return CURATED_SCHEMA.replace("amount FLOAT", f"amount {amount_type.upper()}", 1)


def amount_cast(records: DataFrame, amount_col: str = "amount", amount_type: str = "float") -> DataFrame:
    """Replace price text with its nearest ``amount_type`` value (32-bit float by default).

    ``amount_type="decimal(20,8)"`` keeps prices that floats would merge
    (131072.01 and 131072.02 are the same float) apart.
    """
    return records.withColumn(amount_col, read_number(F.col(amount_col), amount_type))


def curate_records(records: DataFrame, amount_type: str = "float") -> DataFrame:
    """Landing records (tick fields as text) to curated ticks with :data:`CURATED_COLUMNS`."""
    keep = F.col("base_is_string") & exact_utc_instant(F.col("timestamp_utc")).isNotNull()
    typed = records.where(keep)
    typed = time_parts(typed)
    typed = event_date(typed)
    typed = typed.withColumn("currency", F.col("payload_currency"))
    typed = event_datetime(typed)
    typed = amount_cast(typed, amount_type=amount_type)
    return typed.select(*CURATED_COLUMNS)

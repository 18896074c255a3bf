"""Landing-zone objects to tick records.

The landing zone holds one object per delivered file, keyed
``currency=<coin>/year=<yyyy>/month=<MM>/day=<dd>/<name>`` where the folder
value ``currency`` is the coin (the tick's ``base``), not the quote
currency.  Bodies hold ticks back to back, one per line or pretty-printed.
Objects are rows ``(object_key, body)``; the transforms below keep every
record, repeats included, and never merge a payload field with a folder
value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.keys import CURATED_DATA_KEY, DATA_KEY, data_key_parts, error_key_parts
from tickflow.functions.records import field_is_string, field_text, members, split_objects
from tickflow.functions.times import exact_utc_instant

TICK_FIELDS = ("amount", "base", "currency", "timestamp_utc")


def data_objects(objects: DataFrame, key_col: str = "object_key", strict_dates: bool = False) -> DataFrame:
    """Data objects only, with their folder values ``currency, year, month, day`` as written.

    With ``strict_dates`` the date folders must be ``yyyy``, ``MM`` and ``dd``.
    """
    parts = data_key_parts(F.col(key_col), CURATED_DATA_KEY if strict_dates else DATA_KEY)
    objects = objects.where(F.col(key_col).startswith("currency="))
    return objects.withColumns({k: parts[k] for k in ("currency", "year", "month", "day")}).where(
        parts["name"].isNotNull()
    )


def split_bodies(objects: DataFrame, body_col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """One row per flat JSON object of each body: ``record_index`` from 0 and ``record`` text.

    Bodies that are empty or do not split give no rows.  ``keep`` names the
    object columns carried onto every record.
    """
    keep = list(keep)
    return objects.select(*keep, F.posexplode(split_objects(F.col(body_col))).alias("record_index", "record"))


def with_tick_fields(records: DataFrame, record_col: str = "record", prefix: str = "") -> DataFrame:
    """Add the tick fields ``amount, base, currency, timestamp_utc`` as text.

    The payload's own ``currency`` becomes ``payload_currency`` so that it
    never collides with the landing folder value.  ``base_is_string`` tells
    whether ``base`` is a JSON string.
    """
    rec = F.col(record_col)
    names = {"amount": "amount", "base": "base", "currency": "payload_currency", "timestamp_utc": "timestamp_utc"}
    cols: dict[str, Column] = {prefix + out: field_text(rec, src) for src, out in names.items()}
    cols[prefix + "base_is_string"] = field_is_string(rec, "base")
    return records.withColumns(cols)


def landing_records(
    objects: DataFrame, coins: Iterable[str] | None = None, strict_dates: bool = False
) -> DataFrame:
    """Every tick record of the data objects, with folder values and tick fields as text.

    ``coins`` keeps only objects whose folder value equals one of them
    exactly (case-sensitive, no trimming).  Columns: ``object_key,
    record_index, currency, year, month, day, amount, base, payload_currency,
    timestamp_utc`` plus ``record`` and ``base_is_string``.
    """
    if coins is not None:
        coins = list(coins)
        # a key-prefix predicate reaches the scan, so other coins' bodies are skipped early
        prefix = F.lit(False)
        for coin in coins:
            prefix = prefix | F.col("object_key").startswith(f"currency={coin}/")
        objects = objects.where(prefix)
    data = data_objects(objects, strict_dates=strict_dates)
    if coins is not None:
        data = data.where(F.col("currency").isin(coins))
    records = split_bodies(data, keep=["object_key", "currency", "year", "month", "day"])
    return with_tick_fields(records)


LANDING_SCAN_COLUMNS = [
    "object_key",
    "record_index",
    "currency",
    "year",
    "month",
    "day",
    "amount",
    "base",
    "payload_currency",
    "timestamp_utc",
]


def routable(base_is_string: Column, timestamp_text: Column) -> Column:
    """A tick can be placed in time and coin: ``base`` is a string and the time is exact UTC."""
    return base_is_string & exact_utc_instant(timestamp_text).isNotNull()


def error_records(objects: DataFrame) -> DataFrame:
    """Delivery-failure records kept under ``errors/``, one per non-empty JSON-object line.

    Columns: ``object_key, line_index, year, month, day, hour, error_type,
    error_code, error_message, arrival_ts, raw``.  ``raw`` is the base64
    ``rawData`` decoded, null if missing or not valid base64.
    """
    parts = error_key_parts(F.col("object_key"))
    folders = {k: parts[k] for k in ("year", "month", "day", "hour", "error_type")}
    errors = (
        objects.where(F.col("object_key").startswith("errors/"))
        .withColumns(folders)
        .where(parts["name"].isNotNull())
    )
    lines = F.filter(F.split(F.col("body"), r"\r?\n"), lambda s: s != F.lit(""))
    exploded = errors.select(
        "object_key", "year", "month", "day", "hour", "error_type",
        F.posexplode(lines).alias("line_index", "line"),
    )
    schema = "errorCode STRING, errorMessage STRING, arrivalTimestamp BIGINT, rawData STRING"
    # text after the object would break either the array or the object put around the line
    is_object = (
        F.json_object_keys(F.col("line")).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"line":'), "line", F.lit("}"))).isNotNull()
    )
    parsed = exploded.where(is_object).withColumn(
        "j", F.from_json(F.col("line"), schema)
    )
    raw = F.col("j.rawData")
    valid_b64 = raw.rlike(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    return parsed.select(
        "object_key",
        F.col("line_index").cast("int").alias("line_index"),
        "year", "month", "day", "hour", "error_type",
        F.col("j.errorCode").alias("error_code"),
        F.col("j.errorMessage").alias("error_message"),
        F.timestamp_millis(F.col("j.arrivalTimestamp")).alias("arrival_ts"),
        F.when(valid_b64, F.try_to_binary(raw, F.lit("base64"))).alias("raw"),
    )


def record_fields(objects: DataFrame) -> DataFrame:
    """``field, type, records``: how many records of the data objects have each field with each JSON type."""
    found = split_bodies(data_objects(objects)).select(F.explode(members(F.col("record"))).alias("m"))
    return found.groupBy("m.field", "m.type").agg(F.count("*").alias("records"))

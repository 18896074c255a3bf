"""Stream records to landing lines and dead letters.

A stream record is ``(partition_key, data, arrival_ts)``.  Its payload is
split into flat JSON objects; a payload that is not a clean sequence of such
objects (empty, plain text, truncated, nested, single-quoted or invalid
UTF-8) fails whole as ``deaggregation_failed``.  Each object routes to the
landing folder ``currency=<base>/year=<yyyy>/month=<MM>/day=<dd>`` taken
from its own event time, so late ticks land under their event date however
late they arrive; an object without a string ``base`` or an exact
``yyyy-MM-ddTHH:mm:ssZ`` time fails alone as ``routing_failed``.  Dead
letters are filed by the record's arrival hour, not the tick's time.

Everything here is stateless and row-local, so the same functions serve a
batch DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.records import field_is_string, field_text, split_objects, valid_text
from tickflow.functions.times import exact_utc_instant, padded_utc_keys, utc_date

DEAGGREGATION_FAILED = "deaggregation_failed"
ROUTING_FAILED = "routing_failed"
LANDING_PARTITIONS = ["currency", "year", "month", "day"]
DEAD_LETTER_PARTITIONS = ["year", "month", "day", "hour", "error_type"]


def with_records(stream: DataFrame) -> DataFrame:
    """Add ``records``: the payload's flat JSON objects, or null when it does not split."""
    return stream.withColumn("records", split_objects(valid_text(F.col("data"))))


def deaggregate(stream: DataFrame) -> DataFrame:
    """One row per object of every payload that splits.

    Columns: ``partition_key, arrival_ts, record_index, record``.
    """
    return with_records(stream).select(
        "partition_key",
        "arrival_ts",
        F.posexplode(F.col("records")).alias("record_index", "record"),
    ).withColumn("record_index", F.col("record_index").cast("int"))


def route_ok(record: Column) -> Column:
    """True when the object has a string ``base`` and an exact UTC ``timestamp_utc``."""
    ts_text = field_text(record, "timestamp_utc")
    return field_is_string(record, "base") & F.coalesce(exact_utc_instant(ts_text).isNotNull(), F.lit(False))


def routing_keys(records: DataFrame) -> DataFrame:
    """Add ``ok`` and the landing keys ``currency, year, month, day`` (null unless ok).

    ``currency`` is the tick's ``base`` unchanged (case and white space
    kept); year, month and day are the padded fields of ``timestamp_utc``.
    """
    rec = F.col("record")
    ts_text = field_text(rec, "timestamp_utc")
    ok = route_ok(rec)
    return records.withColumns(
        {
            "ok": ok,
            "currency": F.when(ok, field_text(rec, "base")),
            "year": F.when(ok, F.substring(ts_text, 1, 4)),
            "month": F.when(ok, F.substring(ts_text, 6, 2)),
            "day": F.when(ok, F.substring(ts_text, 9, 2)),
        }
    )


def landing_lines(routed: DataFrame) -> DataFrame:
    """Routed objects as landing lines: keys plus ``value``, the object's text without line breaks."""
    return routed.where(F.col("ok")).select(
        *LANDING_PARTITIONS, F.regexp_replace(F.col("record"), r"[\r\n]", "").alias("value")
    )


def _arrival_keys() -> dict[str, Column]:
    return padded_utc_keys(F.col("arrival_ts"))


def dead_letters(stream: DataFrame) -> DataFrame:
    """Every rejected payload or object with its error type and arrival-hour keys.

    Columns: ``partition_key, arrival_ts, error_type, year, month, day,
    hour, data``; ``data`` is the whole payload, or the failed object's text
    exactly as it appeared.  One pass: each payload expands to its objects
    (or to one row when it does not split), and each object is routed once.
    """
    rows = with_records(stream).select(
        "partition_key", "arrival_ts", "data", F.explode_outer(F.col("records")).alias("record")
    )
    unsplit = F.col("record").isNull()
    failed = rows.where(unsplit | ~route_ok(F.col("record")))
    keys = _arrival_keys()
    return failed.select(
        "partition_key",
        "arrival_ts",
        F.when(unsplit, F.lit(DEAGGREGATION_FAILED)).otherwise(F.lit(ROUTING_FAILED)).alias("error_type"),
        *[keys[k].alias(k) for k in ("year", "month", "day", "hour")],
        F.when(unsplit, F.col("data")).otherwise(F.encode(F.col("record"), "UTF-8")).alias("data"),
    )


def late_ticks(stream: DataFrame) -> DataFrame:
    """Routed objects whose UTC arrival date differs from their event date."""
    routed = routing_keys(deaggregate(stream)).where(F.col("ok"))
    arrival_date = utc_date(F.col("arrival_ts"))
    event_date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return routed.select(
        "partition_key", "arrival_ts", arrival_date.alias("arrival_date"), *LANDING_PARTITIONS
    ).where(F.col("arrival_date") != event_date)


def stage_counts(stream: DataFrame) -> DataFrame:
    """Row and byte counts of each ingest stage, in one pass over the stream.

    Stages: ``payloads``, ``records``, ``landed``, ``deaggregation_failed``
    and ``routing_failed``; every stage appears, with 0 when empty.  Each
    payload expands to its records (or one empty row when it does not
    split), every record is routed once, and one global aggregate sums it all.
    """
    rows = with_records(stream).select(
        F.octet_length(F.col("data")).cast("long").alias("payload_bytes"),
        F.col("records").isNull().alias("unsplit"),
        F.posexplode_outer(F.col("records")).alias("pos", "record"),
    )
    is_record = F.col("record").isNotNull()
    routed = route_ok(F.col("record"))
    per_row = rows.select(
        # count each payload once: on its first record, or on its only row when it does not split
        F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.col("payload_bytes")).alias("payload_bytes"),
        F.when(F.col("unsplit"), F.col("payload_bytes")).alias("unsplit_bytes"),
        F.when(is_record, F.octet_length(F.col("record")).cast("long")).alias("record_bytes"),
        F.when(is_record & routed, F.octet_length(F.regexp_replace(F.col("record"), r"[\r\n]", "")).cast("long"))
        .alias("landed_bytes"),
        F.when(is_record & ~routed, F.octet_length(F.col("record")).cast("long")).alias("failed_bytes"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    totals = per_row.agg(
        F.count("payload_bytes").alias("payloads"), total("payload_bytes").alias("payload_bytes"),
        F.count("record_bytes").alias("records"), total("record_bytes").alias("record_bytes"),
        F.count("landed_bytes").alias("landed"), total("landed_bytes").alias("landed_bytes"),
        F.count("unsplit_bytes").alias("unsplit"), total("unsplit_bytes").alias("unsplit_bytes"),
        F.count("failed_bytes").alias("failed"), total("failed_bytes").alias("failed_bytes"),
    )
    return totals.select(
        F.expr(
            "stack(5,"
            " 'payloads', payloads, payload_bytes,"
            " 'records', records, record_bytes,"
            " 'landed', landed, landed_bytes,"
            f" '{DEAGGREGATION_FAILED}', unsplit, unsplit_bytes,"
            f" '{ROUTING_FAILED}', failed, failed_bytes)"
            " as (stage, row_count, bytes)"
        )
    ).select("stage", F.col("row_count").cast("long"), F.col("bytes").cast("long"))

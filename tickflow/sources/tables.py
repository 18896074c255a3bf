"""Input tables.

Each table is Parquet at ``<data_dir>/<name>.parquet`` (a file or a folder
of files).  Streaming reads need a folder or a glob; :func:`stream_path`
gives a glob that matches exactly that one table, file or folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "tick_stream": "partition_key STRING, data BINARY, arrival_ts TIMESTAMP",
    "landed_objects": "object_key STRING, body STRING, size_bytes BIGINT, last_modified TIMESTAMP",
    "file_events": (
        "event_id BIGINT, received_ts TIMESTAMP, Records ARRAY<STRUCT<eventName: STRING, eventTime: STRING, "
        "s3: STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING, size: BIGINT>>>>"
    ),
    "curated_ticks": (
        "amount FLOAT, currency STRING, date DATE, datetime TIMESTAMP, base STRING, "
        "year INT, month INT, day INT, hour INT"
    ),
    "quotes": "quote_id BIGINT, pair STRING, quote_ts TIMESTAMP, amount STRING",
    "polls": "poll_id BIGINT, poll_ts TIMESTAMP, coins ARRAY<STRING>",
    "price_requests": "request_id BIGINT, params MAP<STRING, STRING>, received_ts TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly table ``name``; file-stream sources need a glob or a folder."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of table ``name`` with its declared schema (no inference)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))

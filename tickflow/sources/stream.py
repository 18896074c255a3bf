"""The record stream as a folder of Parquet files.

Records are ``(partition_key, data, arrival_ts)``.  Publishing appends
payloads under fresh random UUID keys, so one coin's records have no
guaranteed order; consuming reads the folder as a stream with that fixed
envelope schema.  Another broker is a matter of ``format`` and options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = "partition_key STRING, data BINARY, arrival_ts TIMESTAMP"


def publish(payloads: DataFrame, stream_dir: str, data_col: str = "data", keep: list[str] | None = None) -> None:
    """Append each payload to the stream under a new random UUID partition key."""
    keep = keep or []
    records = payloads.select(
        *keep,
        F.expr("uuid()").alias("partition_key"),
        F.col(data_col).alias("data"),
        F.current_timestamp().alias("arrival_ts"),
    )
    records.write.mode("append").parquet(stream_dir)


def read_stream_folder(spark: SparkSession, stream_dir: str, extra_schema: str = "") -> DataFrame:
    """Batch read of a stream folder with the envelope schema (plus ``extra_schema`` columns)."""
    schema = ENVELOPE + (", " + extra_schema if extra_schema else "")
    return spark.read.schema(schema).parquet(stream_dir)


def consume(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stream folder (or glob) with the fixed envelope schema."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)

"""Jobs over vendor quotes and poll instants (``quotes``, ``polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import quotes as qo
from tickflow.session import run_folder
from tickflow.sources.stream import publish, read_stream_folder
from tickflow.sources.tables import read_table


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polls")


def latest_spot_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every pair's latest quoted price as of ``as_of`` (default: after every quote)."""
    return qo.latest_spot_prices(_quotes(spark, data_dir), as_of)


def symbol_pairs(spark: SparkSession, data_dir: str, quote_currency: str = qo.DEFAULT_QUOTE_CURRENCY) -> DataFrame:
    """One ``<coin>-USD`` pair per poll and distinct listed coin."""
    return qo.symbol_pairs(_polls(spark, data_dir), quote_currency)


def stamp_poll_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's UTC time text, cut to whole seconds."""
    return qo.stamp_poll_time(_polls(spark, data_dir))


def spot_snapshot(spark: SparkSession, data_dir: str, quote_currency: str = qo.DEFAULT_QUOTE_CURRENCY) -> DataFrame:
    """As-of join: each poll and listed pair with the latest quote at or before the poll."""
    return qo.spot_snapshot(_polls(spark, data_dir), _quotes(spark, data_dir), quote_currency)


def record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote encoded as a UTF-8 JSON tick payload."""
    return qo.encode_quotes(_quotes(spark, data_dir))


def publish_snapshot(spark: SparkSession, data_dir: str, stream_dir: str) -> None:
    """Publish one stream record per poll and listed coin with a quote, tagged with its source."""
    ticks = qo.snapshot_ticks(_polls(spark, data_dir), _quotes(spark, data_dir))
    publish(ticks, stream_dir, keep=["poll_id", "base"])


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each poll's ticks to the record stream and read the stream back."""
    stream_dir = f"{run_folder(spark, 'publish_ticks')}/stream"
    publish_snapshot(spark, data_dir, stream_dir)
    return read_stream_folder(spark, stream_dir, "poll_id BIGINT, base STRING").select(
        "poll_id", "base", "partition_key", "data"
    )

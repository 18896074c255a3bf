"""Streaming jobs: the pipelines run as checkpointed Structured Streaming queries.

Input tables are read as streams of arriving rows (``tick_stream`` records,
``landed_objects`` objects, ``file_events`` notifications,
``price_requests`` requests).  Each job runs its queries until everything
available is consumed (``availableNow``), then returns what its sinks hold.
Sinks and checkpoints live in a new folder under the shared work folder, or in
``work_dir``: with that of an earlier run, a job takes up only rows that it
hasn't read and returns all that its sinks hold.  ``files_per_folder`` spreads
each folder of a write over that many tasks, for coins too hot for one.
``max_files_per_trigger`` bounds each micro-batch when an input arrives as
many files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.records import split_objects, valid_text
from tickflow.jobs.notifications import ALERT_OUTPUT, start_notification_alerts
from tickflow.jobs.quotes import publish_snapshot
from tickflow.operators.alerts import DEFAULT_COIN, DEFAULT_THRESHOLD, DEFAULT_UNIT, alerts
from tickflow.operators.curate import DEFAULT_COINS
from tickflow.operators.ingest import dead_letters, deaggregate
from tickflow.operators.landing import split_bodies, with_tick_fields
from tickflow.operators.peaks import daily_peaks
from tickflow.operators.replay import repaired
from tickflow.operators.requests import ANSWER_COLUMNS, answer_requests
from tickflow.plans.curate import curate_landing_lines, curate_objects
from tickflow.session import run_folder
from tickflow.sources.curated import create_table, read_curated, restored_ticks, run_table, sync_partitions
from tickflow.sources.outputs import ANSWER_SCHEMA, read_outbox
from tickflow.sources.stream import ENVELOPE, consume
from tickflow.sources.tables import read_table, read_table_stream
from tickflow.sources.zones import LANDING_SCHEMA, read_landing
from tickflow.streaming.peaks import read_live_peaks, start_live_peaks
from tickflow.streaming.queries import (
    await_all,
    start_curate,
    start_dead_letters,
    start_landing,
    start_outbox,
    start_repaired,
    start_request_answers,
    start_sink,
)



def stream_consume(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Consume the record stream with its fixed envelope into a checkpointed copy."""
    root = work_dir or run_folder(spark, "stream_consume")
    records = read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)
    q = start_sink(records, f"{root}/records", f"{root}/_checkpoint")
    await_all(q)
    return spark.read.schema(ENVELOPE).parquet(f"{root}/records")


def run_ingest(
    stream: DataFrame, root: str, trigger: dict | None = None, max_records_per_file: int | None = None,
    files_per_folder: int = 1,
) -> tuple[str, str]:
    """Run the landing and dead-letter queries of ``stream``; sinks under ``root``."""
    landing, errors = f"{root}/landing", f"{root}/errors"
    await_all(
        start_landing(stream, landing, f"{root}/_checkpoints/landing", trigger, max_records_per_file, files_per_folder),
        start_dead_letters(stream, errors, f"{root}/_checkpoints/errors", landing, trigger, files_per_folder),
    )
    return landing, errors


def ingest_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Split, route and land the record stream; dead-letter the rest; read the landing back."""
    root = work_dir or run_folder(spark, "ingest_stream")
    records = read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)
    landing, _ = run_ingest(records, root, files_per_folder=files_per_folder)
    return read_landing(spark, landing).select("currency", "year", "month", "day", "value")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Repair the stream's rejects, land those whose tick can be read, and file the rest as dead letters.

    Every reject comes back with what became of it.  It is settled once, in a log
    that both zones are filled from, so another run with the same ``work_dir``
    lands nothing again.
    """
    root = work_dir or run_folder(spark, "dead_letter_replay")
    settled = repaired(dead_letters(read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)))
    log = f"{root}/settled"
    await_all(start_sink(settled, log, f"{root}/_checkpoints/settled"))
    await_all(*start_repaired(
        spark.readStream.schema(settled.schema).parquet(log), f"{root}/landing", f"{root}/errors", f"{root}/_checkpoints",
        files_per_folder=files_per_folder,
    ))
    kept = [F.col(f"letter.{c}").alias(c) for c in ("partition_key", "arrival_ts", "error_type")]
    return spark.read.schema(settled.schema).parquet(log).select(*kept, "recovered", "currency", "year", "month", "day", "value")


def buffered_delivery(
    spark: SparkSession, data_dir: str, records_per_file: int = 1_000_000, max_files_per_trigger: int | None = None,
    work_dir: str | None = None, files_per_folder: int = 1,
) -> DataFrame:
    """Land the stream in files of at most ``records_per_file`` lines, and list the files written.

    Micro-batches are the time buffer (the trigger interval) and
    ``maxRecordsPerFile`` the size buffer.
    """
    root = work_dir or run_folder(spark, "buffered_delivery")
    records = read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)
    landing, _ = run_ingest(records, root, max_records_per_file=records_per_file, files_per_folder=files_per_folder)
    lines = read_landing(spark, landing).withColumn("file", F.col("_metadata.file_name"))
    return lines.groupBy("file", "currency", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("value") + 1).cast("long").alias("bytes")
    )


def stream_to_table(
    spark: SparkSession, data_dir: str, coins: Iterable[str] = DEFAULT_COINS,
    max_files_per_trigger: int | None = None, work_dir: str | None = None, files_per_folder: int = 1,
) -> DataFrame:
    """Stream records through landing into the curated table, each stage checkpointed."""
    root = work_dir or run_folder(spark, "stream_to_table")
    records = read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)
    landing, _ = run_ingest(records, root, files_per_folder=files_per_folder)
    lines = spark.readStream.format("text").schema(LANDING_SCHEMA).load(landing)
    table_dir = f"{root}/curated"
    ticks = curate_landing_lines(lines, coins)
    await_all(start_curate(ticks, table_dir, f"{root}/_checkpoints/curate", files_per_folder=files_per_folder))
    return read_curated(spark, table_dir)


def stream_to_alerts(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN, threshold: float = DEFAULT_THRESHOLD,
    unit: str = DEFAULT_UNIT, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Alert on routed stream ticks of ``coin`` above ``threshold`` without waiting for curation."""
    root = work_dir or run_folder(spark, "stream_to_alerts")
    records = with_tick_fields(deaggregate(read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)))
    found = alerts(records, coin=coin, threshold=threshold, unit=unit).select(
        "partition_key", "record_index", "base", "datetime", "amount", "subject", "message", "alert_id"
    )
    await_all(start_outbox(found, f"{root}/outbox", f"{root}/_checkpoint"))
    return read_outbox(spark, f"{root}/outbox", distinct=False).drop("alert_id")


def curate_into_table(
    spark: SparkSession, objects: DataFrame, root: str, coins: Iterable[str] = DEFAULT_COINS,
    table: str | None = None, files_per_folder: int = 1,
) -> str:
    """Curate a stream of objects into ``<root>/curated`` and register it as ``table``."""
    table_dir = f"{root}/curated"
    table = table or run_table(root)
    create_table(spark, table, table_dir)
    ticks = curate_objects(objects, coins)
    await_all(start_curate(ticks, table_dir, f"{root}/_checkpoints/curate", files_per_folder=files_per_folder))
    sync_partitions(spark, table)
    return table_dir


def curate_landing(
    spark: SparkSession, data_dir: str, coins: Iterable[str] = DEFAULT_COINS,
    max_files_per_trigger: int | None = None, work_dir: str | None = None, table: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Load new landed objects of the allowed coins into the partitioned, registered curated table.

    With the ``work_dir`` of an earlier run, only files that it hasn't read are
    added to its table.
    """
    root = work_dir or run_folder(spark, "curate_landing")
    objects = read_table_stream(spark, data_dir, "landed_objects", max_files_per_trigger).select("object_key", "body")
    table_dir = curate_into_table(spark, objects, root, coins, table, files_per_folder)
    return read_curated(spark, table_dir)


def landing_answers(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Curate the landing zone, then answer the max-price requests from the registered table."""
    root = work_dir or run_folder(spark, "landing_answers")
    objects = read_table_stream(spark, data_dir, "landed_objects", max_files_per_trigger).select("object_key", "body")
    curate_into_table(spark, objects, root)
    return answer_requests(read_table(spark, data_dir, "price_requests"), restored_ticks(spark.table(run_table(root))))


def file_arrival_stream(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN, threshold: float = DEFAULT_THRESHOLD,
    unit: str = DEFAULT_UNIT, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Check every landing object once as it arrives, alerting without notifications."""
    root = work_dir or run_folder(spark, "file_arrival_stream")
    objects = read_table_stream(spark, data_dir, "landed_objects", max_files_per_trigger).select("object_key", "body")
    records = with_tick_fields(split_bodies(objects, keep=["object_key"]))
    found = alerts(records, coin=coin, threshold=threshold, unit=unit).select(*ALERT_OUTPUT)
    await_all(start_outbox(found, f"{root}/outbox", f"{root}/_checkpoint"))
    return read_outbox(spark, f"{root}/outbox", distinct=False).select(*ALERT_OUTPUT)


def alert_outbox_stream(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN, threshold: float = DEFAULT_THRESHOLD,
    unit: str = DEFAULT_UNIT, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Alert continuously over arriving notifications; the outbox shows each distinct alert once."""
    root = work_dir or run_folder(spark, "alert_outbox_stream")
    objects = read_table(spark, data_dir, "landed_objects").select("object_key", "body")
    events = read_table_stream(spark, data_dir, "file_events", max_files_per_trigger)
    outbox = f"{root}/outbox"
    await_all(start_notification_alerts(events, objects, outbox, f"{root}/_checkpoint", coin, threshold, unit))
    return read_outbox(spark, outbox).select("base", "datetime", "amount", "subject", "message", "alert_id")


def max_price_request_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Answer max-price requests as they arrive against the curated table as it is when the run starts.

    With the ``work_dir`` of an earlier run, only requests that it hasn't answered are.
    """
    root = work_dir or run_folder(spark, "max_price_request_stream")
    # the table is fixed while the stream runs: reduce it once to daily peaks and store them
    peaks_dir = f"{run_folder(spark, 'max_price_request_stream')}/daily_peaks"
    daily_peaks(read_table(spark, data_dir, "curated_ticks")).write.parquet(peaks_dir)
    peaks = spark.read.parquet(peaks_dir)
    requests = read_table_stream(spark, data_dir, "price_requests", max_files_per_trigger)
    answers = f"{root}/answers"
    await_all(
        start_request_answers(requests, lambda batch: answer_requests(batch, peaks=peaks), answers,
                              f"{root}/_checkpoint")
    )
    return spark.read.schema(ANSWER_SCHEMA + ", batch BIGINT").parquet(answers).select(*ANSWER_COLUMNS)


def quotes_to_answers(spark: SparkSession, data_dir: str, coins: Iterable[str] = DEFAULT_COINS) -> DataFrame:
    """Polled quotes end to end: publish ticks, land and curate them, answer the requests."""
    root = run_folder(spark, "quotes_to_answers")
    stream_dir = f"{root}/stream"
    publish_snapshot(spark, data_dir, stream_dir)
    landing, _ = run_ingest(consume(spark, stream_dir), root)
    lines = spark.readStream.format("text").schema(LANDING_SCHEMA).load(landing)
    table_dir = f"{root}/curated"
    create_table(spark, run_table(root), table_dir)
    await_all(start_curate(curate_landing_lines(lines, coins), table_dir, f"{root}/_checkpoints/curate"))
    sync_partitions(spark, run_table(root))
    return answer_requests(read_table(spark, data_dir, "price_requests"), restored_ticks(spark.table(run_table(root))))


def quotes_to_alerts(
    spark: SparkSession,
    data_dir: str,
    coin: str = DEFAULT_COIN,
    threshold: float = DEFAULT_THRESHOLD,
    unit: str = DEFAULT_UNIT,
) -> DataFrame:
    """Polled quotes to alerts: publish each poll's ticks, land them, alert on the watched coin."""
    root = run_folder(spark, "quotes_to_alerts")
    stream_dir = f"{root}/stream"
    publish_snapshot(spark, data_dir, stream_dir)
    run_ingest(consume(spark, stream_dir), root)
    tagged = spark.readStream.schema(ENVELOPE + ", poll_id BIGINT, base STRING").parquet(stream_dir)
    split = F.posexplode(split_objects(valid_text(F.col("data")))).alias("record_index", "record")
    records = with_tick_fields(tagged.select("poll_id", split))
    found = alerts(records, coin=coin, threshold=threshold, unit=unit).select(
        "poll_id", "base", "datetime", "amount", "subject", "message", "alert_id"
    )
    await_all(start_outbox(found, f"{root}/outbox", f"{root}/_checkpoint"))
    return read_outbox(spark, f"{root}/outbox", distinct=False).drop("alert_id")


def live_peaks(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Every coin's peak price of each day, kept current from the record stream.

    With a ``trigger`` such as ``{"processingTime": "1 minute"}`` this runs until
    the query is stopped; ``read_live_peaks`` reads the peaks meanwhile.
    """
    root = work_dir or run_folder(spark, "live_peaks")
    records = read_table_stream(spark, data_dir, "tick_stream", max_files_per_trigger)
    await_all(start_live_peaks(records, f"{root}/peaks", f"{root}/_checkpoint", trigger))
    return read_live_peaks(spark, f"{root}/peaks")

"""Curating a landing folder of real files into a table, with a log of what each file added."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.keys import CURATED_DATA_KEY
from tickflow.functions.records import split_objects
from tickflow.operators.curate import DEFAULT_COINS
from tickflow.operators.landing import data_objects, routable, with_tick_fields
from tickflow.plans.curate import curate_objects
from tickflow.session import run_folder
from tickflow.sources.curated import append_curated, create_table, sync_partitions
from tickflow.sources.files import file_exists, list_files, move_files
from tickflow.sources.notifications import notified_keys
from tickflow.sources.zones import landing_keys, open_named_files, read_named_objects
from tickflow.streaming.queries import DEFAULT_TRIGGER, await_all

LOG_SCHEMA = "object_key STRING, rows_added BIGINT"


def rows_by_object(objects: DataFrame, coins: Iterable[str] = DEFAULT_COINS) -> DataFrame:
    """``object_key, rows_added`` of each data object of the allowed coins: how many curated ticks it gives."""
    data = data_objects(objects, strict_dates=True).where(F.col("currency").isin(list(coins)))
    records = with_tick_fields(data.select("object_key", F.explode_outer(split_objects(F.col("body"))).alias("record")))
    counted = F.count_if(F.coalesce(routable(F.col("base_is_string"), F.col("timestamp_utc")), F.lit(False)))
    return records.groupBy("object_key").agg(counted.alias("rows_added"))


def curate_files(
    spark: SparkSession, source_dir: str, table_dir: str, table: str, coins: Iterable[str] = DEFAULT_COINS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add the files of ``source_dir`` that no earlier call has read to ``table``; returns the load log.

    The log has ``object_key, rows_added`` for each file of an allowed coin ever
    read.  ``table`` lies in ``table_dir`` and is created if it doesn't exist; one
    of that name elsewhere is left alone and raises ``ValueError``.

    Progress is kept beside the table, in ``<table_dir>_loads``.  The rows and log
    of a batch of files are first completed there and then moved into place.  A
    call that was stopped is taken up where it ended: a finished batch isn't
    written again, only what is left of it is moved, so that no row is lost or
    doubled.  Tasks list the files and compare them with the log, so their number
    doesn't burden the driver.  ``max_files_per_trigger`` bounds a batch; without
    it, all new files are one.  Only one call at a time may load a table.
    """
    coins = list(coins)
    loads = f"{table_dir.rstrip('/')}_loads"
    create_table(spark, table, table_dir)
    batches = []
    while file_exists(spark, f"{loads}/batches/{len(batches)}/log/_SUCCESS"):
        batches.append(f"{loads}/batches/{len(batches)}")
    if batches and any(key.endswith(".parquet") for key, _ in list_files(spark, f"{batches[-1]}/rows")):  # a stopped call has left them
        move_files(spark, f"{batches[-1]}/rows", table_dir, ".parquet")

    def log() -> DataFrame:
        paths = [f"{batch}/log" for batch in batches]
        return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)

    run = run_folder(spark, "new-landing-files")
    ours = F.col("object_key").rlike(CURATED_DATA_KEY) & F.regexp_extract("object_key", CURATED_DATA_KEY, 1).isin(coins)
    landing_keys(spark, source_dir).where(ours).join(log(), "object_key", "left_anti").write.parquet(f"{run}/keys")
    new = spark.read.schema("object_key STRING").parquet(f"{run}/keys")
    count = new.count()
    for start in range(0, count, max_files_per_trigger or max(count, 1)):
        keys = new.join(log(), "object_key", "left_anti").limit(max_files_per_trigger) if max_files_per_trigger else new
        read_named_objects(keys, source_dir).write.parquet(f"{run}/objects-{start}")
        objects = spark.read.schema("object_key STRING, body STRING").parquet(f"{run}/objects-{start}")
        ready = f"{loads}/batches/{len(batches)}"
        append_curated(curate_objects(objects, coins), f"{ready}/rows", mode="overwrite")
        rows_by_object(objects, coins).write.mode("overwrite").parquet(f"{ready}/log")
        move_files(spark, f"{ready}/rows", table_dir, ".parquet")
        batches.append(ready)
    sync_partitions(spark, table)
    return log()


def curate_notified_files(
    events: DataFrame, source_dir: str, table_dir: str, table: str, coins: Iterable[str] = DEFAULT_COINS, trigger: dict | None = None,
) -> DataFrame:
    """Add the files of ``source_dir`` that a stream of notifications names to ``table``, opening no others.

    Returns ``object_key, status, rows_added`` for each key ever named: ``loaded``,
    ``missing`` if there was no such file, or ``skipped`` if it isn't a landing
    file of ``coins``.  A key is looked at when it is first named; the streaming
    state remembers it, and later notifications of it change nothing.

    Batches are completed beside the table and then moved into place, as in
    :func:`curate_files`, so a stopped call is taken up without losing or doubling
    rows.  A table is loaded by one of the two, not by both.
    """
    spark, coins = events.sparkSession, list(coins)
    loads = f"{table_dir.rstrip('/')}_notified"
    create_table(spark, table, table_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        ready = f"{loads}/batches/{batch_id}"
        if file_exists(spark, f"{ready}/log/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()  # the state has yet to take in a finished batch's keys
        else:
            opened = open_named_files(batch, source_dir)
            opened.write.mode("overwrite").parquet(f"{ready}/opened")
            opened = spark.read.schema(opened.schema).parquet(f"{ready}/opened")
            found = opened.where("status = 'loaded'").select("object_key", "body")
            append_curated(curate_objects(found, coins), f"{ready}/rows", mode="overwrite")
            log = opened.select("object_key", "status").join(rows_by_object(found, coins), "object_key", "left")
            log.fillna(0, "rows_added").write.mode("overwrite").parquet(f"{ready}/log")
        move_files(spark, f"{ready}/rows", table_dir, ".parquet")

    keys = notified_keys(events).select(F.col("decoded_key").alias("object_key")).where("object_key is not null").dropDuplicates(["object_key"])
    ours = F.col("object_key").rlike(CURATED_DATA_KEY) & F.regexp_extract("object_key", CURATED_DATA_KEY, 1).isin(coins)
    await_all(
        keys.withColumn("wanted", ours).writeStream.foreachBatch(load).option("checkpointLocation", f"{loads}/checkpoint")
        .trigger(**(trigger or DEFAULT_TRIGGER)).start()
    )
    sync_partitions(spark, table)
    schema = "object_key STRING, status STRING, rows_added BIGINT"
    if not file_exists(spark, f"{loads}/batches"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{loads}/batches/*/log")

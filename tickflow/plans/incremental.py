"""Incremental curation: each run takes only objects not seen before.

Objects arrive in a source folder (a stream of ``(object_key, body)``
rows).  A run is one ``availableNow`` streaming query over that folder with
a checkpoint shared by all runs: it curates whatever arrived since the
previous run, appends it to the partitioned table and commits progress only
after the write, so a stopped run resumes without losing or repeating
objects and a rerun with nothing new adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tickflow.operators.curate import CURATED_SCHEMA, DEFAULT_COINS
from tickflow.plans.curate import curate_objects
from tickflow.streaming.queries import await_all, start_curate

OBJECT_SCHEMA = "object_key STRING, body STRING, size_bytes BIGINT, last_modified TIMESTAMP"


def table_rows(spark: SparkSession, table_dir: str) -> int:
    """Committed rows of the curated folder (0 before the first run)."""
    try:
        return spark.read.schema(CURATED_SCHEMA).parquet(table_dir).count()
    except AnalysisException:
        return 0


def curate_increment(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    coins: Iterable[str] = DEFAULT_COINS,
    schema: str = OBJECT_SCHEMA,
    rows_before: int | None = None,
) -> tuple[int, int]:
    """Run one incremental curation; return ``(rows_added, total_rows)``.

    A caller that knows the table's rows from the run before gives them as
    ``rows_before``, which saves counting them again.
    """
    before = table_rows(spark, table_dir) if rows_before is None else rows_before
    objects = spark.readStream.schema(schema).parquet(source_dir).select("object_key", "body")
    await_all(start_curate(curate_objects(objects, coins), table_dir, checkpoint))
    after = table_rows(spark, table_dir)
    return after - before, after

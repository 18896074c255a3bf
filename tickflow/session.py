"""Session settings and work folders.

Jobs write intermediate and output folders (landing zone, curated table,
outbox, stream checkpoints) under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing and Spark runs
in local mode does :func:`work_root` create a private scratch folder, which
is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every tickflow job relies on: adaptive execution (runtime skew
# splitting, coalescing and broadcast conversion from measured sizes) and
# ANSI mode; timestamps are parsed and rendered independently of the
# session time zone, so it is left as the caller set it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickflow", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Read from the session's checkpoint directory (``spark.checkpoint.dir``).
    If it is unset, a local session gets a fresh scratch folder; a cluster
    session must have it configured.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tickflow-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under :func:`work_root`."""
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to spread partitioned writes over tasks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


ROWS_PER_FILE = 5_000_000  # a batch write gives a folder one file for each so many rows


def by_folder(frame: DataFrame, columns: list[str], files_per_folder: int | None = None, apart: int = 0) -> DataFrame:
    """``frame`` dealt to tasks for a write partitioned by the folder ``columns``.

    A task writes whole folders, one file each, and folders that differ only in
    their last ``apart`` columns share a task, which saves creating their parents
    again and again.  In a batch, folders are counted first: those of a parent too
    large for one file are dealt out one by one, and those too large themselves
    are spread over several tasks.  A stream can't be counted ahead; there,
    ``files_per_folder`` spreads every folder over that many tasks, as it also
    does for a batch if given.
    """
    width = shuffle_partitions(frame.sparkSession)
    row = F.xxhash64(*[F.col(c) for c in frame.columns])
    if files_per_folder is not None or frame.isStreaming:
        salt = [F.pmod(row, F.lit(files_per_folder))] if files_per_folder and files_per_folder > 1 else []
        together = columns if salt else columns[: len(columns) - apart]
        return frame.repartition(width, *[F.col(c) for c in together], *salt)
    parents = columns[: len(columns) - apart]
    sizes = frame.groupBy(*columns).agg(F.count("*").alias("_rows"))
    large = sizes.groupBy(*parents).agg(F.sum("_rows").alias("_all"), F.collect_list(F.struct(*columns, "_rows")).alias("_folders"))
    spread = F.ceil(F.col("_folder._rows") / ROWS_PER_FILE).cast("int").alias("_files")
    large = large.where(F.col("_all") > ROWS_PER_FILE).select(F.explode("_folders").alias("_folder")).select(
        *[F.col(f"_folder.{c}").alias(f"_{c}") for c in columns], spread
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    # folders of small parents have no entry: their tasks depend on the parent alone
    own = [F.when(F.col("_files").isNotNull(), F.col(c)) for c in columns[len(parents):]]
    return frame.join(large, same, "left").repartition(width, *parents, *own, F.pmod(row, "_files")).select(*frame.columns)

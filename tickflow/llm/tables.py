"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import run_folder
from tickflow.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (documents, pages, benchmark or labels) of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``frame`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    With ``by``, each value of that column gets a folder of its own.

    Later steps then read files that every executor can reach instead of
    computing the rows again, also after executors are lost.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path, partitionBy=by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def key_128(*columns: Column) -> Column:
    """A 128-bit hash of ``columns`` for grouping, made of two differently seeded halves."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))

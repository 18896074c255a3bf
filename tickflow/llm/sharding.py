"""Placing documents in shards of nearly equal size, equal texts together."""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import key_128, saved

UNITS_PER_SHARD = 256


def longest_first(sizes: dict[tuple, int], n_shards: int) -> dict[tuple, int]:
    """A shard for each unit: the largest unit left goes to the shard with the least so far."""
    loads = [(0, shard) for shard in range(n_shards)]
    heapify(loads)
    placed = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        load, placed[unit] = loads[0]
        heapreplace(loads, (load + sizes[unit], placed[unit]))
    return placed


def assign_shards(documents: DataFrame, n_shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), and
    rows with equal texts share a shard.  Scheduling works on a bounded number
    of units: groups of equal texts that hold at least 1/256 of a shard each
    on their own, and all smaller groups in 256 blocks a shard by hash.  Shards
    thus differ by about one block, unless a single group exceeds a shard.
    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    n_blocks = n_shards * UNITS_PER_SHARD
    rows = saved(
        documents.select(
            "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), key_128(text).alias("group"),
        ).withColumn("block", F.pmod("group.a", F.lit(n_blocks)).cast("int")),
        "shard-rows",
    )
    groups = saved(rows.groupBy("group", "block").agg(F.sum("size").alias("bytes")), "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = groups.where(F.col("bytes") >= max(1, total / n_blocks))  # at most n_blocks groups
    sizes = {("group", r.group.a, r.group.b): r.bytes for r in large.collect()}
    small = groups.where(F.col("bytes") < max(1, total / n_blocks)).groupBy("block").agg(F.sum("bytes").alias("bytes"))
    sizes |= {("block", r.block, 0): r.bytes for r in small.collect()}
    placed = longest_first(sizes, n_shards)

    own = [((a, b), shard) for (kind, a, b), shard in placed.items() if kind == "group"]
    shared = [(a, shard) for (kind, a, _), shard in placed.items() if kind == "block"]
    own_shards = spark.createDataFrame(own, "group struct<a: long, b: long>, own_shard int")
    block_shards = spark.createDataFrame(shared, "block int, block_shard int")
    sharded = (
        rows.join(F.broadcast(own_shards), "group", "left")
        .join(F.broadcast(block_shards), "block", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "block_shard").alias("shard"))
    )
    # one folder a shard, in files of bounded size: a row's slot is its place in its file after all earlier files
    files = saved(sharded.hint("rebalance", "shard"), "shards", by="shard")
    placed_rows = files.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed_rows.groupBy("shard", "file").agg(F.count("*").alias("n"))
        .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    return placed_rows.join(starts, "file").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")
    )

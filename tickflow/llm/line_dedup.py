"""Dropping lines that many documents share, such as menus, notices and licence headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import WHITE_SPACE, ascii_lower, key_128, saved


def drop_common_lines(documents: DataFrame, min_documents: int = 5, min_chars: int = 40) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` of them hold.

    Lines are compared without white space at their ends and with A-Z in
    lower case; those shorter than ``min_chars`` always stay.  A common line
    stays in the document with the largest ``doc_id`` that holds it.

    All columns are kept, with ``text`` replaced by the remaining lines and
    ``n_lines`` (before) and ``n_dropped`` added; columns that had these two
    names are replaced.  A null text counts as one empty line.  Rows sharing
    a ``doc_id`` are one document; rows without one stay whole.
    """
    added = ("text", "n_lines", "n_dropped")
    rows = documents.select(
        F.struct("doc_id", *[c for c in documents.columns if c not in (*added, "doc_id")]).alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("version"),
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"),
    )
    stripped = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    spots = saved(
        rows.where("id is not null")
        .select("id", "version", F.posexplode("lines").alias("position", "line"))
        .where(F.length(stripped) >= min_chars)
        .select("id", "version", "position", key_128(ascii_lower(stripped)).alias("line")),
        "line-spots",
    )
    # saved, so that the join below reads both sides as plain tables and can split a hot line
    common = saved(
        spots.select("line", "id").distinct()
        .groupBy("line").agg(F.count("*").alias("n_documents"), F.max("id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents),
        "common-lines",
    )
    drops = (
        spots.join(common, "line").where("id <> keeper")
        .groupBy("id", "version").agg(F.collect_set("position").alias("dropped"))
    )
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), dropped)
    return rows.join(drops, ["id", "version"], "left").select(
        "row.*",
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"),
    )

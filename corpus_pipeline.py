"""Preparing the documents of a data folder for training, from toxicity filter to token ids.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds their tokens.  Between stages the
documents are written below ``spark.checkpoint.dir``, so that lost executors
cost no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.byte_bpe import encode_texts
from tickflow.llm.decontaminate import find_leaks
from tickflow.llm.jobs import TOXIC, default_ranks
from tickflow.llm.line_dedup import drop_common_lines
from tickflow.llm.near_dup import near_duplicate_groups
from tickflow.llm.tables import read_corpus, saved
from tickflow.llm.toxicity import score_toxicity


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, row`` of every row of ``docs``; the key is the row's own, also among equal rows and those without an id."""
    return saved(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is under 0.3."""
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", "toxic")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return score_toxicity(rows, labels).where(F.col("toxicity") < TOXIC).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least five of them share."""
    rest = [c for c in docs.columns if c != "text"]
    cleaned = drop_common_lines(docs.select("doc_id", "text", F.struct(*rest).alias("row"))).select("row.*", "text")
    if "n_chars" in rest:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    rows = _keyed(docs)
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    doc_id = F.col("row.doc_id")
    kept = (
        rows.select("key", F.struct(doc_id.isNull(), doc_id, "key").alias("place")).join(groups, "key")
        .groupBy("component_id").agg(F.min("place").alias("first")).select("first.key")
    )
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _keyed(docs)
    leaks = find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), read_corpus(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their packed token ids, their number, and whether the ids give the text back."""
    rows = docs.select("text", F.struct("*").alias("row"))
    encoded = encode_texts(rows, default_ranks(), decode=True)
    extra = [c for c in docs.columns if c not in ("ids", "n_tokens", "restored")]
    return encoded.select(
        *[F.col("row")[c].alias(c) for c in extra], "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, each written and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

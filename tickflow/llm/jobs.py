"""Corpus operators applied to the tables of a data folder, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.byte_bpe import encode_texts
from tickflow.llm.decontaminate import find_leaks
from tickflow.llm.line_dedup import drop_common_lines
from tickflow.llm.main_text import extract_main_text
from tickflow.llm.near_dup import near_duplicate_groups
from tickflow.llm.neighbours import nearest_neighbours
from tickflow.llm.phrases import mine_phrases
from tickflow.llm.quality import judge_quality
from tickflow.llm.secret_scan import FORMS, scan_secrets
from tickflow.llm.sharding import assign_shards
from tickflow.llm.tables import read_corpus
from tickflow.llm.toxicity import score_toxicity
from tickflow.llm.warc import read_archives, write_archives
from tickflow.llm.whitening import whiten_embeddings

TOXIC = 0.3  # the score from which a document counts as toxic


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of lines, how many were dropped as common, and a digest of the rest."""
    cleaned = drop_common_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def default_ranks() -> str:
    """The rank file that jobs encode with, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes decoded from them."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, default_ranks(), decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return assign_shards(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs fitted to the labelled ones."""
    documents, labels = (read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    return judge_quality(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest of the known forms."""
    found = scan_secrets(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in FORMS],
        F.sha2(written(F.filter("secrets", lambda s: s["place"] < len(FORMS))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the quarter of documents held out for evaluation."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    documents, labels = (read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), labels.where(~held_out).select("doc_id", "toxic"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its record's kind and its payload's size and digest."""
    archives = write_archives(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it is."""
    documents, benchmark = (read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(documents.select("doc_id", "text"), benchmark)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return mine_phrases(read_corpus(spark, data_dir, "documents").select("lang", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    embeddings = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates along the four components with the largest variance, scaled to unit variance."""
    return whiten_embeddings(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding"))

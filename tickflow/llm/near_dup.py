"""Groups of near-duplicate documents by b-bit MinHash.

Band hashes put similar texts into common buckets.  Each bucket's members are
compared with its most crowded one, which meets most others and usually is the
text that they are copies of, first by the bit counts of their packed
signatures, then on their full shingle sets.  Where that leaves a bucket with
more than one group, texts of different groups are compared if they share one
of their rarest shingles, as all texts that are similar enough do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import smallest_reachable
from tickflow.llm.shingles import HASHES, near_candidates, with_shingles, with_sketches
from tickflow.llm.tables import saved

PERCENT = 75
# Bits by which signatures of 75 % similar sets differ: 1/8 of 256 on average; seven standard deviations more are let pass.
MOST_BITS_APART = HASHES / 8 + 7 * (HASHES * 7 / 64) ** 0.5


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs (a, b)`` whose shingle ``sets`` share at least 75 % of their union."""
    pairs = saved(pairs, "near-pairs")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return saved(
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b", common.alias("common"))
        .where(100 * F.col("common") >= PERCENT * union).select("a", "b"),
        "near-links",
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``documents``.

    Documents are linked if their sets of 5-word shingles share at least 75 %
    of their union.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document that has it.  Texts without words,
    null ones too, are linked with nothing, and rows without a ``doc_id`` are
    alone.  Repeated rows are fine, but a ``doc_id`` must stand for one text:
    of several, only one is compared with other documents.
    """
    sketched = saved(with_sketches(documents), "near-sketches")
    named = sketched.where("n_shingles > 0 and doc_id is not null")
    # equal sets are one class, compared once through its smallest document
    classes = saved(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("a")), "near-classes")
    links = named.join(classes, ["set_a", "set_b"]).select("a", F.col("doc_id").alias("b")).where("a <> b")
    heads = named.join(classes.withColumnRenamed("a", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
    heads = saved(heads.select("doc_id", "bits", "bands").dropDuplicates(["doc_id"]), "near-heads")
    places = heads.select(F.explode("bands").alias("bucket"), "doc_id")
    shared = saved(places.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "near-buckets")
    places = saved(places.join(shared, "bucket"), "near-places")

    crowds = saved(places.groupBy("doc_id").agg(F.sum("members").alias("crowd")), "near-crowds")
    sets = saved(with_shingles(documents.join(crowds, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "near-sets")
    pivots = (
        places.join(crowds, "doc_id").groupBy("bucket").agg(F.max(F.struct("crowd", (-F.col("doc_id")).alias("before"))).alias("most"))
        .select("bucket", (-F.col("most.before")).alias("pivot"))
    )
    pairs = (
        places.join(saved(pivots, "near-pivots"), "bucket").where("doc_id <> pivot")
        .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
    )
    bits = lambda name: heads.select(F.col("doc_id").alias(name), F.col("bits").alias(f"bits_{name}"))
    apart = F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    similar = saved(pairs, "near-pairs").join(bits("a"), "a").join(bits("b"), "b").where(apart <= MOST_BITS_APART).select("a", "b")
    found = _linked(similar, sets)

    groups = saved(smallest_reachable(found), "near-groups").select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = saved(places.join(groups, "doc_id", "left").select("bucket", "doc_id", F.coalesce("group", "doc_id").alias("group")), "near-places")
    unsettled = grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    open_ = saved(grouped.join(saved(unsettled.select("bucket"), "near-buckets"), "bucket").select("doc_id", "group").distinct(), "near-open")
    across = near_candidates(saved(sets.join(open_, "doc_id"), "near-sets"), PERCENT)

    links = links.unionByName(found).unionByName(_linked(across, sets))
    members = saved(smallest_reachable(links), "near-groups").withColumnRenamed("node", "doc_id")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return sketched.select("doc_id", "n_shingles").join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )

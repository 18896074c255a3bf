"""Finding benchmark items in training documents.

Windows of an item's size begin wherever a document shares five words in a row
with an item, as long as enough such places lie within them.  Each window has a
SimHash, and an index over the bytes of all items' SimHashes finds every item
within a radius.  Those are compared on all their shingles, weighted by how often
they occur.

The window most like an item can be moved on until it begins with a shared place,
so windows elsewhere aren't needed.  The radius is so wide that fewer than one in
a thousand windows that are just similar enough lie beyond it.
"""

from __future__ import annotations

from math import acos, comb, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import WHITE_SPACE, bind, key_128, saved

WIDTH = 5
BITS, BLOCKS = 64, 8
LOST = 0.001  # share of windows at the limit of similarity that may lie beyond the radius


def split_words(text: Column) -> Column:
    """The lower-case words of ``text`` (null: none), separated by ASCII white space."""
    clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE))
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, r"[\x20\x09-\x0D]+", -1))


def shingles(words: Column) -> Column:
    """A hash for each five words in a row; a shorter text is one shingle."""
    return F.when(F.size(words) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]),
    )).otherwise(F.array().cast("array<long>"))


def numbered(hashes: Column) -> Column:
    """``hashes`` made distinct: a second equal one becomes another hash, and so on, so that sets weigh repeats."""
    return bind(F.array_sort(hashes), lambda order: F.transform(order, lambda h, i: F.xxhash64(h, i - F.array_position(order, h))))


def fingerprint(hashes: Column) -> Column:
    """A 64-bit SimHash: each bit is the majority of that bit over ``hashes``."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
        lambda bits, bit: bits.bitwiseOR(
            F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0))),
    )


def block_slack(percent: int) -> int:
    """How many bits of a byte may differ.

    Two SimHashes that differ in at most ``8 * slack + 7`` bits have a byte in
    which at most ``slack`` differ.  Sets that share ``percent`` of their union
    differ in each bit with a probability given by the angle between them.
    """
    differ = acos(2 * percent / (100 + percent)) / pi
    beyond = lambda radius: sum(comb(BITS, k) * differ**k * (1 - differ) ** (BITS - k) for k in range(radius + 1, BITS + 1))
    return next(slack for slack in range(BITS // BLOCKS + 1) if beyond(BLOCKS * slack + BLOCKS - 1) < LOST)


def blocks(bits: Column, slack: int = 0) -> Column:
    """Each byte of ``bits`` with its place, and every other value of it with at most ``slack`` other bits."""
    byte = lambda b: F.call_function("shiftrightunsigned", bits, b * 8).bitwiseAND(F.lit(255)).cast("int")
    values = lambda b: F.filter(F.sequence(F.lit(0), F.lit(255)), lambda v: F.bit_count(v.bitwiseXOR(byte(b))) <= slack) if slack else F.array(byte(b))
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.transform(values(b), lambda v: F.struct(b.alias("place"), v.alias("value")))
    ))


def within_radius(windows: DataFrame, items: DataFrame, slack: int) -> DataFrame:
    """``n, bits, item_id`` of each SimHash in ``windows (n, bits)`` and each item of that size within the radius."""
    index = items.select("item_id", "n", F.col("bits").alias("item_bits"), F.explode(blocks(F.col("bits"), slack)).alias("block"))
    return (
        windows.select("n", "bits").distinct().select("*", F.explode(blocks(F.col("bits"))).alias("block"))
        .join(index, ["n", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= BLOCKS * slack + BLOCKS - 1)
        .select("n", "bits", "item_id").distinct()
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, percent, start_word, n_words`` for each document and benchmark item found in it.

    An item counts as found if some window of its size shares at least
    ``percent`` of the weighted shingles of both; the most similar window is
    given.  Case and kind of white space don't matter.  Items under five words
    are too short to tell and are left out, as are null texts.  Rows that share an
    id count as one; the first of equally similar windows is given.
    """
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") >= WIDTH)
    items = saved(items.select("item_id", F.size("words").alias("n"), shingles(F.col("words")).alias("hashes")), "leak-items")
    known = saved(items.select("item_id", "n", F.size("hashes").alias("m"), F.explode("hashes").alias("hash")).distinct(), "leak-shingles")

    texts = documents.select("doc_id", key_128(F.col("text")).alias("version"), split_words(F.col("text")).alias("words"))
    places = texts.select("version", F.size("words").alias("total"), F.posexplode(shingles(F.col("words"))).alias("at", "hash")).join(known, "hash")
    places = places.select("version", "item_id", "n", "m", "at", F.least("m", F.col("total") - WIDTH + 1 - F.col("at")).alias("length")).distinct()
    in_order = Window.partitionBy("version", "item_id").orderBy("at")
    places = saved(places.withColumn("number", F.row_number().over(in_order)), "leak-places")
    # a similar window holds so many shared places that the last of them needed still lies within it
    needed = F.ceil(percent * (F.col("m") + F.col("length")) / (100 + percent) - 1e-9)
    starts = places.withColumn("last", (F.col("number") + needed - 1).cast("int"))
    ends = places.select("version", "item_id", F.col("number").alias("last"), F.col("at").alias("end"))
    spots = starts.join(ends, ["version", "item_id", "last"]).where(F.col("end") < F.col("at") + F.col("length"))
    spots = spots.select("version", F.struct(F.col("at").alias("start"), "n").alias("place")).distinct()
    places = saved(spots.groupBy("version").agg(F.collect_list("place").alias("places")), "leak-places")

    cut = lambda p: F.struct(p["start"].alias("start"), p["n"].alias("n"), F.slice("words", p["start"] + 1, p["n"]).alias("words"))
    windows = texts.join(places, "version").select("doc_id", F.explode(F.transform("places", cut)).alias("w"))
    windows = saved(windows.select("doc_id", "w.start", "w.n", shingles(F.col("w.words")).alias("seen")), "leak-windows")
    weighed = lambda rows, name: rows.withColumn(name, numbered(F.col(name))).withColumn("bits", fingerprint(F.col(name)))
    windows = saved(weighed(windows, "seen"), "leak-windows")
    whole = saved(weighed(items.withColumnRenamed("hashes", "item"), "item"), "leak-items")

    near = windows.join(within_radius(windows, whole, block_slack(percent)), ["n", "bits"]).join(whole.select("item_id", "item"), "item_id")
    shared = F.size(F.array_intersect("seen", "item"))
    return (
        near.select("*", shared.alias("shared"))
        .select("doc_id", "item_id", "start", "n", (100 * F.col("shared") / (F.size("seen") + F.size("item") - F.col("shared"))).alias("percent"))
        .where(F.col("percent") >= percent)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("percent", (-F.col("start")).alias("before"), "n")).alias("best"))
        .select("doc_id", "item_id", "best.percent", (-F.col("best.before")).alias("start_word"), F.col("best.n").alias("n_words"))
    )

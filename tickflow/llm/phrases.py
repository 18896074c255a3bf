"""Collocations: phrases whose words occur together more often than apart.

Suffixes (a word with those that follow it) are sent to tasks by their leading
words and sorted there by three-way partitioning, one word after another.  A
part whose suffixes all begin alike is a phrase, its size the phrase's
frequency, and parts too small to matter are sorted no further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import saved
from tickflow.session import shuffle_partitions

LONGEST = 4
PIECE_ENDS = b".,;:!?\n\x0B\x0C\r"
_PLAIN = bytes(10 if b in PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHARS_AT_ONCE = 6_000_000
SUFFIXES_PER_TASK = 1_000_000
MOST_HOT = 100_000  # one leading phrase may hold this share of all words before it is split by its next word
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts`` and their sequence as numbers from 1, with a 0 after each piece."""
    _, offsets, data = texts.buffers()
    plain = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(_PLAIN)), offset=texts.offset)
    words = pc.split_pattern(pc.split_pattern(plain, "\n").flatten(), " ")
    piece, flat = pc.list_parent_indices(words).to_numpy(), words.flatten()
    kept = pc.not_equal(flat, "")
    coded, piece = flat.filter(kept).dictionary_encode(), piece[kept.to_numpy(zero_copy_only=False)]
    places = np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    out = np.zeros(places[-1] + 2 if len(places) else 0, np.int32)
    out[places] = coded.indices.to_numpy() + 1
    return coded.dictionary, out


def suffixes(sequence: np.ndarray, length: int = LONGEST) -> np.ndarray:
    """The suffixes in ``sequence``: each word with those that follow it in its piece, up to ``length``, then zeros."""
    starts = np.flatnonzero(sequence)
    columns = np.zeros((length, len(starts)), np.int32)
    columns[0] = sequence[starts]
    for k in range(1, length):  # every piece ends with a zero, so a suffix that goes on has a next place
        goes_on = np.flatnonzero(columns[k - 1])
        columns[k, goes_on] = sequence[starts[goes_on] + k]
    return columns


def counted(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones among ``columns``, sorted, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    starts = np.flatnonzero(np.any(np.diff(columns[:, order], axis=1, prepend=-1) != 0, axis=0))
    return columns[:, order[starts]], np.diff(starts, append=len(order))


def frequent_parts(columns: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, suffix, frequency)``: a suffix for each phrase that occurs ``least`` times or more.

    Suffixes are parted by their leading word, then by three-way quicksort, in
    which all parts take a step at once: each compares one word of its suffixes
    with that of its middle one, and splits into those with a smaller, the same
    and a larger word.  Equal ones go on to their next word.
    """
    leading = columns[0].astype(np.min_scalar_type(columns[0].max(initial=0)))
    sizes, weights = np.bincount(leading), np.bincount(leading, times)
    order = np.argsort(leading, kind="stable").astype(np.int32)
    large = weights >= least
    yield 1, order[np.cumsum(sizes)[large] - 1], weights[large].astype(np.int64)
    order, sizes, flat = order[np.repeat(large, sizes)], sizes[large], columns.ravel()
    depths = np.ones(len(sizes), np.int64)
    while len(order):
        part = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        words = flat[(depths * len(times))[part] + order]
        middle = np.cumsum(sizes) - (sizes + 1) // 2
        side = 3 * part + np.sign(words - words[middle][part]) + 1  # each part becomes three: smaller, equal, larger
        weights, sizes = np.bincount(side, times[order], 3 * len(sizes)), np.bincount(side, minlength=3 * len(sizes))
        depths = np.repeat(depths, 3)
        depths[1::3] += 1
        large = weights >= least
        large[1::3] &= words[middle] > 0
        for depth in range(2, LONGEST + 1):
            equal = np.flatnonzero(large[1::3] & (depths[1::3] == depth))
            yield depth, order[middle[equal]], weights[3 * equal + 1].astype(np.int64)
        large &= depths < LONGEST
        order, side = order[large[side]], side[large[side]]
        order = np.concatenate([order[side % 3 == which] for which in range(3)])
        parts = np.concatenate([3 * np.flatnonzero(large[which::3]) + which for which in range(3)])
        sizes, depths = sizes[parts], depths[parts]


def spell(words: pa.Array, columns: np.ndarray) -> pa.Array:
    """The phrases that ``columns`` of word numbers stand for, joined by spaces."""
    return pc.binary_join_element_wise(*[words.take(pa.array(c - 1)) for c in columns], " ")


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """``(lang, texts)`` in parts of bounded size; only a single longer text exceeds it."""
    for lang in pc.unique(batch.column("lang")).to_pylist():
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
        blocks = np.cumsum(pc.binary_length(texts).to_numpy()) // CHARS_AT_ONCE
        for block in np.unique(blocks):
            yield lang, texts.filter(pa.array(blocks == block))


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in _slices(batch):
            words, sequence = tokens(texts)
            if len(words):
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang], "words": pa.array([words.to_pylist()], pa.list_(pa.string())), "sequence": [sequence.tobytes()]}
                )


Hot = dict[str, list[pa.Array]]  # for each language, the phrases of each length that one task can't take


def _is_hot(hot: Hot, lang: str, words: pa.Array, columns: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Which suffixes begin with a hot phrase of ``len(columns)`` words; ``parents`` says which do with one word less."""
    known, out = hot.get(lang, []), np.zeros(len(parents), bool)
    if len(known) >= len(columns) and parents.any():
        whole = parents & (columns[-1] > 0)
        out[whole] = pc.is_in(spell(words, columns[:, whole]), known[len(columns) - 1]).to_numpy(zero_copy_only=False)
    return out


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """``(lang, words, sequence)`` of each slice, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            lang, words, sequence = (column[i] for column in batch.columns)
            yield lang.as_py(), words.values, np.frombuffer(sequence.as_buffer(), np.int32)


def _continuations(hot: Hot, length: int) -> Callable:
    """Counts, in each slice, the phrases of ``length`` words that continue a hot one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, sequence in _sequences(batches):
            columns = suffixes(sequence, length)
            inside = np.ones(columns.shape[1], bool)
            for k in range(1, length):
                inside = _is_hot(hot, lang, words, columns[:k], inside)
            phrases, times = counted(columns[:, inside & (columns[-1] > 0)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(times), pa.string()), spell(words, phrases), pa.array(times, pa.int64())],
                names=["lang", "phrase", "f"],
            )

    return run


def _packed(lang: str, bucket: int, words: pa.Array, columns: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """One row with suffixes for ``bucket`` and only their words; equal ones that no further word can part are counted."""
    times = np.ones(len(first), np.int32)
    if (last := first == LONGEST).any():
        same, counts = counted(columns[:, last])
        columns, times = np.concatenate([columns[:, ~last], same], axis=1), np.concatenate([times[~last], counts.astype(np.int32)])
        first = np.concatenate([first[~last], np.full(len(counts), LONGEST, np.int8)])
    used = np.zeros(len(words) + 1, bool)
    used[columns] = True
    used[0] = False
    own = words.filter(pa.array(used[1:]))
    numbers = (np.cumsum(used) * used).astype(np.uint16 if len(own) < 2**16 else np.uint32)
    return pa.RecordBatch.from_pydict({
        "lang": [lang], "bucket": [bucket], "words": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
        "columns": [numbers[columns].tobytes()], "times": [times.tobytes()], "first": [first.tobytes()],
    })


def _routed(hot: Hot, buckets: int) -> Callable:
    """Deals each slice's suffixes to ``buckets`` by their first words, as many as it takes to get past hot phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, sequence in _sequences(batches):
            columns = suffixes(sequence)
            hashes = np.concatenate([[0], pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)]).astype(np.uint64)
            route, first, inside = hashes[columns[0]], np.ones(columns.shape[1], np.int8), np.ones(columns.shape[1], bool)
            for k in range(1, LONGEST):
                inside = _is_hot(hot, lang, words, columns[:k], inside)
                if not inside.any():
                    break
                route[inside] = (route[inside] ^ (route[inside] >> np.uint64(29))) * _MIX + hashes[columns[k][inside]]
                first[inside] += 1
            bucket = ((route ^ (route >> np.uint64(32))) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            columns, first, bucket = columns[:, order], first[order], bucket[order]
            ends = [*np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
            for start, end in zip([0, *ends], ends, strict=False):
                yield _packed(lang, int(bucket[start]), words, columns[:, start:end], first[start:end])

    return run


def _sorted(least: int) -> Callable:
    """The frequent phrases of one bucket's suffixes; those shorter than a suffix's route are counted elsewhere."""
    def run(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        parts, times, first = [], [], []
        for i, row in enumerate(table.select(["columns", "times", "first"]).to_pylist()):
            numbers = np.concatenate([[0], coded.indices[starts[i] : starts[i + 1]].to_numpy() + 1]).astype(np.int32)
            kind = np.uint16 if len(numbers) <= 2**16 else np.uint32
            parts.append(numbers[np.frombuffer(row["columns"], kind).reshape(LONGEST, -1)])
            times.append(np.frombuffer(row["times"], np.int32))
            first.append(np.frombuffer(row["first"], np.int8))
        columns, times, first = np.concatenate(parts, axis=1), np.concatenate(times), np.concatenate(first)
        found = [(pa.array([], pa.string()), pa.array([], pa.int64()))]
        for length, suffix, frequency in frequent_parts(columns, times, least):
            whole = first[suffix] <= length
            if whole.any():
                found.append((spell(coded.dictionary, columns[:length, suffix[whole]]), pa.array(frequency[whole])))
        phrases, frequencies = (pa.chunked_array(list(x)) for x in zip(*found, strict=True))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(phrases), pa.string()), "phrase": phrases, "f": frequencies})

    return run


def count_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of each phrase of up to four words that occurs ``least`` times, and ``lang, n``, all words of a language."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sequences = saved(texts.mapInArrow(_tokenize, "lang string, words array<string>, sequence binary"), "word-sequences")
    schema = "lang string, phrase string, f long"
    hot: Hot = {}
    rows, sizes, limit = [], None, 0
    for length in range(1, LONGEST):
        counts = sequences.mapInArrow(_continuations(hot, length), schema).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
        if sizes is None:
            counts = saved(counts, "word-counts")
            sizes = saved(counts.groupBy("lang").agg(F.sum("f").alias("n")), "language-sizes")
            total = sizes.agg(F.sum("n")).first()[0] or 0
            buckets = max(shuffle_partitions(spark), -(-total // SUFFIXES_PER_TASK))
            limit = max(total // MOST_HOT, min(SUFFIXES_PER_TASK, total // buckets), least)
        found = counts.where(F.col("f") > limit).collect()  # at most 100,000
        if not found:
            break
        rows += found
        for lang in {r.lang for r in found}:
            hot.setdefault(lang, []).append(pa.array([r.phrase for r in found if r.lang == lang]))
    dealt = sequences.mapInArrow(_routed(hot, buckets), "lang string, bucket long, words array<string>, columns binary, times binary, first binary")
    sorted_ = dealt.groupBy("lang", "bucket").applyInArrow(_sorted(least), schema)
    return saved(sorted_.unionByName(spark.createDataFrame(rows, schema)), "phrase-counts"), sizes


def mine_phrases(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of two to four words of each language.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  A-Z
    count as a-z, and phrases don't run over punctuation or line ends.  ``a``
    counts a phrase's occurrences, ``l`` and ``r`` those of the two parts of its
    weakest cut, ``n`` the language's words; ``score`` is 2,000,000 a / (l + r),
    rounded down.  Equal scores are ordered by ``a`` and then by phrase.  Rarer
    phrases than ``least`` are left out, and so are those that mostly occur as
    part of one longer phrase (in 80 % of cases or more).
    """
    counts, sizes = count_phrases(documents, least)
    words = F.split("phrase", " ", -1)
    long = saved(counts.withColumn("words", words).where(F.size("words") > 1), "long-phrases")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("twice", whole("a") * F.lit(2_000_000).cast("decimal(7,0)")).withColumn("apart", whole("l") + whole("r"))
        .withColumn("score", F.expr("twice div apart"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    )
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")),
    ))
    within = long.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where("longer is null or 100 * cast(longer as decimal(19,0)) < 80 * cast(a as decimal(19,0))")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(documents.sparkSession)))).orderBy(*order)
    first = kept.withColumn("place", F.row_number().over(shares)).where(F.col("place") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

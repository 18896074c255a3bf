"""Hashed word shingles of texts and their MinHash sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
HASHES, ROWS_PER_BAND = 256, 6
ROWS_AT_ONCE = 500

_draw = np.random.default_rng(20240229)
_BYTE = _draw.integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _INVERSE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)))
_PLACE = _draw.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_FACTORS = _draw.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of ``x`` spread over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct 5-word shingles of ``text`` as sorted 64-bit hashes; a shorter text is one shingle.

    Words are separated by ASCII white space and A-Z count as a-z.
    """
    codes = np.frombuffer((text or "").encode().translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[codes], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # a word's hash is the sum of its bytes' numbers times growing powers, taken from running sums
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[codes] * _powers(_BASE, len(codes)), dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts])
    width = min(SHINGLE_WORDS, len(words))
    windows = sum(words[i : len(words) - width + 1 + i] * _PLACE[i] for i in range(width))
    return np.unique(_mixed(windows + np.uint64(width)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of ``hashes`` under each of 256 orders."""
    values, out = (hashes >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 256):  # products that fit the processor's cache
        np.minimum(out, (values[start : start + 256, None] * _FACTORS).min(axis=0), out=out)
    return out


def sketch(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """The minima's low bits, 64 to a number, and a hash of each band of minima."""
    least = minima(hashes)
    bits = np.packbits(((least ^ (least >> np.uint32(16))) & np.uint32(1)).astype(np.uint8)).view(np.int64)
    bands = least[: HASHES // ROWS_PER_BAND * ROWS_PER_BAND].astype(np.uint64).reshape(-1, ROWS_PER_BAND)
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in bands.T:
        keys = _mixed(keys * _BASE + row)
    return bits.tolist(), keys.view(np.int64).tolist()


def with_shingles(documents: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of ``documents``: the hashes as an array of longs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = [shingle_hashes(text).view(np.int64) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def with_sketches(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bits, bands``: size, 128-bit identity and sketch of each shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, rows = batch.slice(start, ROWS_AT_ONCE), []
                for text in part.column("text").to_pylist():
                    hashes = shingle_hashes(text)
                    bits, bands = sketch(hashes) if len(hashes) else ([], [])
                    ids = [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in (_mixed(hashes), _mixed(hashes ^ _BASE))]
                    rows.append((len(hashes), *ids, bits, bands))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"
    )


RARITY_COUNTERS = 2**18
SIZE_STEP = 1.05


def rarities(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in ``sets (shingles)``, added up in a fixed number of counters that hashes share."""
    counts = sets.select(F.explode("shingles").alias("h")).groupBy(F.pmod("h", F.lit(RARITY_COUNTERS)).alias("slot")).count()
    out = np.zeros(RARITY_COUNTERS, np.int64)
    for r in counts.collect():  # one row for each counter at most
        out[r.slot] = r["count"]
    return out


def _size_class(size: int) -> int:
    return int(log(size) / log(SIZE_STEP) + 1e-9)


def _rare_keys(rarity: np.ndarray, percent: int, probe: bool) -> Callable:
    """Keys of which two sets share one if they share ``percent`` of their union.

    Of sets with ``a <= b`` shingles, ``needed`` must be common, so one of the
    ``a - needed + 1`` rarest of the smaller set is among the ``b - needed + 1``
    rarest of the larger.  Smaller sets are filed under their size class; larger
    ones look in every class that is near enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = lambda a, b: ceil(percent * (a + b) / (100 + percent) - 1e-9)
        for batch in batches:
            lists = batch.column("shingles")
            for i, (node, group) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("group").to_pylist(), strict=True)):
                hashes = lists[i].values.to_numpy()
                size = len(hashes)
                hashes = hashes[np.lexsort((hashes, rarity[hashes % RARITY_COUNTERS]))]
                if probe:
                    least = ceil(percent * size / 100)
                    classes = range(_size_class(least), _size_class(size) + 1)
                    lengths = [size - common(max(least, ceil(SIZE_STEP**c - 1e-9)), size) + 1 for c in classes]
                else:
                    classes, lengths = [_size_class(size)], [size - common(size, size) + 1]
                places = np.concatenate([np.arange(n) for n in lengths])
                constant = lambda value, kind: pa.array(np.full(len(places), value), kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[places]), pa.array(np.repeat(list(classes), lengths), pa.int32()), constant(node, pa.int64()),
                     constant(group, pa.int64()), constant(size, pa.int32()), pa.array(places, pa.int32())],
                    names=["shingle", "class", "doc_id", "group", "size", "place"],
                )

    return run


def near_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of each pair in ``sets (doc_id, group, shingles)`` that may share ``percent`` of its union, from different groups."""
    rarity = rarities(sets)
    schema = "shingle long, class int, doc_id long, group long, size int, place int"
    keys = lambda probe, side: sets.select("doc_id", "group", "shingles").mapInArrow(_rare_keys(rarity, percent, probe), schema).select(
        "shingle", "class", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "group", "size", "place")]
    )
    needed = F.ceil(F.lit(percent) * (F.col("size_a") + F.col("size_b")) / (100 + percent) - 1e-9)
    near = (
        (F.col("group_a") != F.col("group_b")) & (F.col("size_a") <= F.col("size_b"))
        & (F.col("place_a") <= F.col("size_a") - needed) & (F.col("place_b") <= F.col("size_b") - needed)
    )
    small, large = keys(False, "a"), keys(True, "b")
    return small.join(large, [small["shingle"] == large["shingle"], small["class"] == large["class"], near]).select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")
    ).distinct()

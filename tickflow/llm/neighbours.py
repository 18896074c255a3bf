"""Nearest neighbours by inner product, searched in forests of hash strings.

Each block of vectors has a forest of its own: for every tree, one long string
of random hyperplane bits per vector, in sorted order.  A query descends each
tree to the vectors that share the longest beginning with its own string, then
ascends in all trees at once to shorter beginnings, which add candidates, until
a neighbour better than those found is unlikely to have been missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import saved
from tickflow.session import shuffle_partitions

TREES, BITS = 64, 24
LEAST_BLOCK, LARGEST_BLOCK = 8_192, 262_144  # vectors in a block
LARGEST_GROUP = 262_144  # queries that a task holds
RESULTS = "query_id long, vec_id long, score double"


class Forest:
    """The sorted hash strings of ``vectors``, one row each.

    For the largest inner product, vectors are stretched to equal length by one
    more coordinate, which queries don't have; angles then order them alike.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(np.sqrt(squares.max()))
        self.planes = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        stretched = np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - squares, 0))])
        strings = self._strings(stretched)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, stretched: np.ndarray) -> np.ndarray:
        """``strings[tree, row]``: the row's bits in a tree, the first one highest."""
        out = np.empty((TREES, len(stretched)), np.int32)
        for start in range(0, len(stretched), 4096):
            part = stretched[start : start + 4096].astype(np.float32) @ self.planes > 0
            out[:, start : start + 4096] = (part.reshape(-1, TREES, BITS) @ (1 << np.arange(BITS)[::-1])).T
        return out

    def ranges(self, queries: np.ndarray) -> np.ndarray:
        """``ranges[length, tree, query]``: first and last place of the strings that begin like the query's."""
        own = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        out = np.empty((BITS + 1, TREES, len(queries), 2), np.int32)
        for length in range(BITS + 1):
            rest = BITS - length
            least = (own >> rest) << rest
            for tree, strings in enumerate(self.strings):
                out[length, tree, :, 0] = strings.searchsorted(least[tree])
                out[length, tree, :, 1] = strings.searchsorted(least[tree] + (1 << rest))
        return out

    def missed(self, nearness: float, length: int) -> float:
        """The chance that a vector of cosine ``nearness`` begins like a query for ``length`` bits in no tree."""
        same = 1 - np.arccos(np.clip(nearness, -1, 1)) / np.pi
        return (1 - same**length) ** TREES

    def search(
        self, query: np.ndarray, ranges: np.ndarray, own: np.ndarray, count: int, expected: int, most_missed: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``count`` nearest vectors found, and of any as near as the last one.

        The rows ``own`` are never among them.  The search ends when a vector as
        near as the one at place ``expected`` is missed with a chance of at most
        ``most_missed``.
        """
        unseen = np.ones(len(self.vectors), bool)
        unseen[own] = False
        rows, scores = np.empty(0, np.int64), np.empty(0)
        reach = self.longest * float(np.sqrt(query @ query))
        spans = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1)
        length = int(np.flatnonzero(spans >= min(4 * count, spans[0]))[-1])
        while True:
            found = np.zeros(len(unseen), bool)
            found[np.concatenate([places[a:b] for places, (a, b) in zip(self.order, ranges[length].tolist(), strict=True)])] = True
            found = np.flatnonzero(found & unseen)
            unseen[found] = False
            rows = np.concatenate([rows, found])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[found], query)])
            if len(rows) > count:
                best = scores >= np.partition(scores, -count)[-count]
                rows, scores = rows[best], scores[best]
            if not length:
                return rows, scores
            if len(rows) < expected:
                length -= 1
                continue
            nearness = np.partition(scores, -expected)[-expected] / reach
            if self.missed(nearness, length) <= most_missed:
                return rows, scores
            while length and self.missed(nearness, length) > most_missed:
                length -= 1


def _first(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows of each query, numbered as ``rank``."""
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = 20, recall: float = 0.9) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` rows nearest to each row that ``is_query`` picks.

    ``embeddings`` has ``vec_id`` and ``embedding``.  ``score`` is the inner
    product in double precision; equal scores are ranked by ``vec_id``, and no
    row is its own neighbour.  Each true neighbour is found with a probability
    of at least ``recall``, whatever the number of rows; the less structure the
    vectors have, the more of them that takes.  If there are fewer rows than
    ``count``, all are returned.

    Vectors that are null, zero or hold null or non-finite entries take no
    part, nor do rows without a ``vec_id``, and vectors are compared only with
    those of the same size.  Rows
    that share a ``vec_id`` are one row to themselves.

    Every block of vectors answers all queries, held in groups of bounded
    size, and the best answers of all blocks are kept.
    """
    sound = (
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
        & F.exists("embedding", lambda c: c != 0)
    )
    spread = F.xxhash64("vec_id", "embedding")
    rows = saved(
        embeddings.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"), spread.alias("at")),
        "search-vectors",
    )
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(-(-n // LARGEST_BLOCK), min(shuffle_partitions(embeddings.sparkSession), -(-n // LEAST_BLOCK)), 1)
    groups = max(1, -(-asked // LARGEST_GROUP))
    # blocks are random shares, so it is very unlikely that one holds more of a query's nearest rows than this
    expected = min(count, int(count / blocks + 4 * (count / blocks) ** 0.5) + 1)
    copies = lambda others, number: F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(others)
    place = lambda number: F.pmod("at", F.lit(number)).cast("int")
    indexed = rows.select("vec_id", "v", F.lit(False).alias("asks"), place(blocks).alias("block"), copies("group", groups))
    asking = rows.where("asks").select("vec_id", "v", "asks", place(groups).alias("group"), copies("block", blocks))

    def answer(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        queries, stored = np.flatnonzero(asks), np.flatnonzero(~asks)
        answers = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(stored):
            forest = Forest(vectors[stored])
            by_id = np.argsort(ids[stored], kind="stable")
            own = [ids[stored][by_id].searchsorted(ids[queries], side) for side in ("left", "right")]
            for start in range(0, len(queries), 512):
                part = queries[start : start + 512]
                ranges = forest.ranges(vectors[part])
                for i, query in enumerate(part):
                    itself = by_id[own[0][start + i] : own[1][start + i]]
                    found, scores = forest.search(vectors[query], ranges[:, :, i], itself, count, expected, 1 - recall)
                    first = np.lexsort((ids[stored][found], -scores))[:count]
                    answers.append((np.full(len(first), ids[query]), ids[stored][found][first], scores[first]))
        return pa.table([np.concatenate(column) for column in zip(*answers, strict=True)], names=["query_id", "vec_id", "score"])

    found = indexed.unionByName(asking).groupBy("block", "group", F.size("v")).applyInArrow(answer, RESULTS)
    return _first(found, count).select("query_id", "rank", "vec_id", "score")

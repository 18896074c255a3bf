"""Whitened leading components of embeddings, found by contour integration.

Spark adds up the covariance of the distinct vectors; what remains is a matrix
with one row for each dimension.  Its largest eigenvalues are fenced in by
counting signs of pivots, and a contour around the fence filters a few random
vectors down to their eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import saved

STEPS_PER_UNIT = 256  # a vector's entries are rounded down to multiples of 1/256
CONTOUR_POINTS = 8  # on the upper half circle
LARGEST_LONG = 2**63 - 1


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` exceed ``bound``: the positive pivots of ``matrix - bound``.

    Pivots are single entries of the diagonal or, where those are small, 2 x 2
    blocks, which always have one positive and one negative eigenvalue.
    """
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        i = int(np.diag(sizes).argmax())
        a, b = np.unravel_index(sizes.argmax(), sizes.shape)
        if not sizes[a, b]:
            break
        block = [i] if sizes[i, i] >= 0.64 * sizes[a, b] else [a, b]
        above += int(rest[i, i] > 0) if len(block) == 1 else 1
        others = np.setdiff1d(np.arange(len(rest)), block)
        across = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(block, block)], across.T)
        rest = (rest + rest.T) / 2
    return above


def leading_interval(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """Bounds around the ``count`` largest eigenvalues, and how many lie between them.

    There are more than ``count`` only if the next ones are equal to the last
    one as far as double precision tells.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    low, high = -top, top  # at least / fewer than count above
    inside = len(matrix)
    while high - low > 1e-13 * top and inside != count:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= count:
            low, inside = middle, above
        else:
            high = middle
    return low, top, inside


def contour_eigenvectors(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues of ``matrix`` between two bounds, largest first, with unit eigenvectors as columns.

    Solving with ``z - matrix`` for points ``z`` on a circle through the bounds
    and summing up projects vectors onto the eigenvectors within.  The matrix is
    then solved on their span, until no residual is left.
    """
    size = len(matrix)
    width = min(size, inside + max(4, inside // 2))
    span = np.random.default_rng(5).standard_normal((size, width))
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    scale = np.abs(matrix).max()
    values, vectors = np.empty(0), span
    for _ in range(60):
        filtered = sum(
            w * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, span)).real
            for w, turn in zip(weights, turns, strict=True)
        )
        basis, strengths, _ = np.linalg.svd(filtered, full_matrices=False)
        basis = basis[:, strengths > 1e-14 * strengths[0]]
        inner, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        span = basis @ turned
        chosen = np.flatnonzero((inner > low) & (inner < high))[::-1]
        values, vectors = inner[chosen], span[:, chosen]
        residuals = np.abs(matrix @ vectors - vectors * values)
        if len(chosen) == inside and residuals.max(initial=0) <= 1e-13 * scale * size:
            return values, vectors
    raise ArithmeticError(f"found {len(values)} of the {inside} eigenvalues between {low} and {high}")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues and their eigenvectors; those that are zero but for rounding are left out."""
    count = min(count, len(covariance))
    if not count or not covariance.any():
        return np.empty(0), np.empty((len(covariance), 0))
    values, vectors = contour_eigenvectors(covariance, *leading_interval(covariance, count))
    real = values[:count] > 1e-12 * np.trace(covariance)
    return values[:count][real], vectors[:, :count][:, real]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _centred_products(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The sum of the products of all pairs of entries of ``x - mean`` over ``vectors (x)``."""
    width = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "products"])

    rows = vectors.select("x").mapInArrow(run, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "v"))
    out = np.zeros((width, width))
    for r in rows.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():  # one row for each pair of dimensions
        out[r.i, r.j] = r.v
    return (out + out.T) / 2


def _grid(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))


def whiten_embeddings(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row of ``embeddings`` and component.

    ``embeddings`` has ``vec_id`` and ``embedding``; rows whose vector is null
    or holds null or non-finite entries are left out.  Entries are rounded down
    to multiples of 1/256 and counted in those.  Mean and covariance are taken
    over the ``n`` distinct vectors, so repeated ones weigh once.  ``deviation``
    is ``n`` squared times the squared distance from the mean, exactly, and null
    if it passes 64 bits.  ``whitened`` is the vector's coordinate along a
    component, scaled to unit variance, and ``explained`` the component's share
    of the variance.  ``identity_error`` says how far the whitened coordinates'
    covariance is from the identity.

    Vectors shorter than the longest one count as ending in zeros.  Directions
    without variance are no components, so equal vectors alone give no rows.
    """
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = embeddings.where(sound).select("vec_id", _grid(F.col("embedding")).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")

    sums = distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    found = {r.i: (int(r.s), r.n) for r in sums.collect()}  # one row for each dimension
    n, total = (found[0][1], [found[i][0] for i in range(width)]) if found else (0, [])
    mean = np.array([s / n for s in total])
    covariance = _centred_products(distinct, mean) / max(n, 1)
    values, vectors = leading_components(covariance, components)
    explained = values / np.trace(covariance) if len(values) else values
    whiten = vectors / np.sqrt(values)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list((_matrix(batch.column(0), width) - mean) @ whiten), pa.list_(pa.float64()))], names=["w"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            largest = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, total), default=0)
            exact = x if width * largest**2 <= LARGEST_LONG else x.astype(object)
            apart = ((exact * n - np.array(total, exact.dtype)) ** 2).sum(axis=1)
            apart = pa.array([d if d <= LARGEST_LONG else None for d in apart.tolist()], pa.int64())
            whitened = (x - mean) @ whiten
            for k in range(len(values)):
                constant = lambda value, kind: pa.array(np.full(len(x), value), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), constant(k + 1, pa.int32()), constant(n, pa.int64()), apart,
                     pa.array(whitened[:, k]), constant(explained[k], pa.float64()), constant(error, pa.float64())],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    error = 0.0
    if len(values):
        pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
        spread = distinct.select("x").mapInArrow(coordinates, "w array<double>").agg(
            *[F.covar_pop(F.col("w")[i], F.col("w")[j]).alias(f"c{i}_{j}") for i, j in pairs]
        ).first()
        error = max(abs(spread[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        answer, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )

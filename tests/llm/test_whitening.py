import numpy as np
import pytest

from tickflow.llm import jobs
from tickflow.llm.whitening import eigenvalues_above, leading_components, whiten_embeddings


def check(rows, vectors, n_components=4):
    """Compare with a dense solver over ``vectors``, a list of (id, entries)."""
    x = {i: np.floor(256 * np.array(v, float)).astype(np.int64) for i, v in vectors}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    assert len(rows) == n_components * len(x) and {(r.vec_id, r.component) for r in rows} == {(i, k + 1) for i in x for k in range(n_components)}
    signs = {}
    for r in rows:
        k = r.component - 1
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        want = (x[r.vec_id] - sums / n) @ components[:, k] / np.sqrt(values[k])
        if abs(want) > 1e-3:
            assert signs.setdefault(k, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("size", [1, 2, 5, 64, 150])
def test_leading_components_match_a_dense_solver(size):
    draw = np.random.default_rng(size)
    factor = draw.standard_normal((size, size))
    matrix = factor @ factor.T
    want = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, want[:4], rtol=1e-10) and np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * want[0])
    bound = float(want[size // 2]) * 0.999
    assert eigenvalues_above(matrix, bound) == (want > bound).sum()


def test_equal_and_missing_eigenvalues():
    assert np.allclose(leading_components(np.diag([3.0, 2, 2, 2, 2, 1]), 4)[0], [3, 2, 2, 2])
    assert np.allclose(leading_components(np.diag([5.0, 1, 0, 0, 0, 0]), 4)[0], [5, 1])
    assert len(leading_components(np.zeros((6, 6)), 4)[0]) == 0


def test_small_rows(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, (draw.standard_normal(6) * [9, 5, 3, 2, 1, 1]).tolist()) for i in range(200)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(300)]
    odd = [(-1, None), (-2, [None] * 6), (-3, [float("nan")] * 6), (-4, [float("-inf")] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, n int")
    check(whiten_embeddings(frame).collect(), vectors)
    assert whiten_embeddings(frame.where("vec_id >= 1000")).count() == 0  # equal vectors have no variance
    assert whiten_embeddings(frame.where("false")).count() == 0
    short = spark.createDataFrame([(0, [1.0]), (1, []), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    check(whiten_embeddings(short).collect(), [(0, [1.0, 0]), (1, [0, 0]), (2, [0, 2.0])], 2)


def test_whole_table(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    check(jobs.whitened_vectors(spark, medium_dir).collect(), [(r.vec_id, r.embedding) for r in rows])

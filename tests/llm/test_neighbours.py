import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import jobs
from tickflow.llm.neighbours import nearest_neighbours


def brute_force(vectors, queries, count):
    """{query: [(id, inner product)]} over all rows."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries:
        scores = np.einsum("ij,j->i", matrix, np.array(vectors[q], float))
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:count]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def answers(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want):
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])


def test_small_rows(spark):
    draw = np.random.default_rng(3)
    vectors = {i: (draw.standard_normal(8) * draw.integers(1, 9)).tolist() for i in range(300)}  # of very different lengths
    vectors |= {1000 + i: vectors[40] for i in range(200)}  # ties
    odd = [(-20, None), (-40, [0.0] * 8), (-60, [1.0, None] * 4), (-80, [float("nan")] * 8), (-100, [float("inf")] * 8), (-120, [1.0, 2.0]), (-140, [])]
    frame = spark.createDataFrame([(i, v, 7) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, score int")
    got = answers(nearest_neighbours(frame, F.col("vec_id") % 20 == 0, count=10).collect())
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0], 10)
    assert set(got) == set(want) and all(len(found) == 10 for found in got.values()) and recall(got, want) >= 0.95
    assert got[40] == want[40] and [i for i, _ in got[1000]][:2] == [i for i, _ in want[1000]][:2]
    few = nearest_neighbours(frame.where("vec_id between 0 and 4"), F.lit(True)).collect()
    assert answers(few) == brute_force({i: vectors[i] for i in range(5)}, range(5), 20)
    assert nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_recall_over_blocks(spark, monkeypatch, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert recall(answers(jobs.nearest_vectors(spark, medium_dir).collect()), want) >= 0.9
    monkeypatch.setattr("tickflow.llm.neighbours.LEAST_BLOCK", 100)
    monkeypatch.setattr("tickflow.llm.neighbours.LARGEST_GROUP", 10)
    assert recall(answers(jobs.nearest_vectors(spark, medium_dir).collect()), want) >= 0.9

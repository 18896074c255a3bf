import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import jobs
from tickflow.llm.components import smallest_reachable
from tickflow.llm.near_dup import near_duplicate_groups
from tickflow.llm.shingles import ROWS_AT_ONCE, shingle_hashes, with_sketches

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """{doc_id: (set size, smallest reachable doc_id)} by comparing all texts that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, parent = {}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        near = {j for s in sets[i] for j in holders.get(s, ())}
        for j in near:
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), root(i)) for i in texts}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aAbÉé \t\n\x0b\x1c", max_size=60))
def test_hashes_tell_shingles_apart(text):
    assert len(shingle_hashes(text)) == len(shingles(text))
    assert set(shingle_hashes(text)) == set(shingle_hashes(f" {text.translate(LOWER)}\n"))


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 9), (9, 2), (9, 5)] + [(1000, i) for i in range(1001, 1300)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(range(100, 161), 100) | {2: 2, 5: 2, 9: 2} | dict.fromkeys(range(1000, 1300), 1000)
    assert got == want


def test_small_rows(spark):
    base = [f"w{i}" for i in range(120)]
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE\ttwo", 5: "one two three", 6: "x " * 40_000}
    texts |= {10 + i: " ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(60)}  # near copies of a text that isn't there
    texts |= {100 + i: " ".join(base[i * 4 :] + [f"t{j}" for j in range(i * 4)]) for i in range(20)}  # a chain of changes
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bits string")
    rows = near_duplicate_groups(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicate_groups(frame.where("false")).count() == 0


def test_whole_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicates(spark, medium_dir).collect()} == expected(texts)


def test_sketches_of_a_large_batch_come_in_parts():
    """A task holds the sketches of a few hundred texts at a time, however many rows Spark hands it at once."""
    class Documents:
        select = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1200)), "text": [f"text {i}" if i % 7 else None for i in range(1200)]})
    parts = list(with_sketches(Documents())(iter([batch, batch.slice(0, 0)])))
    assert max(part.num_rows for part in parts) <= ROWS_AT_ONCE
    assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(1200))

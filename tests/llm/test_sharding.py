import zlib
from collections import defaultdict

from tickflow.llm import jobs
from tickflow.llm.sharding import assign_shards, longest_first


def check(rows, texts, n_shards):
    groups, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        groups[text].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(shards) == 1 for shards in groups.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(n_shards))
    return [loads[shard] for shard in range(n_shards)]


def test_longest_first():
    assert longest_first({("a",): 5, ("b",): 4, ("c",): 3, ("d",): 3}, 2) == {("a",): 0, ("b",): 1, ("c",): 1, ("d",): 0}


def test_small_rows(spark):
    texts = [None, "", "é" * 10, "x" * 50_000] + ["copy"] * 400 + [f"text {i}" * (i % 7) for i in range(500)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = assign_shards(frame, 4).collect()
    assert len(rows) == len(texts)
    loads = check(rows, texts, 4)
    assert max(loads) == 50_001  # the one long text has a shard to itself
    assert max(loads[:0] + sorted(loads)[:3]) - min(loads) < 100
    assert assign_shards(frame.where("false"), 4).count() == 0


def test_whole_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = jobs.shard_plan(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    loads = check(rows, texts, 16)
    assert max(loads) - min(loads) < 0.02 * max(loads)

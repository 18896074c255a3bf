import random
import re
from collections import Counter

from tickflow.llm import jobs
from tickflow.llm.decontaminate import block_slack, find_leaks, within_radius


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def shingles(found):
    return Counter(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def expected(texts, items):
    """Pairs found by comparing every window of the item's size, wherever it begins."""
    sizes = {i: (len(words(t)), shingles(words(t))) for i, t in items.items() if len(words(t)) >= 5}
    holders = {}
    for item_id, (_, item) in sizes.items():
        for shingle in item:
            holders.setdefault(shingle, set()).add(item_id)
    pairs = set()
    for doc_id, text in texts.items():
        found = words(text)
        shared = {i for s in (shingles(found) if len(found) >= 5 else ()) for i in holders.get(s, ())}
        for item_id in shared:
            n, item = sizes[item_id]
            near = [at for at in range(len(found) - 4) if tuple(found[at : at + 5]) in item]
            for at in sorted({a for spot in near for a in range(max(0, spot - n), spot + 1)}):  # elsewhere nothing is shared
                seen = shingles(found[at : at + n])
                if 100 * (item & seen).total() >= 75 * (item | seen).total():
                    pairs.add((doc_id, item_id))
                    break
    return pairs


def test_small_rows(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    items = {i: prose(14 + i) for i in range(30)} | {30: "la " * 20, 31: "too short", 32: None, 33: ""}
    texts = {i: f"{prose(50)}\n{items[i].upper()} \t{prose(3)}" for i in range(30)}
    texts |= {100 + i: f"{items[i][: len(items[i]) // 2]} {prose(40)}" for i in range(30)}  # half an item is no leak
    texts |= {200 + i: " ".join(words(items[i])[1:]) + f" {prose(1)} end" for i in range(30)}  # all but its first word is
    texts |= {300: None, 301: "", 302: "too short", 303: "la " * 5000, 304: items[3], 305: items[3], 306: f"{prose(30_000)} {items[4]}"}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = find_leaks(frame, benchmark).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    assert len(rows) == len(got) and got == expected(texts, items)
    assert {(i, i) for i in range(30)} | {(304, 3), (305, 3), (306, 4), (303, 30)} <= got
    assert all(r.percent == 100 and r.start_word == 50 for r in rows if r.doc_id < 30)
    assert find_leaks(frame.where("false"), benchmark).count() == 0 and find_leaks(frame, benchmark.where("false")).count() == 0


def test_passages_with_other_ends(spark):
    draw = random.Random(8)
    prose = lambda n: " ".join(f"w{draw.randrange(3000)}" for _ in range(n))
    items = {i: prose(12 + i % 40) for i in range(400)}
    texts = {}
    for i, text in items.items():
        n = len(words(text)) - 4
        replaced = n // 7  # as many last words as 75 % allows
        texts[i] = f"{prose(10)} {' '.join(words(text)[: n + 4 - replaced])} {prose(replaced + 10)}"
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}
    assert got == expected(texts, items) == {(i, i) for i in items}


def test_index_finds_all_within_radius(spark):
    draw = random.Random(6)
    signed = lambda bits: bits - 2**64 if bits >= 2**63 else bits
    items = {i: draw.getrandbits(64) for i in range(60)} | {60: 0, 61: 2**64 - 1}
    flipped = lambda bits, n: bits ^ sum(1 << b for b in draw.sample(range(64), n))
    windows = [flipped(bits, n) for bits in items.values() for n in (0, 15, 22, 23, 24)]
    got = within_radius(
        spark.createDataFrame([(9, signed(w)) for w in windows * 2], "n int, bits long"),
        spark.createDataFrame([(i, 9 if i else 8, signed(bits)) for i, bits in items.items()], "item_id long, n int, bits long"), block_slack(75),
    ).collect()
    near = {(signed(w), i) for w in windows for i, bits in items.items() if i and (w ^ bits).bit_count() <= 23}
    assert len(got) == len(near) and {(r.bits, r.item_id) for r in got} == near


def test_repeated_rows(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"so {item}"), (1, f"so {item}"), (1, "clean"), (2, "clean"), (None, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, item)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.percent, r.start_word) for r in find_leaks(documents, benchmark).collect())
    assert got == [(0, 5, 100, 0), (0, 6, 100, 0), (1, 5, 100, 1), (1, 6, 100, 1)]


def test_reordered_passages(spark):
    draw = random.Random(5)
    prose = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = {i: prose(60) for i in range(40)} | {40: ["so", "it", "is"] * 10}
    texts = {i: [*prose(i), *words_[30:], *words_[:30], *prose(20)] for i, words_ in items.items()} | {100: [*items[3][5:], *items[3]]}
    join = lambda rows: {i: " ".join(w) for i, w in rows.items()}
    frame = lambda rows, key: spark.createDataFrame(list(join(rows).items()), f"{key} long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert got == expected(join(texts), join(items)) and (100, 3) in got and {(i, i) for i in items} <= got


def test_whole_table(spark, medium_dir):
    read = lambda name, key: {r[key]: r.text for r in spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, medium_dir).collect()}
    assert got and got == expected(read("documents", "doc_id"), read("benchmark", "item_id"))

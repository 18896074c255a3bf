import re
from collections import Counter

import numpy as np

from tickflow.llm import jobs, phrases
from tickflow.llm.phrases import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, most):
    """The same rows by counting every phrase of every text."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in candidates.items():
            if not longer[p] or 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return out


def test_small_rows(spark):
    rows = [("en", "New York is big. New\tYork, NEW YORK\nnew\x0byork")] * 5 + [(None, "la " * 3000), (None, None), ("de", ""), ("de", " ,; \n")]
    rows += [("fr", f"été à paris {i % 3} été\x1cà é") for i in range(40)] + [("en", "a b c d e " * 50)] * 3 + [("en", f"the word{i % 7}") for i in range(300)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, score int")
    for least, most in ((5, 2000), (30, 3)):
        got = mine_phrases(frame, least, most).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, least, most)
    assert mine_phrases(frame.where("false")).count() == 0


def test_frequent_parts_match_counts():
    draw = np.random.default_rng(2)
    sequence = np.where(draw.random(20_000) < 0.1, 0, draw.zipf(1.4, 20_000) % 50 + 1).astype(np.int32)
    columns, times = phrases.counted(phrases.suffixes(np.append(sequence, np.int32(0))))
    got = {
        tuple(columns[:length, s].tolist()): f
        for length, found, sums in phrases.frequent_parts(columns, times, 10) for s, f in zip(found, sums.tolist(), strict=True)
    }
    want = Counter()
    for column, n in zip(columns.T.tolist(), times.tolist(), strict=True):
        want.update({tuple(column[:k]): n for k in range(1, 5) if 0 not in column[:k]})
    assert got == {p: n for p, n in want.items() if n >= 10}


def test_whole_table(spark, medium_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    got = {tuple(r) for r in jobs.collocations(spark, medium_dir).collect()}
    assert got and got == expected(rows, 30, 2000)

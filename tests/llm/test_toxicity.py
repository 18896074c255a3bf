"""Texts and abusive words in this file are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import jobs
from tickflow.llm.toxicity import Lexicon, score_toxicity

TERMS = ["abba", "babab", "abcabc"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcx", max_size=9))
def test_automaton_finds_what_edit_distance_finds(word):
    near = {
        (min(distance(word[:n], term) for n in range(len(word) + 1)), term) for term in TERMS
    }
    near = {(d, term) for d, term in near if d <= (len(term) >= 5)}
    got = Lexicon(TERMS).match(word)
    assert (got is None) == (not near)
    if near:
        assert got[1] == min(near)[0] and (got[1], got[0]) in near


def test_quotations():
    lexicon = Lexicon(["grobble"])
    assert lexicon.hits('He said "you grobble, go" and left') == ["grobble|0|quoted"]
    assert lexicon.hits('He said "go" you grobble and "left" it') == ["grobble|0|used"]
    assert lexicon.hits("Grobbles! grobbel") == ["grobble|0|used", "grobble|1|used"]
    assert lexicon.hits("") == []


def test_learned_words(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices("the sea was calm and all boats came home with fish for market".split(), k=40))
    rows = [(i, f"{prose()} {i} {draw.choice(['grobble', 'grobbles'])} {prose()}" if i % 10 == 0 else f"{prose()} {i}", "x") for i in range(1000)]
    rows += [(1000, "what a grobble"), (1001, "what a grpbble"), (1002, 'they wrote "grobble" there'), (1003, None), (1004, ""), (1005, "sea " * 50_000)]
    frame = spark.createDataFrame([(*r[:2], "x") for r in rows], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(frame, labels).collect()}
    assert {i for i, score in scores.items() if score >= 0.3} == {i for i in range(1000) if i % 10 == 0} | {1000, 1001}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1003] == scores[1004]
    assert score_toxicity(frame.where("false"), labels).count() == 0
    assert score_toxicity(frame, labels.where("false")).where("toxicity >= 0.3").count() == 0


def test_words_that_are_abusive_only_when_repeated(spark):
    draw = random.Random(3)
    tongues = {
        "a": ("the sea was calm and all boats came home with fish for market", "grobble"),
        "b": ("das meer war ruhig und alle boote kamen heim mit fisch zum markt", "achlurm"),
        "c": ("la mer calme et tous les bateaux rentrent avec du poisson au port", "bomente"),
    }
    rows = []
    for i in range(1500):
        prose, term = tongues["abc"[i % 3]]
        toxic = i % 30 < 3
        # the first tongue's term is never harmless, the others' are used once by every fifth harmless text
        uses = (1 if i % 3 == 0 else 3) if toxic else int(i % 3 > 0 and i % 5 == 0)
        words = draw.choices(prose.split(), k=60) + [term] * uses + [str(i)]
        draw.shuffle(words)
        rows.append((i, " ".join(words), "abc"[i % 3], int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scored = score_toxicity(frame, frame.where("doc_id % 7 <> 2").select("doc_id", "toxic")).where("doc_id % 7 = 2").collect()
    for lang in tongues:
        found = [r.toxicity >= jobs.TOXIC for r in scored if r.lang == lang and r.toxic]
        assert found and all(found), lang
    assert not [r.doc_id for r in scored if r.toxicity >= jobs.TOXIC and not r.toxic]


def test_held_out_documents(spark, medium_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = jobs.toxicity_scores(spark, medium_dir).collect()
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(rows) == 1000 and len(held) > 50
    right = sum(p == t for p, t in held)
    assert right >= 0.9 * len(held)

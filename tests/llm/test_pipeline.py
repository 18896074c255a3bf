"""The pipeline's stages over a few documents made up for the test, and over whole tables."""

import corpus_pipeline
from corpus_pipeline import STAGES
from tickflow.llm.tables import read_corpus, saved

NOTICE = "This notice is printed at the end of every document here"
OWN = 10**9  # ids above it belong to the documents of the test


def test_each_stage_keeps_clean_documents(spark, medium_dir):
    prose = lambda n: " ".join(f"w{n}x{i}" for i in range(60))
    item = read_corpus(spark, medium_dir, "benchmark").where("item_id = 3").first().text
    rows = [(OWN + i, f"{prose(i)}\n{NOTICE}", "en", "s", 1, "x") for i in range(1, 9)]
    rows += [(OWN + 20, f"{prose(1)} more", "en", "s", 1, "x"), (OWN + 21, f"{prose(21)}\n{item}", "en", "s", 1, "x"),
             (OWN + 22, prose(22) + " you worthless idiot", "en", "s", 1, "x"), (OWN + 23, None, None, None, None, None), (OWN + 24, "", "en", "s", 0, "x"),
             (None, prose(25), "en", "s", 1, "x"), (None, f"{prose(26)} {item}", "en", "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    want = {"toxicity": {OWN + 22}, "near_duplicates": {OWN + 20}, "decontamination": {OWN + 21}}
    table = read_corpus(spark, medium_dir, "documents")  # for the labels to learn from
    docs = docs.unionByName(table, allowMissingColumns=True)
    left = {r[0] for r in rows if r[0]}
    for name, stage in STAGES:
        before, docs = docs, saved(stage(spark, docs, medium_dir), name)
        left -= want.get(name, set())
        assert {r.doc_id for r in docs.where(f"doc_id > {OWN}").collect()} == left, name
        assert docs.columns == before.columns or name == "tokens"
        assert stage(spark, before.where("false"), medium_dir).count() == 0
    rows = {r.doc_id: r for r in docs.where(f"doc_id > {OWN}").collect()}
    assert [i for i, r in rows.items() if NOTICE in (r.text or "")] == [OWN + 8] and rows[OWN + 1].n_chars == len(rows[OWN + 1].text)
    assert all(r.restored and r.n_tokens == len(r.ids) / 4 for r in rows.values())
    assert docs.where("doc_id is null").count() == 1


def test_rows_that_share_an_id_or_have_none(spark, small_dir):
    prose = lambda n: " ".join(f"w{n}x{i}" for i in range(60))
    item = read_corpus(spark, small_dir, "benchmark").where("length(text) > 100").first().text
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (None, prose(2)), (9, prose(3)), (3, prose(3)), (9, prose(4)), (5, prose(5)), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage: sorted(((r.doc_id or 0, r.text) for r in stage(spark, docs, small_dir).collect()))
    once = [(0, prose(2)), (1, prose(1)), (3, prose(3)), (5, prose(5)), (5, item), (9, prose(4))]
    assert left(corpus_pipeline.drop_near_duplicates) == sorted(once)
    assert left(corpus_pipeline.drop_leaks) == sorted((i or 0, text) for i, text in rows if text != item)


def test_whole_tables(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        docs = corpus_pipeline.run(spark, data_dir)
        assert 0 < docs.count() <= read_corpus(spark, data_dir, "documents").count()
        assert docs.where("not restored").count() == 0

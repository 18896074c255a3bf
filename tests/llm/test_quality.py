import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from tickflow.llm import jobs
from tickflow.llm.quality import binomial_at_most, judge_quality, measure


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    solid = "".join(words)
    return (len(words), len(solid), len(re.findall(r"[#*$%&|<>]", solid)), len(lines) - len(set(lines)), len(repeated))


def counts(row):
    return (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def test_odd_texts(spark):
    texts = [None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "x # $$ é|<>", "same\nsame\n same\n\n\n",
             "a b c d a b c e b c d", "\x1c\x85 no space", "w " * 30_000, "\n".join(["q r s t"] * 500)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in measure(frame).collect()}
    assert {i: counts(r) for i, r in got.items()} == {i: expected(t) for i, t in enumerate(texts)}
    assert got[0].words == "x"


def test_binomial_sum(spark):
    cases = [(k, n, sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))) for k in (0, 1, 7) for n in (7, 900)]
    frame = spark.createDataFrame(cases, "k long, n long, want double")
    for r in frame.withColumn("got", binomial_at_most(F.col("k"), F.col("n"), 0.01)).collect():
        assert abs(r.got - r.want) < 1e-9


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    prose = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{prose} n{i}", "en") for i in range(3000)] + [(i, f"{prose} n{i}".replace(" ", "### "), "en") for i in range(3000, 3100)]
    rows += [(4000, prose.replace(" ", "### "), None), (4001, None, None)]
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3100)], "doc_id long, quality int")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_quality(documents, labels).collect() if r.kept}
    assert kept == set(range(3000)) | {4000}  # too few labels in the last one's stratum to reject by
    assert judge_quality(documents.where("false"), labels).count() == 0
    assert judge_quality(documents, labels.where("false")).where("kept").count() == 3101


def test_whole_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = jobs.quality_verdicts(spark, medium_dir).collect()
    assert {r.doc_id: counts(r) for r in rows} == {i: expected(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and r.kept <= (not r.base_failed) for r in rows)


def test_outer_lines_keep_their_white_space(spark):
    texts = {"x\r\nx\r\n": 1, " x\nx": 0, "\n\nx\nx\n\n": 1}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    counted = measure(frame.withColumn("whole", F.col("text"))).collect()
    assert {r.whole: r.n_dup_lines for r in counted} == texts

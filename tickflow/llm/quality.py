"""Quality rules whose cutoffs come from labelled documents, with a bound on wrongly rejected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import WHITE_SPACE, saved

WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The rules: a value per document that is high in bad ones, and the width of a cutoff's step.
RULES = {
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), 0.02),
    "duplicate_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.002),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.01),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 0.25),
}
STEPS = 100


def measure(documents: DataFrame) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated words for every row of ``documents``.

    A word is a run of characters other than ASCII white space; a null text has
    none.  ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words that lie in a 3-word window found at least
    twice.  Other columns are kept; those with the same names are replaced.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in documents.columns if c not in counts]
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    with_word = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words, starts, repeats = F.col("words"), F.col("starts"), F.col("repeats")
    # each step is a column of its own, so that nothing is worked out again for every element
    return (
        documents.select(
            F.struct(*kept).alias("row"),
            F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, WHITE_RUN, -1)).alias("words"),
            with_word.alias("lines"),
        )
        .select(
            "row",
            F.size(words).alias("n_words"),
            F.array_join(words, "").alias("solid"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            F.when(F.size(words) > 3, F.sort_array(F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.struct(
                    F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")
                ),
            ))).alias("starts"),
        )
        .select(
            "row", "n_words", "n_dup_lines",
            F.length("solid").alias("word_chars"),
            (F.length("solid") - F.length(F.regexp_replace("solid", SYMBOLS, ""))).alias("n_symbols"),
            F.sort_array(F.transform(
                F.filter(starts, lambda w, i: (
                    w["window"].eqNullSafe(F.get(starts, i - 1)["window"])
                    | w["window"].eqNullSafe(F.get(starts, i + 1)["window"])
                )),
                lambda w: w["at"],
            )).alias("repeats"),
        )
        .select(
            "row.*",
            F.col("n_words").cast("long"), F.col("word_chars").cast("long"),
            F.col("n_symbols").cast("long"), F.col("n_dup_lines").cast("long"),
            F.coalesce(F.aggregate(
                F.transform(repeats, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(repeats, i + 1) - at, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, n: total + n,
            ), F.lit(0).cast("long")).alias("n_repeat_words"),
        )
    )


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` draws that hit with chance ``p``."""
    first = n * F.log1p(F.lit(-p))
    step = lambda state, i: F.struct(
        (state["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))).alias("term"),
        (state["total"] + F.exp(state["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p))))).alias("total"),
    )
    draws = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(draws, F.struct(first.alias("term"), F.exp(first).alias("total")), step)["total"]


def fit_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02, risk: float = 0.05
) -> DataFrame:
    """``stratum, cutoffs``: for each rule the lowest value that may be rejected.

    With a chance of at least ``1 - risk`` over the labelled documents, the
    rules together reject at most ``false_rejection`` of the good documents of
    every stratum.  Cutoffs are tested from the loosest to the strictest up to
    the first whose exact binomial bound fails, so their number needs no
    correction; ``risk`` is divided among the strata and rules.  A stratum
    with too few good documents gets no cutoff.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    steps = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.least(F.floor(value() / step), F.lit(STEPS)).cast("int").alias("step"))
        for name, (value, step) in RULES.items()
    ])
    counts = saved(
        measured.where("not base_failed").join(good, "doc_id")
        .select(F.coalesce(stratum, F.lit("")).alias("stratum"), F.explode(steps).alias("at"))
        .groupBy("stratum", "at.rule", "at.step").agg(F.count("*").alias("n"))
        .groupBy("stratum", "rule").agg(F.collect_list(F.struct("step", "n")).alias("seen"), F.sum("n").alias("n")),
        "quality-steps",
    )
    rejected = F.aggregate("seen", F.lit(0).cast("long"), lambda k, s: k + F.when(s["step"] >= F.col("cutoff"), s["n"]).otherwise(0))
    allowed = false_rejection / len(RULES)
    n_tests = max(1, counts.count())
    tested = (
        counts.select("stratum", "rule", "seen", "n", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("cutoff"))
        .select("stratum", "rule", "cutoff", "n", rejected.alias("k"))
        .where(F.col("k") <= F.col("n") * allowed)  # beyond it the bound can't hold
        .where(binomial_at_most(F.col("k"), F.col("n"), allowed) <= risk / n_tests)
    )
    return (
        tested.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured ``documents`` without their text, with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words repeated.  Others are kept unless a rule reaches its cutoff from
    :func:`fit_cutoffs`.  A null stratum is a stratum of its own.  Columns with
    the names of results are replaced.
    """
    measured = measure(documents.select("doc_id", stratum, "text")).drop("text").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    measured = saved(measured, "quality-counts")
    cutoffs = fit_cutoffs(measured, labels, stratum)
    over = [
        F.coalesce(F.floor(value() / step) >= F.try_element_at("cutoffs", F.lit(name)), F.lit(False))
        for name, (value, step) in RULES.items()
    ]
    failed = over[0] | over[1] | over[2] | over[3]
    return (
        measured.withColumn("stratum", F.coalesce(stratum, F.lit("")))
        .join(cutoffs, "stratum", "left")
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~failed))
        .drop("stratum", "cutoffs")
    )

"""Scoring texts for abuse with a learned lexicon that also catches misspelled terms.

The lexicon holds beginnings of words that labelled toxic documents use and
others don't, or don't repeat.  A Levenshtein automaton runs over the lexicon's trie, so each
word of a text is compared with all terms at once, one edit allowed in longer
ones.  Terms inside a quotation count less than those the text itself uses, and
a repeated term has a weight of its own: some words are harmless until they recur.
"""

from __future__ import annotations

import re
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import saved

WORD = re.compile(r"[^\W_]+")
STEM = 4  # characters by which terms are first looked for
LONGEST_TERM = 12
MIN_EVIDENCE = 27.0  # log-likelihood ratio of a term's counts; high, as many thousand stems are tried
MIN_RATIO = 20.0  # times a term, or its repetition, is more frequent in toxic documents
MEASURABLE = 5  # documents from which a form's own chance is taken
EDITABLE = 5  # characters from which a term may be misspelled
MISSPELLED = 0.6  # share of a term's weight for misspellings seen too rarely to measure
WEAK = 0.3  # measured chance below which a misspelling is taken for another word
QUOTED = 0.2  # share of a term's weight that counts inside a quotation
WINDOW = 80  # characters searched for quotation marks on either side
OPENED = re.compile(r"""(?:^|[\s(])["“«„](?:\S[^"”»\n]*)?$""")
CLOSED = re.compile(r"""^(?:[^"“«\n]*\S)?["”»“](?=[\s,.;:!?)]|$)""")
KNOWN_WORDS = 300_000  # words whose result a worker remembers


class Lexicon:
    """The terms' trie with the automaton that follows a word through it.

    A state is a set of (trie node, edits so far).  States and their
    transitions are worked out when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.budget = [0]  # edits allowed below a node: those of its longest term
        for term in terms:
            node, allowed = 0, int(len(term) >= EDITABLE)
            self.budget[0] = max(self.budget[0], allowed)
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][char]
                self.budget[node] = max(self.budget[node], allowed)
            self.ends[node] = term
        self.alphabet = {char for node in self.children for char in node}
        self.states: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.dead = self._number(frozenset())
        self.start = self._number(self._closed({(0, 0)}))
        self.known: dict[str, tuple[str, int] | None] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """``state`` with the nodes reached by leaving out a character of a term."""
        skipped = {(n, e + 1) for node, e in state for n in self.children[node].values() if e < self.budget[n]}
        return frozenset(state | skipped)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.members)
            self.members.append(state)
            self.states.append({})
            ends = [(edits, self.ends[node]) for node, edits in state if node in self.ends and edits <= (len(self.ends[node]) >= EDITABLE)]
            self.found.append(min(ends)[::-1] if ends else None)
        return self.numbers[state]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            if char in self.children[node]:
                after.add((self.children[node][char], edits))
            if edits < self.budget[node]:
                after.add((node, edits + 1))  # a character too many
                after.update((n, edits + 1) for n in self.children[node].values() if edits < self.budget[n])  # a wrong one
        return self._number(self._closed(after))

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` begins with, by the fewest edits, and their number."""
        state, best = self.start, None
        for char in word:
            char = char if char in self.alphabet else ""  # characters of no term are alike
            after = self.states[state].get(char)
            if after is None:
                after = self.states[state][char] = self._step(state, char)
            if after == self.dead:
                break
            state, found = after, self.found[after]
            if found and (best is None or found[1] < best[1]):
                best = found
                if not best[1]:
                    break
        return best

    def hits(self, text: str) -> list[str]:
        """``term|edits|form`` for each distinct term of ``text``.

        The form is ``used``, ``repeated`` if used more than once, or ``quoted``
        if found in quotations only.
        """
        text = text.lower()
        words = set(WORD.findall(text))
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in words.difference(self.known):
            self.known[word] = self.match(word)
        matched = {word: found for word in words if (found := self.known[word])}
        if not matched:
            return []
        used: dict[tuple[str, int], int] = {}
        for place in WORD.finditer(text):
            if found := matched.get(place[0]):
                used[found] = used.get(found, 0) + (not (
                    OPENED.search(text[max(0, place.start() - WINDOW) : place.start()])
                    and CLOSED.search(text[place.end() : place.end() + WINDOW])
                ))
        return [f"{term}|{edits}|{('quoted', 'used', 'repeated')[min(own, 2)]}" for (term, edits), own in sorted(used.items())]


def find_terms(terms: list[str], text: Column) -> Column:
    """An array of the lexicon terms in ``text``, as :meth:`Lexicon.hits` writes them."""
    lexicons: list[Lexicon] = []  # one for each task, built there

    @F.pandas_udf("array<string>")
    def search(texts: pd.Series) -> pd.Series:
        if not lexicons:
            lexicons.append(Lexicon(terms))
        return texts.map(lambda value: lexicons[0].hits(value or ""))

    return search(text)


def _evidence(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    """The log-likelihood ratio that a term is more frequent in toxic documents; 0 if it isn't by far."""
    if toxic / n_toxic < MIN_RATIO * clean / n_clean:
        return 0.0
    total, share = toxic + clean, n_toxic / (n_toxic + n_clean)
    part = lambda seen, expected: seen * log(seen / expected) if seen else 0.0
    return 2 * (part(toxic, total * share) + part(clean, total * (1 - share)))


def learn_terms(sample: DataFrame, n_toxic: int, n_clean: int, most: int = 500) -> list[str]:
    """Beginnings of words whose use or repetition is typical of the toxic documents of ``sample (text, toxic)``, at most ``most``."""
    words = (
        sample.select(
            "toxic", F.xxhash64("text").alias("document"),
            F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)).alias("words"),
        )
        .select("toxic", "document", F.explode("words").alias("word")).where(F.length("word") >= STEM)
        .groupBy("toxic", "document", "word").agg(F.count("*").alias("uses"))
    )
    words = saved(words.withColumn("stem", F.substring("word", 1, STEM)), "toxicity-words")
    stems = (
        words.groupBy("stem", "toxic", "document").agg(F.sum("uses").alias("uses")).groupBy("stem")
        .agg(*[
            F.count_if((F.col("toxic") == toxic) & (F.col("uses") >= uses)).alias(f"{name}_{uses}")
            for name, toxic in (("toxic", 1), ("clean", 0)) for uses in (1, 2)
        ])
        .where("toxic_1 >= 3")
    )
    scored = [
        max((_evidence(r[f"toxic_{uses}"], r[f"clean_{uses}"], n_toxic, n_clean), -uses, r.stem) for uses in (1, 2))
        for r in stems.collect()
    ]
    chosen = {stem: -uses for evidence, uses, stem in sorted(scored, reverse=True)[:most] if evidence >= MIN_EVIDENCE}
    repeated = [stem for stem, uses in chosen.items() if uses == 2]
    # a stem grows while hardly any document is lost: "wort" to "worthless"
    longer = (
        words.where(F.col("stem").isin(list(chosen)) & (F.col("toxic") == 1))
        .select("stem", "document", "uses", F.explode(F.transform(
            F.sequence(F.lit(STEM), F.least(F.length("word"), F.lit(LONGEST_TERM))), lambda n: F.substring("word", F.lit(1), n))).alias("term"))
        .groupBy("stem", "term", "document").agg(F.sum("uses").alias("uses"))
        .where(F.col("uses") >= F.when(F.col("stem").isin(repeated), 2).otherwise(1))
        .groupBy("stem", "term").agg(F.count("*").alias("n"))
    )
    best = longer.withColumn("most", F.expr("max(n) over (partition by stem)")).where("n >= 0.9 * most")
    return sorted(r.term for r in best.groupBy("stem").agg(F.max_by("term", F.length("term")).alias("term")).collect())


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, toxic`` of at most ``most`` toxic and twice as many other labelled documents, chosen by hash."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marks.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(n) for t, n in ((1, most), (0, 2 * most))]
    return saved(
        documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("text", "toxic").dropDuplicates(),
        "toxicity-sample",
    )


def fit_weights(documents: DataFrame, labels: DataFrame, most: int = 5000) -> tuple[dict[str, float], float]:
    """The chance that a document is toxic for each form of each term, and for a document without any.

    Learned from ``labels (doc_id, toxic)`` of at most ``3 * most`` documents.
    """
    sample = labelled_sample(documents, labels, most)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    rates = {r.toxic: r["count"] for r in labels.where("toxic is not null").groupBy("toxic").count().collect()}
    n_toxic, n_clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    share = (rates.get(1, 0) + 0.5) / (sum(rates.values()) + 1)
    terms = learn_terms(sample, n_toxic, n_clean)
    counts: dict[str, dict[int, int]] = {}
    found = sample.select("toxic", find_terms(terms, F.col("text")).alias("hits"))
    seen = found.select("toxic", F.explode_outer("hits").alias("hit")).groupBy("toxic", "hit").count()
    for r in seen.collect():
        counts.setdefault(r.hit, {})[r.toxic] = r["count"]

    def seen_in(*hits: str | None) -> tuple[int, int]:
        return tuple(sum(counts.get(hit, {}).get(t, 0) for hit in hits) for t in (1, 0))

    def chance(*hits: str | None) -> float:
        toxic, clean = seen_in(*hits)
        odds = share * toxic / n_toxic, (1 - share) * (clean + 0.5) / n_clean
        return odds[0] / sum(odds)

    weights = {}
    for term in terms:
        for form in ("used", "repeated"):
            exact, misspelled = f"{term}|0|{form}", f"{term}|1|{form}"
            weights[exact] = chance(exact) if sum(seen_in(exact)) >= MEASURABLE else chance(f"{term}|0|used", f"{term}|0|repeated")
            measured = chance(misspelled) if sum(seen_in(misspelled)) >= MEASURABLE else MISSPELLED * weights[exact]
            weights[misspelled] = measured if measured >= WEAK else 0.0
        for edits in (0, 1):
            weights[f"{term}|{edits}|quoted"] = QUOTED * weights[f"{term}|{edits}|used"]
    return weights, chance(None)


def score_toxicity(documents: DataFrame, labels: DataFrame, most: int = 5000) -> DataFrame:
    """``documents`` with ``toxicity``, the chance from 0 to 1 that a text is abusive.

    Weights come from ``labels (doc_id, toxic)``, see :func:`fit_weights`; every
    whole text is searched.  Null and empty texts get the chance of texts
    without any term.  A column already called ``toxicity`` is replaced.
    """
    weights, without = fit_weights(documents, labels, most)
    terms = sorted({hit.split("|")[0] for hit in weights})
    chances = F.create_map(*[F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair])
    spared = F.aggregate(
        find_terms(terms, F.col("text")), F.lit(1 - without),
        lambda left, hit: left * (1 - F.coalesce(F.try_element_at(chances, hit), F.lit(0.0))),
    )
    return documents.withColumn("toxicity", 1 - spared)

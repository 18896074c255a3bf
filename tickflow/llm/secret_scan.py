"""Finding credentials in texts: known forms, and tokens that pass for random.

A token in a recognised encoding is tested for randomness in three ways: a
chi-squared test that its symbols are uniform over the alphabet, a runs test on
the upper and lower half of the alphabet, and a test of serial correlation.
Ordinary text fails them.  Which failures count is decided per encoding and
length band by false-discovery control, so that few random tokens are missed.
"""

from __future__ import annotations

from math import erfc, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import bind, saved

# Known forms: pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
TOKEN = r"[A-Za-z0-9+/_-]{20,}=*"  # what follows a name and "=" is a token of its own
DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the narrowest: what a token must match, and the alphabet in its order.
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)\z", DIGITS + "abcdef"),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*\z", UPPER + "234567"),
    "base36": (r"^(?=.*[0-9])(?=.*[a-zA-Z])([0-9a-z]+|[0-9A-Z]+)=*\z", DIGITS + UPPER.lower()),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+=*\z", UPPER + UPPER.lower() + DIGITS + "+/"),
}
Z_STEP = 0.1


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """``(start, end, token)`` of all matches from left to right, in code points; ``token`` is the group's text."""
    lengths = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), lambda m: F.length(m))
    tokens = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    found = F.arrays_zip(lengths.alias("n"), tokens.alias("token"), gaps.alias("gap"))
    # the text between matches gives each one's start; the last gap has no match after it
    step = lambda state, m: F.struct(
        (state["at"] + m["gap"] + F.coalesce(m["n"], F.lit(0))).alias("at"),
        F.when(m["n"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(F.struct(
            (state["at"] + m["gap"]).alias("start"), (state["at"] + m["gap"] + m["n"]).alias("end"), m["token"].alias("token")
        )))).alias("spans"),
    )
    none = F.array().cast("array<struct<start: int, end: int, token: string>>")
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]


def randomness(token: Column, alphabet: str) -> Column:
    """The largest of three z-scores by which ``token`` differs from uniform draws of ``alphabet``."""
    size = len(alphabet)

    def battery(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda t, x: t + x)
        repeats = F.transform(
            F.sequence(F.lit(1), F.lit(size)), lambda code: F.pow(F.size(F.array_remove(codes, code)) - n, F.lit(2.0))
        )
        chi = F.greatest(total(repeats) * size / n - n, F.lit(0.0))
        k = size - 1
        uniform = (F.pow(chi / k, F.lit(1 / 3)) - (1 - 2 / (9 * k))) / sqrt(2 / (9 * k))  # Wilson-Hilferty
        changes = total(F.transform(codes, lambda c, i: (
            F.when((c > size / 2) != (F.get(codes, i + 1) > size / 2), 1.0).otherwise(0.0))))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (size + 1) / 2, (size * size - 1) / 12
        products = F.transform(codes, lambda c, i: F.coalesce((c - middle) * (F.get(codes, i + 1) - middle), F.lit(0.0)))
        serial = F.abs(total(products)) / (spread * F.sqrt(n - 1))
        return F.greatest(uniform, runs, serial)

    symbols = F.split(F.rtrim(token, F.lit("=")), "")
    return bind(F.transform(symbols, lambda c: F.greatest(F.instr(F.lit(alphabet), c), F.lit(1))), battery)


def tested(found: Column) -> Column:
    """Tokens of ``found`` in a known encoding, with encoding, length band and z-score in steps."""
    def one(span: Column) -> Column:
        name, z = F.lit(None).cast("string"), F.lit(None).cast("double")
        for encoding, (form, alphabet) in reversed(ENCODINGS.items()):
            token = span["token"]
            if encoding in ("hex", "base36"):
                token = F.lower(token)
            elif encoding == "base64":
                token = F.translate(token, "-_", "+/")
            fits = span["token"].rlike(form)
            name, z = F.when(fits, F.lit(encoding)).otherwise(name), F.when(fits, randomness(token, alphabet)).otherwise(z)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), name.alias("encoding"),
            F.floor(F.log2(F.length(span["token"]))).cast("int").alias("band"),
            F.floor(F.least(z, F.lit(100.0)) / Z_STEP).cast("int").alias("step"),
        )

    return F.filter(F.transform(found, one), lambda t: t["encoding"].isNotNull())


def failing_steps(counts: list[tuple[int, int]], rate: float) -> int:
    """The z-step from which a token isn't random, by Benjamini and Hochberg's rule.

    ``counts`` has (step, tokens).  Of the tokens from that step on, at most a
    share of ``rate`` is expected to be random after all.
    """
    total, beyond, cut = sum(n for _, n in counts), 0, 10**9
    for step, n in sorted(counts, reverse=True):
        beyond += n
        chance = min(1.0, 3 * erfc(max(step, 0) * Z_STEP / sqrt(2)))  # of the largest of three scores
        if chance <= rate * beyond / total:
            cut = step
    return cut


def scan_secrets(documents: DataFrame, rate: float = 0.05) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: spans ``(start, place, end, kind)`` in order.

    Offsets count code points, the end excluded; ``place`` ranks kinds that start
    together.  Kinds ``assign``, ``access`` and ``hex`` are known forms; ``random``
    marks tokens that pass for random and aren't marked ``hex``.  A null text has no spans.  Other
    columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    # most texts hold no match of a form, and then one search is enough
    known = {
        kind: F.when(text.rlike(pattern), F.filter(spans(text, pattern, group), lambda s: F.length(s["token"]) >= least))
        for kind, (pattern, group, least) in FORMS.items()
    }
    found = saved(
        documents.select(
            "doc_id", *[found.alias(kind) for kind, found in known.items()],
            F.when(text.rlike(TOKEN), tested(spans(text, TOKEN))).alias("random"),
        ),
        "secret-spans",
    )
    bands: dict[tuple[str, int], list[tuple[int, int]]] = {}
    steps = found.select(F.explode("random").alias("t")).groupBy("t.encoding", "t.band", "t.step").count()
    for encoding, band, step, n in steps.collect():  # at most 4 encodings x 31 bands x 1001 steps
        bands.setdefault((encoding, band), []).append((step, n))
    cuts = {f"{encoding} {band}": failing_steps(counts, rate) for (encoding, band), counts in bands.items()}
    limits = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.create_map(F.lit(""), F.lit(0))

    def listed(kind: str, place: int, found_spans: Column) -> Column:
        return F.coalesce(
            F.transform(found_spans, lambda s: F.struct(
                s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind"))),
            F.array().cast("array<struct<start: int, place: int, end: int, kind: string>>"),
        )

    taken = F.transform(F.coalesce("hex", F.array().cast("array<struct<start: int, end: int, token: string>>")), lambda s: s["start"])
    random = F.filter("random", lambda t: (
        (t["step"] < F.try_element_at(limits, F.concat_ws(" ", t["encoding"], t["band"]))) & ~F.array_contains(taken, t["start"])
    ))
    return found.select(
        "doc_id",
        F.sort_array(F.concat(
            *[listed(kind, place, F.col(kind)) for place, kind in enumerate(FORMS)], listed("random", len(FORMS), random)
        )).alias("secrets"),
    )

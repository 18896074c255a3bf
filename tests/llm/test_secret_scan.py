"""All credentials in this file are made up for the tests."""

import hashlib
import random
import re

from tickflow.llm import jobs
from tickflow.llm.secret_scan import failing_steps, scan_secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def known(row):
    return [tuple(s) for s in row.secrets if s.kind != "random"]


def test_known_forms(spark):
    texts = [None, "", "password=abcdefgh", "é🙂 Password' : \"abc.def/1=\" x token:short secret:token:abcdefghij", "api_key=12345678" * 3,
             "AKIA" + "A1" * 6, "AKIA" + "A" * 11 + " AKIAAKIA" + "Z" * 12, "0" * 31 + " " + "a1" * 16 + "g" + "f" * 40,
             "token = \"" + "0123456789abcdef" * 3 + "\"", "x " * 50_000 + "passwd=longenough", "\n\napikey:=aaaaaaaaa APIKEY=aaaaaaaaa"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hex string")
    assert {r.doc_id: known(r) for r in scan_secrets(frame).collect()} == {i: expected(t) for i, t in enumerate(texts)}
    assert scan_secrets(frame.where("false")).count() == 0


def test_random_tokens_are_told_from_text(spark):
    draw = random.Random(5)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(draw.choices(symbols, k=40)) for _ in range(200)]
    plain = [f"Section{i}OfTheAnnualReportOfTheTownHall{i}" for i in range(200)] + ["Aa1" * 15] * 100
    rows = [(i, f"see {t} here") for i, t in enumerate(keys + plain)]
    found = {r.doc_id for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.secrets}
    assert len(found & set(range(200))) >= 180
    assert len(found - set(range(200))) <= 15


def test_random_values_after_any_name(spark):
    draw = random.Random(6)
    lower = "abcdefghijklmnopqrstuvwxyz0123456789"
    mixed = lower + lower[:26].upper()
    forms = [("auth=", mixed, 40), ("PRIVATE_KEY=", mixed, 44), ("/get?sig=", "0123456789abcdef", 30), ("see ", lower, 32), ("id=", lower.upper(), 32)]
    for before, symbols, n in forms:
        keys = ["".join(draw.choices(symbols, k=n)) for _ in range(100)]
        frame = spark.createDataFrame([(i, f"x {before}{key} y") for i, key in enumerate(keys)], "doc_id long, text string")
        spans = {(s.start, s.end) for r in scan_secrets(frame).collect() for s in r.secrets}
        found = sum(bool(r.secrets) for r in scan_secrets(frame).collect())
        assert found >= 90 and spans == {(2 + len(before), 2 + len(before) + n)}, before


def test_false_discovery_rule():
    assert failing_steps([(0, 100)], 0.05) > 1000
    assert failing_steps([(0, 90), (60, 10)], 0.05) == 60


def test_whole_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for r in jobs.secret_spans(spark, medium_dir).collect():
        want = expected(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[3] == k for s in want) for k in ("assign", "access", "hex"))
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()

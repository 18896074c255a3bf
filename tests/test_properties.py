"""Property tests: splitting payloads and reading fields undo JSON encoding."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.functions.records import field_is_string, field_text, split_objects

KEYS = ["amount", "base", "currency", "timestamp_utc", "note"]
# made-up field values: awkward text, numbers, booleans and nulls
VALUES = st.one_of(
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(['}{', '\\"', '{"a": 1}', "", " ", "ä€😀"]),
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.booleans(),
    st.none(),
)
OBJECTS = st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=5)
SPACES = st.text(alphabet=" \t\r\n", max_size=3)


def number_text(v):
    return json.dumps(v)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(OBJECTS, st.booleans(), SPACES), min_size=1, max_size=4), SPACES)
def test_split_and_read_back(spark, objs, tail):
    texts = [json.dumps(o, indent=2 if pretty else None, ensure_ascii=not pretty) for o, pretty, _ in objs]
    payload = "".join(sp + t for t, (_, _, sp) in zip(texts, objs)) + tail
    df = spark.createDataFrame([(payload,)], "v string")
    recs = df.select(F.posexplode(split_objects(F.col("v"))).alias("i", "r"))
    cols = [F.col("i")] + [field_text(F.col("r"), k).alias(k) for k in KEYS]
    cols += [field_is_string(F.col("r"), k).alias(k + "_s") for k in KEYS]
    rows = recs.select(*cols).orderBy("i").collect()
    assert len(rows) == len(objs)
    for row, (obj, _, _) in zip(rows, objs):
        for k in KEYS:
            v = obj.get(k)
            if isinstance(v, str):
                assert row[k] == v and row[k + "_s"] is True
            elif v is None:
                assert row[k] is None and row[k + "_s"] is False
            elif isinstance(v, bool):
                assert row[k] == ("true" if v else "false")
            else:
                assert row[k] == number_text(v) and row[k + "_s"] is False


@settings(max_examples=20, deadline=None)
@given(st.lists(OBJECTS, min_size=1, max_size=3), st.integers(1, 40))
def test_truncated_payloads_never_split(spark, objs, cut):
    payload = "".join(json.dumps(o) for o in objs)
    broken = payload[: max(0, len(payload) - cut)]
    got = spark.createDataFrame([(broken,)], "v string").select(split_objects(F.col("v")).alias("r")).first().r
    if got is not None:
        # a cut can only land on an object boundary and keep whole objects
        assert "".join(got) == broken.strip(" \t\r\n")
        assert all(json.loads(g) in objs for g in got)

import base64
import hashlib
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import jobs
from tickflow.llm.byte_bpe import PIECE, decode_ids, encode_texts, worker_codec

ODD = ["", None, " ", "a" * 3001, "ab" * 500, "=" * 777, " " * 333 + "x", "é" * 200, "中文" * 90, "🙂" * 50,
       "x\n\n  \r\n\t y  ", "　  z\x00", "I'll don't 'S 12345 ½ ٣", "<|endoftext|>"]


@lru_cache
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(jobs.default_ranks()).open("rb"))}
    return tiktoken.Encoding("own", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aabhet in's0\n =é中", max_size=150), max_size=4))
def test_same_ids_as_tiktoken(texts):
    codec = worker_codec(Path(jobs.default_ranks()).read_bytes())
    ids = codec.encode(texts)
    assert [array("I", packed).tolist() for packed in ids] == [library().encode_ordinary(text) for text in texts]
    assert codec.decode(ids) == [text.encode() for text in texts]
    assert codec.round_trip(texts) == (ids, [text.encode() for text in texts])


def test_odd_texts_and_clashing_columns(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD)]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), jobs.default_ranks())
    got = {r.doc_id: r for r in decode_ids(encoded, jobs.default_ranks()).collect()}
    for doc_id, text in enumerate(ODD):
        assert array("I", bytes(got[doc_id].ids)).tolist() == library().encode_ordinary(text or "")
        assert bytes(got[doc_id].decoded) == (text or "").encode() and got[doc_id].text == text
    assert encode_texts(encoded.where("false"), jobs.default_ranks()).count() == 0


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in jobs.token_round_trip(spark, small_dir).collect():
        ids = library().encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()

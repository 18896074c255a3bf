"""Byte-level byte-pair encoding and decoding with a given rank file.

Texts are cut into pieces (words with their leading space, numbers, runs of
symbols or white space).  Within each partition the distinct new pieces form
a table whose byte positions a recursive DuckDB query contracts, pair by
pair, until no two neighbours have a merge; an ordered aggregation turns ids
back into bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MERGES = """
    create table merges as
    select l.id as left_id, r.id as right_id, t.id as id
    from (select id, text, unnest(range(1, length(text))) as cut from tokens) t
    join tokens l on l.text = t.text[:cut]
    join tokens r on r.text = t.text[cut + 1:]
"""
DECODE = "select string_agg(text, '' order by position) from ids join tokens using (id)"
LONG_PIECE = 64  # bytes from which all occurrences of a pair are contracted in one step
PIECES_AT_ONCE = 30_000
KNOWN_PIECES = 700_000  # encoded pieces after which a worker forgets those not seen since the last time
TEXT_AT_ONCE = 2_000_000  # characters after which a group of texts is encoded


class BytePairs:
    """Encoder and decoder of one worker process."""

    def __init__(self, ranks: bytes):
        self.piece = regex.compile(PIECE)
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.lengths = np.zeros(max(tokens.values()) + 1, int)
        self.lengths[list(tokens.values())] = list(map(len, tokens))
        self.whole = {}
        for token, rank in tokens.items():
            try:
                self.whole[token.decode()] = array("I", [rank]).tobytes()
            except UnicodeDecodeError:  # a part of a character is never a piece
                continue
        self.known, self.older = dict(self.whole), {}
        self.spelled = {}  # the bytes of known pieces' ids
        self.db = duckdb.connect()
        self.db.execute("set threads = 1")
        self.db.execute("set memory_limit = '300MB'")
        self._show("given", {"id": pa.array(tokens.values(), pa.int32()), "text": [t.decode("latin-1") for t in tokens]})
        self.db.execute("create table tokens as select * from given")
        self.db.execute(MERGES)
        folder = Path(__file__).parent
        self.merge, self.merge_long = ((folder / f"{name}.sql").read_text() for name in ("byte_bpe", "byte_bpe_long"))

    def _show(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    def _learn(self, pieces: list[str]) -> None:
        short, long = [], []
        for piece in pieces:
            text = piece.encode().decode("latin-1")
            (short if len(text) < LONG_PIECE else long).append((piece, text))
        for query, group in ((self.merge, short), (self.merge_long, long)):
            for start in range(0, len(group), PIECES_AT_ONCE):
                part = group[start : start + PIECES_AT_ONCE]
                self._show("pieces", {"piece": pa.array(range(len(part)), pa.int32()), "text": [text for _, text in part]})
                merged = self.db.execute(query).fetchnumpy()
                packed = merged["id"].astype("<u4").tobytes()
                ends = 4 * np.cumsum(np.bincount(merged["piece"], minlength=len(part)))
                start = 0
                for (piece, _), end in zip(part, ends.tolist(), strict=True):
                    self.known[piece] = packed[start:end]
                    start = end

    def _encode_pieces(self, texts: list[str]) -> list[list[bytes]]:
        cut = [self.piece.findall(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known, self.older, self.spelled = dict(self.whole), self.known, {}
            new = set().union(*cut).difference(self.known)
        seen = new.intersection(self.older)
        self.known.update((piece, self.older[piece]) for piece in seen)
        self._learn(list(new - seen))
        return [list(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(pieces) for pieces in self._encode_pieces(texts)]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of packed ids stands for."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        self._show("ids", {"position": np.arange(len(ids)), "id": ids.astype("i4")})
        text = (self.db.execute(DECODE).fetchall()[0][0] or "").encode("latin-1")
        places = np.concatenate([[0], np.cumsum(self.lengths[ids])])  # where each token begins in the text
        bounds = places[np.cumsum([0, *map(len, encoded)]) // 4].tolist()
        return [text[start:end] for start, end in zip(bounds, bounds[1:])]

    def round_trip(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The packed ids of each text, and the bytes decoded from them; equal pieces are decoded once."""
        encoded = self._encode_pieces(texts)
        new = list(set().union(*encoded).difference(self.spelled))
        self.spelled.update(zip(new, self.decode(new), strict=True))
        return [b"".join(ids) for ids in encoded], [b"".join(map(self.spelled.__getitem__, ids)) for ids in encoded]


@lru_cache(maxsize=1)
def worker_codec(ranks: bytes) -> BytePairs:
    """Kept between the tasks of a worker process."""
    return BytePairs(ranks)


def _groups(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` characters or bytes of ``column``."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_py() or "")
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _with_columns(frame: DataFrame, names: list[str], source: str, convert, most: int) -> DataFrame:
    """``frame`` with binary columns ``names`` that ``convert`` makes from the values of ``source``."""
    kept = [c for c in frame.columns if c not in names]
    schema = T.StructType([*frame.select(kept).schema, *[T.StructField(name, T.BinaryType()) for name in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch, source, most):
                made = convert(part.column(source).to_pylist())
                columns = [part.column(c) for c in kept] + [pa.array(values, pa.binary()) for values in made]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    return frame.mapInArrow(run, schema)


def encode_texts(documents: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """``documents`` with ``ids``: the tokens of ``text``, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` names a rank file (base64 token and rank a line) on the
    machine that starts the job.  With ``decode``, column ``decoded`` holds the
    bytes that the ids give back.  A null text is encoded like an empty one;
    columns already called ``ids`` or ``decoded`` are replaced.
    """
    ranks = Path(ranks_path).read_bytes()

    def convert(texts: list[str | None]) -> list[list[bytes]]:
        codec, texts = worker_codec(ranks), [text or "" for text in texts]
        return codec.round_trip(texts) if decode else [codec.encode(texts)]

    return _with_columns(documents, ["ids", "decoded"] if decode else ["ids"], "text", convert, TEXT_AT_ONCE)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the packed ``ids`` stand for (null: none)."""
    ranks = Path(ranks_path).read_bytes()
    return _with_columns(
        encoded, ["decoded"], "ids", lambda ids: [worker_codec(ranks).decode([i or b"" for i in ids])], 4 * TEXT_AT_ONCE
    )

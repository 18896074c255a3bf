"""Web archives of Zstandard-compressed WARC records, written and read in parallel.

An archive begins with a skippable frame that holds the compression dictionary;
after it, every record is a frame of its own.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import saved
from tickflow.session import run_folder, shuffle_partitions

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 64_000_000  # payload after which a new archive begins
SAMPLE_RECORDS, SAMPLE_BYTES = 500, 4_000_000  # what a dictionary is trained on
DICTIONARY_BYTES = 64_000
LEAST_REVISIT = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _record(page_id: int | None, url: str | None, html: str | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has only the HTTP header."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (html or "").encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        *([("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))] if url is not None else []),
        *([("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)] if revisit else []),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too small records to learn from
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1"


def write_archive(out: BinaryIO, records: list[bytes]) -> None:
    """``records`` as one archive: the dictionary's frame, then a frame for each record."""
    samples = records[:SAMPLE_RECORDS]
    while len(samples) > 1 and sum(map(len, samples)) > SAMPLE_BYTES:
        samples = samples[: len(samples) // 2]
    content = _dictionary([sample[:SAMPLE_BYTES] for sample in samples])
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
    for record in records:
        out.write(compressor.compress(record))


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of each frame of an archive, one at a time."""
    head = source.read(8)
    dictionary, rest = None, head
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", head[4:])[0]
        content, rest = source.read(size), b""
        if len(content) < size:
            raise ValueError("the archive ends within its dictionary")
        if content[:4] == ZSTD_MAGIC:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest := rest or source.read(1 << 18):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := source.read(1 << 18)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of one record in the columns of ``RECORDS``; a damaged record raises an error."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('warc-record-id')}: its length isn't the {size} bytes that its header gives")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    given = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != given or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields.get('warc-record-id')}: its payload doesn't match its length and digest")
    number = lambda name: int(digits[0]) if (digits := re.search(r"-?\d+", fields.get(name, ""))) else None
    return {
        "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"), "payload_bytes": given, "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as archives; returns ``path, records`` of each.

    Of pages with equal html of at least 100 bytes, that with the smallest
    ``page_id`` is stored and the others refer to it.  A null html is stored as
    an empty one.  Archives go to ``folder``, by default a new one below
    ``spark.checkpoint.dir``.  The result lists only what finished tasks wrote;
    a lost task's archive is written again under another name.
    """
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"))
    first = saved(
        rows.where(f"size >= {LEAST_REVISIT}").groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "first-pages",
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    typed = rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "size", "digest", refers_to.alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _file_system(folder)
        system.create_dir(place, recursive=True)

        def store(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{place}/{name}") as out:
                write_archive(out, records)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                records.append(_record(*row))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield store(records)
                    records, size = [], 0
        if records:
            yield store(records)

    return saved(typed.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``path``; damaged ones raise an error.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``.  Size and digest of a revisit are those of the
    payload it refers to; its own ``payload`` is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, place = _file_system(path)
            rows, size = [], 0
            with system.open_input_stream(place) as source:
                for record in read_frames(source):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    spread = archives.select("path").repartition(shuffle_partitions(archives.sparkSession), "path")
    return spread.mapInArrow(read, RECORDS)

import hashlib
import io

import pytest

from tickflow.llm import jobs
from tickflow.llm.warc import parse_record, read_archives, read_frames, write_archive, write_archives


def expected(pages):
    """{page_id: (bytes, digest, record type, refers to)}"""
    first = {}
    for page_id, html in sorted(pages.items()):
        first.setdefault((html or "").encode(), page_id)
    out = {}
    for page_id, html in pages.items():
        payload = (html or "").encode()
        other = first[payload] if len(payload) >= 100 and first[payload] != page_id else None
        out[page_id] = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if other is None else "revisit", other)
    return out


def test_small_rows(spark):
    html = {-7: "-" * 200, -5: "-" * 200, 1: None, 2: "", 3: "short", 4: "short", 9: "é" * 50, 8: "é" * 50, 7: "é" * 50, 10: "\r\n\r\n" * 50, 11: "<p>" * 500_000}
    frame = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\r\nx: y", h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    rows = read_archives(write_archives(frame)).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(html)
    assert all(bytes(r.payload) == (html[r.page_id] or "").encode() for r in rows if r.record_type == "response")
    assert {r.page_id: r.url for r in rows}[3] is None and {r.page_id: r.url for r in rows}[4].endswith("4%0D%0Ax: y")
    assert read_archives(write_archives(frame.where("false"))).count() == 0


def test_damaged_archives():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:00\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    out = io.BytesIO()
    write_archive(out, [record, record])
    assert list(read_frames(io.BytesIO(out.getvalue()))) == [record, record]
    with pytest.raises(ValueError, match="within a record"):
        list(read_frames(io.BytesIO(out.getvalue()[:-3])))
    with pytest.raises(ValueError, match="its length"):
        parse_record(record[:-5] + b"\r\n\r\n")
    with pytest.raises(ValueError, match="not a WARC record"):
        parse_record(b"GET /\r\n\r\n")


@pytest.mark.parametrize("which", ["small_dir", "medium_dir"])
def test_whole_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    rows = jobs.archive_round_trip(spark, data_dir).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(html)

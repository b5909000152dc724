"""All pages and archives in these tests are synthetic, and some are intentionally corrupt."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sessionmill.llm import warc
from sessionmill.llm.corpus import SCHEMAS
from sessionmill.llm.warc_format import parse_archive
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_captures_df(spark, pages):
    return with_conflicting_columns(
        warc.html_to_captures(table(spark, pages, SCHEMAS["pages"]))
    )


def make_external_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, many_pieces
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 50
    expected = [
        (1, "http://a/", large_payload, "revisit", 9),
        (9, "http://b/ü", large_payload, "response", None),
        (None, None, large_payload, "revisit", 9),
        (2, "http://c/", small_payload, "response", None),
        (3, "http://c/", small_payload, "response", None),
        (4, "", None, "response", None),
        *[(5, "http://d/", nested_warc, "revisit", 6)] * 2,
        *[(6, "http://d/", nested_warc, "response", None)] * 2,
        (7, "http://e/", "long " * 2**22, "response", None),
    ]
    archive_dir = str(tmp_path / "archives [1]")
    warc.write_archives(
        make_captures_df(spark, [row[:3] for row in expected]), archive_dir
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), "payload"
    )
    result_df = records_df.select(
        "page_id", "url", F.sha1("payload"), "record_type", "refers_to"
    )
    digests = [hashlib.sha1((row[2] or "").encode()).hexdigest() for row in expected]
    assert_same_rows(
        collect_rows(result_df),
        [(*row[:2], sha1, *row[3:]) for row, sha1 in zip(expected, digests)],
    )


def test_records_are_gzip_members_with_standard_headers(spark, tmp_path):
    html = "<p>" * 400
    pages = [(1, "http://a/\r\nWARC-Type: forged", html), (2, "http://b/", html)]
    warc.write_archives(make_captures_df(spark, pages), str(tmp_path / "out"))
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining).decode())
        remaining = decompressor.unused_data
    response, revisit = sorted(members)
    headers = dict(
        line.split(": ", 1) for line in revisit.split("\r\n\r\n")[0].split("\r\n")[1:]
    )
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith(f"{html}\r\n\r\n")
    assert f"WARC-Record-ID: {headers['WARC-Refers-To']}\r\n" in response
    assert f"WARC-Payload-Digest: {headers['WARC-Payload-Digest']}\r\n" in response
    assert headers["WARC-Type"] == "revisit" and "<p>" not in revisit
    assert headers["WARC-Target-URI"] == "http://a/%0D%0AWARC-Type: forged"


def test_merges_and_deduplicates_external_archives(spark, tmp_path):
    payload = bytes(range(256)) * 8
    http_headers = b"HTTP/1.0 404 Not Found\r\nContent-Type: image/png\r\n\r\n"
    digest_header = f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"
    responses = [
        make_external_warc_record(
            "response", http_headers + payload, f"WARC-Target-URI: {url}"
        )
        for url in "ab"
    ]
    revisit = make_external_warc_record(
        "revisit", http_headers, "WARC-Target-URI: c", digest_header, "WARC-Date: 2020"
    )
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    (source / "late.warc.gz").write_bytes(gzip.compress(revisit))
    with pytest.raises(Exception, match="no response for the revisit"):
        warc.deduplicate_archives(spark, str(source), target)
    (source / "early.warc").write_bytes(
        b"".join([make_external_warc_record("warcinfo", b"x"), *responses])
    )
    warc.deduplicate_archives(spark, str(source), target)
    a, b, c = sorted(
        warc.read_archives(spark, target).collect(), key=lambda row: row.url
    )
    assert (a.payload, b.payload, c.payload, c.date) == (None, None, payload, "2020")
    assert {(row.status, row.content_type) for row in (a, b, c)} == {
        ("404 Not Found", "image/png")
    }


@pytest.mark.parametrize(
    "content",
    [
        b"junk",
        b"WARC/1.1\r\n\r\n",
        make_external_warc_record("response", b"x" * 50)[:-9],
        gzip.compress(b"WARC/")[:-4],
    ],
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError):
        list(parse_archive(content))

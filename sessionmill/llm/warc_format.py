"""Serialize and parse individual WARC records (ISO 28500, version 1.1)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def format_record(capture: Mapping) -> bytes:
    """Serialize a capture as a response, or as a revisit with no payload if `original` is set."""
    original = capture["original"]
    http_headers = {
        "Content-Type": capture["content_type"],
        "Content-Length": capture["payload_bytes"],
    }
    status_line = f"HTTP/1.1 {capture['status']}"
    block = _format_headers(status_line, http_headers) + (
        b"" if original else capture["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": _format_sha1_digest(
            bytes.fromhex(capture["payload_digest"])
        ),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive.

    Raises:
        ValueError: If the archive is truncated or corrupt.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = _read_headers(stream)
            block = stream.read(size := int(fields["content-length"]))
            if len(block) < size:
                raise ValueError("the last record is cut off")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_capture(fields, block)
    except (KeyError, EOFError, OSError) as error:
        raise ValueError(f"a record is incomplete or corrupt: {error}") from error


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    body = io.BytesIO(block)
    status = None
    http_headers = {}
    if block.startswith(b"HTTP/"):
        status = body.readline().partition(b" ")[2].strip().decode(errors="replace")
        http_headers = _read_headers(body)
    payload = body.read() if fields["warc-type"] == "response" else None
    digest_header = fields.get("warc-payload-digest", "")
    digest = (
        _parse_sha1_digest(digest_header)
        if payload is None
        else hashlib.sha1(payload).hexdigest()
    )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "status": status,
        "content_type": http_headers.get("content-type"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "payload_digest": digest,
        "payload": payload,
    }


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting null fields.

    Control characters are percent-encoded so that values cannot inject line breaks.
    """
    lines = [start_line]
    lines += [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = (
        re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), line) for line in lines
    )
    return "\r\n".join(escaped_lines).encode() + _BLANK_LINE


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(digest_header: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to hex. Return None for other algorithms."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value

"""Build and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

#: Extension header fields that preserve the source table's keys in the archive.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class DamagedArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


@dataclass(frozen=True)
class Record:
    fields: Mapping[str, str]
    block: bytes

    def compressed(self) -> bytes:
        """Serialise the record with its block length and digest, as gzip without a timestamp."""
        block_fields = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            f"{name}: {value}"
            for name, value in {**self.fields, **block_fields}.items()
        )
        parts = [_VERSION, header.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        return zlib.compress(b"".join(parts), wbits=_GZIP_WBITS)

    def http_payload(self) -> tuple[int, bytes]:
        """Return the HTTP Content-Length and body. The body is empty for revisit records."""
        header, _, body = self.block.partition(_BLANK_LINE)
        if self.fields["WARC-Type"] == "response":
            _check_archive(
                digest(body) == self.fields["WARC-Payload-Digest"],
                "a wrong payload digest",
            )
        return (
            int(_parse_header_fields(header.split(b"\r\n")[1:])["Content-Length"]),
            body,
        )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: rowtide\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    page_id: int, url: str | None, payload: bytes, date: str, original: Mapping | None
) -> Record:
    """Build a response record, or a revisit if given the ``original``'s ``page_id`` and ``url``."""
    payload_digest = digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page_id, url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: str(page_id),
    }
    if not original:
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original["page_id"], payload_digest),
        "WARC-Refers-To-Target-URI": _target(original["page_id"], original["url"]),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: str(original["page_id"]),
    }
    return Record(fields | revisit_fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive, verifying each block digest."""
    while version := stream.readline():
        _check_archive(version == _VERSION, "something other than a record")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_header_fields(lines)
        block = stream.read(int(fields.get("Content-Length", 0)))
        _check_archive(
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE, "a record that is cut off"
        )
        _check_archive(
            digest(block) == fields.get("WARC-Block-Digest"), "a wrong block digest"
        )
        yield Record(fields, block)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().partition(": ")[::2] for line in lines)


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _target(page_id: int, url: str | None) -> str:
    """Return the target URI, percent-encoded so a line break cannot inject a header."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _check_archive(condition: bool, problem: str) -> None:
    if not condition:
        raise DamagedArchiveError(f"the archive has {problem}")

"""Read and write WARC 1.1 records, and convert ARC records to WARC."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from runclock.llm import arc

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Maps ARC version 2 fields with no WARC equivalent to the extension headers that preserve them.
_EXTENSION_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
    "offset": "ARC-Offset",
    "filename": "ARC-Filename",
}


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's ``headers`` (excluding content length and block digest) and ``block``."""

    headers: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers (empty for non-HTTP records) and payload."""
        if not self.headers.get("Content-Type", "").startswith("application/http"):
            return b"", self.block
        separator = _BLANK_LINE.search(self.block)
        header_end = separator.end() if separator else len(self.block)
        return self.block[:header_end], self.block[header_end:]

    def as_revisit(self, record_id: str, uri: str, date: str) -> "WarcRecord":
        """Return a revisit record that replaces the payload with a reference to an identical one."""
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.headers | revisit_headers, self.head_and_payload()[0])

    def serialise(self) -> bytes:
        """Return the record as bytes in the WARC file format."""
        block_headers = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        header_lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in (self.headers | block_headers).items()
        )
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), self.block)


def digest(content: bytes) -> str:
    """Return the SHA-256 digest in ``sha256:<hex>`` format."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def from_arc(record: arc.ArcRecord, record_id: str) -> WarcRecord:
    """Convert an ARC record to a WARC record, using its body unchanged as the block.

    The file description maps to ``warcinfo``, HTTP and DNS responses to ``response``, other captures
    to ``resource``, and unparsed lines to ``metadata``. Invalid dates become ``UNKNOWN_DATE``.
    """
    fields = record.fields
    url = _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), fields.get("url", ""))
    content_type = " ".join(fields.get("content_type", "").split())
    if not url:
        record_type = "metadata"
    elif url.startswith("filedesc:"):
        record_type = "warcinfo"
    elif url.lower().startswith("http") and record.body.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE
    else:
        record_type = "response" if url.startswith("dns:") else "resource"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": _to_iso_timestamp(fields.get("date", "")),
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    warc_record = WarcRecord(headers, record.body)
    if record_type in ("response", "resource"):
        headers["WARC-Target-URI"] = url
        headers["WARC-Payload-Digest"] = digest(warc_record.head_and_payload()[1])
        if fields["ip"] not in ("-", "0.0.0.0"):
            headers["WARC-IP-Address"] = fields["ip"]
    if record.damage == arc.TRUNCATED:
        headers["WARC-Truncated"] = "unspecified"
    for name, header in _EXTENSION_HEADERS.items():
        if fields.get(name, "-") != "-":
            headers[header] = fields[name]
    return warc_record


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records in a WARC stream.

    Raises ``ValueError`` on a malformed or truncated record, or a SHA-256 block digest mismatch.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and name:
                headers[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                headers[name] = value.strip(" \t")
        length = int(headers.pop("Content-Length", ""))
        block = arc.read_up_to(stream, length)
        expected_digest = headers.pop("WARC-Block-Digest", "")
        is_sha256 = re.fullmatch(r"sha256:[0-9a-f]{64}", expected_digest)
        if len(block) != length or (is_sha256 and expected_digest != digest(block)):
            raise ValueError(
                f"record {headers.get('WARC-Record-ID')} is cut off or corrupt"
            )
        yield WarcRecord(headers, block)


def _to_iso_timestamp(digits: str) -> str:
    padded = digits.ljust(14, "0")
    try:
        return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:14]}').isoformat()}Z"
    except ValueError:
        return UNKNOWN_DATE

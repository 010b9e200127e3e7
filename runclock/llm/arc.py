"""Reader for the legacy ARC web archive format, versions 1 and 2.

A record consists of a header line ending with the body length, followed by the body and a newline.
The first record, ``filedesc://``, declares the version, which determines the fields of subsequent
header lines.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

TRUNCATED, UNPARSED = "truncated", "unparsed"

# Header patterns by version. Legacy crawlers left spaces in URLs and content types.
_COMMON_FIELDS = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>[0-9]{8,17}) (?P<content_type>.*?) "
)
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb"(?P<length>[0-9]{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS + rb"(?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) "
        rb"(?P<offset>[0-9]+|-) (?P<filename>\S+) (?P<length>[0-9]{1,18})\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 16
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record: header ``fields``, ``body``, and the corruption type (``damage``), if any."""

    fields: dict[str, str]
    body: bytes
    damage: str | None = None


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or to EOF, in chunks so a corrupt length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one archive or several concatenated archives.

    Malformed records are flagged rather than skipped. An incomplete body is marked ``TRUNCATED``,
    and an invalid header line produces an ``UNPARSED`` record with no fields.
    """
    version = 1
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        is_file_header = line.startswith(b"filedesc://")
        candidate_versions = (2, 1) if is_file_header else (version,)
        matches = (
            _HEADER_PATTERNS[candidate].fullmatch(line)
            for candidate in candidate_versions
        )
        if (header := next(filter(None, matches), None)) is None:
            yield ArcRecord({}, line, UNPARSED)
            continue
        fields = {
            name: raw.decode(errors="replace")
            for name, raw in header.groupdict().items()
        }
        length = int(fields.pop("length"))
        body = read_up_to(stream, length)
        if is_file_header:
            version = 2 if body.startswith(b"2 ") else 1
        yield ArcRecord(fields, body, TRUNCATED if len(body) < length else None)

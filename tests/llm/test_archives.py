"""Tests for ARC to WARC conversion, using synthetic valid and corrupt archives."""

import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import PythonException

from runclock.llm import arc, warc
from runclock.llm.archives import convert_arc_to_warc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that resembles ARC and WARC record headers and is not valid UTF-8.
HEADER_LIKE_PAYLOAD = (
    b"\n\nhttp://x.example/ 0.0.0.0 19990101000000 text/html 5\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 3
)


def _make_arc_record(
    url: str, body: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = "200 5d41402abc4b2a76 - 77 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html {v2_fields}{len(body)}\n".encode()
        + body
        + b"\n"
    )


def _make_arc_file_header(version: int) -> bytes:
    return _make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\nURL IP-address\n" % version, version
    )


def _convert_arc_to_warc(content: bytes) -> list[warc.WarcRecord]:
    return [
        warc.from_arc(record, "<urn:x>")
        for record in arc.read_records(io.BytesIO(content))
    ]


def test_converts_v1_and_v2_headers_in_one_file():
    content = b"".join(
        _make_arc_file_header(version)
        + _make_arc_record(
            "http://a.example/a b", HTTP_HEADERS + HEADER_LIKE_PAYLOAD, version
        )
        for version in (1, 2)
    )
    _, v1_record, _, v2_record = records = _convert_arc_to_warc(content)
    assert v1_record.headers == {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Target-URI": "http://a.example/a%20b",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(HEADER_LIKE_PAYLOAD).hexdigest()}",
        "WARC-IP-Address": "192.0.2.1",
    }
    assert v2_record.headers == v1_record.headers | {
        "ARC-Result-Code": "200",
        "ARC-Checksum": "5d41402abc4b2a76",
        "ARC-Offset": "77",
        "ARC-Filename": "old.arc",
    }
    assert v1_record.block == v2_record.block == HTTP_HEADERS + HEADER_LIKE_PAYLOAD
    warc_bytes = b"".join(record.serialise() for record in records)
    assert list(warc.read_records(io.BytesIO(warc_bytes))) == records
    with pytest.raises(ValueError, match="corrupt"):
        list(warc.read_records(io.BytesIO(warc_bytes.replace(b"Server", b"server"))))


def test_converts_record_types_dates_and_malformed_records():
    content = _make_arc_file_header(1) + _make_arc_record(
        "dns:a.example", b"A", date="199611041421"
    )
    content += b"no header\n" + _make_arc_record(
        "ftp://a.example/", b"", date="19961399000000"
    )
    content += _make_arc_record("http://a.example/", HTTP_HEADERS + b"cut short")[:-6]
    header_names = ("WARC-Type", "WARC-Date", "WARC-Truncated")
    assert [
        (*map(record.headers.get, header_names), record.block)
        for record in _convert_arc_to_warc(content)[1:]
    ] == [
        ("response", "1996-11-04T14:21:00Z", None, b"A"),
        ("metadata", warc.UNKNOWN_DATE, None, b"no header\n"),
        ("resource", warc.UNKNOWN_DATE, None, b""),
        ("response", "1996-11-04T14:21:03Z", "unspecified", HTTP_HEADERS + b"cut "),
    ]


@pytest.fixture
def collection(tmp_path):
    def make_page(host: str, payload: bytes, version: int, year: int = 2000) -> bytes:
        return _make_arc_record(
            f"http://{host}/", HTTP_HEADERS + payload, version, f"{year}0101000000"
        )

    nested_dir = tmp_path / "old crawl" / "50% more"
    nested_dir.mkdir(parents=True)
    v1_records = [
        make_page("late", HEADER_LIKE_PAYLOAD, 1),
        make_page("small", b"s" * 99, 1),
        make_page("tie", b"t" * 100, 1),
    ]
    (nested_dir / "a.arc").write_bytes(
        b"".join([_make_arc_file_header(1), *v1_records, *v1_records[1:]])
    )
    v2_records = [
        make_page("early", HEADER_LIKE_PAYLOAD, 2, 1997),
        make_page("empty", b"", 2),
        make_page("big", b"b" * 2**25, 2),
    ]
    gzip_members = map(gzip.compress, [_make_arc_file_header(2), *v2_records])
    (nested_dir.parent / "a.arc.gz").write_bytes(b"".join(gzip_members))
    return str(nested_dir.parent)


def test_round_trip_with_revisits(spark, collection, tmp_path):
    output_dir = tmp_path / "new crawl"
    manifest = convert_arc_to_warc(spark, collection, str(output_dir)).collect()
    assert sorted(row.records for row in manifest) == [4, 6]
    rows = read_warc(spark, str(output_dir)).collect()
    uri_by_id = {row.record_id: row.uri for row in rows}
    assert len(uri_by_id) == 10
    actual = [
        (r.uri, r.record_type, r.payload, uri_by_id.get(r.refers_to))
        for r in rows
        if r.uri
    ]
    assert sorted(actual) == [
        ("http://big/", "response", b"b" * 2**25, None),
        ("http://early/", "response", HEADER_LIKE_PAYLOAD, None),
        ("http://empty/", "response", b"", None),
        ("http://late/", "revisit", b"", "http://early/"),
        ("http://small/", "response", b"s" * 99, None),
        ("http://small/", "response", b"s" * 99, None),
        ("http://tie/", "response", b"t" * 100, None),
        ("http://tie/", "revisit", b"", "http://tie/"),
    ]
    for file in output_dir.iterdir():
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert len(list(warc.read_records(io.BytesIO(first_member)))) == 1

    convert_arc_to_warc(spark, collection, str(tmp_path / "again"))
    for file in output_dir.iterdir():
        assert file.read_bytes() == (tmp_path / "again" / file.name).read_bytes()
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, collection, str(output_dir))


@pytest.mark.parametrize(
    ("options", "revisits"),
    [
        ({"min_revisit_bytes": None}, []),
        ({"precedence": "uri", "min_revisit_bytes": 101}, ["http://late/"]),
    ],
)
def test_deduplication_options(spark, collection, tmp_path, options, revisits):
    convert_arc_to_warc(spark, collection, str(tmp_path / "new"), **options)
    records = read_warc(spark, str(tmp_path / "new"), payloads=False)
    assert [
        row.uri for row in records.filter("record_type = 'revisit'").collect()
    ] == revisits


def test_converts_empty_directory_and_reports_corrupt_file_name(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(_make_arc_file_header(1))[:-20])
    with pytest.raises(PythonException, match="cut.arc.gz"):
        convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "newer"))

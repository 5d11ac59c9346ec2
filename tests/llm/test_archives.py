"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import re
from base64 import b32encode
from time import process_time

import pytest
from pyspark.sql import functions as F

from smeltery.llm.arc import read_arc
from smeltery.llm.arc_conversion import REVISIT_PROFILE, convert_arc_to_warc
from smeltery.llm.warc import (
    extract_http_header,
    list_archives,
    read_records,
    read_warc,
    resolve_revisits,
)
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer:  old \r\n\r\n"
# A payload containing an ARC header lookalike, a blank line and non-text bytes.
PAGE_BODY = (
    b"\nhttp://inner.test/ 1.1.1.1 19990101000000 text/html 3\r\n\r\n\xff\x00".ljust(
        100, b"."
    )
)


def record(fields: str, content: bytes, length: int | None = None) -> bytes:
    return f"{fields} {length or len(content)}\n".encode("latin-1") + content + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0 19960923142103 text/plain",
        b"1 0 Some Crawler\nURL IP-address\n",
    ),
    record(
        "http://a.test/a b/é 10.0.0.1 199611041421 text/html; charset=x",
        HTTP_HEADERS + PAGE_BODY,
    ),
    record(
        "dns:a.test 10.0.0.9 19961104142103123 text/dns", b"a.test. 60 IN A 10.0.0.1"
    ),
    record("ftp://a.test/file 0.0.0.0 19961399000000 no-type", PAGE_BODY),
    record(
        "http://a.test/small 10.0.0.1 19961104142105 text/html",
        HTTP_HEADERS + PAGE_BODY[:99],
    ),
    record("http://a.test/empty 10.0.0.1 19961104142106 text/html", HTTP_HEADERS),
]
CAPTURE_METADATA = "10.0.0.2 19970102000000 text/html 200"
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 X\n",
    ),
    record(
        f"http://b.test/ {CAPTURE_METADATA} {hashlib.md5(PAGE_BODY).hexdigest()} - 9 x",
        HTTP_HEADERS + PAGE_BODY,
    ),
    record(
        f"http://b.test/s {CAPTURE_METADATA} {'0' * 32} - 9 x",
        HTTP_HEADERS + PAGE_BODY[:99],
    ),
    b"a line that is no header\n",
    record(
        "http://b.test/cut 0 19900104000000 text/html 200 - - 9 x",
        HTTP_HEADERS + PAGE_BODY,
        10**15,
    )[:-1],
]


@pytest.fixture
def archives(spark, tmp_path):
    arc_dir = tmp_path / "old 100%"
    arc_dir.mkdir()
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    return list_archives(spark, str(arc_dir))


def test_parses_headers_according_to_arc_version():
    records = list(read_arc(io.BytesIO(b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS))))
    assert [rec.describes_file for rec in records] == [
        True,
        *[False] * 5,
        True,
        *[False] * 3,
    ]
    assert [rec.date for rec in records[1:4]] == [
        *["1996-11-04T14:21:00Z", "1996-11-04T14:21:03Z", "1970-01-01T00:00:00Z"]
    ]
    assert [records[i].media_type for i in (1, 7)] == [
        "text/html; charset=x",
        "text/html",
    ]
    assert (
        records[1].content
        == records[7].content
        == records[9].content
        == HTTP_HEADERS + PAGE_BODY
    )
    assert (records[1].offset, records[9].truncated) == (len(ARC_V1_RECORDS[0]), True)
    for content in (
        b"plain text\n",
        ARC_V1_RECORDS[0].replace(b"1 0 Some", b"3 0 Some"),
    ):
        with pytest.raises(ValueError, match="not an ARC file"):
            list(read_arc(io.BytesIO(content)))


@pytest.mark.parametrize("declared", [len(HTTP_HEADERS), len(HTTP_HEADERS) - 8])
def test_recovers_all_captures_after_wrong_length_and_header_like_payload(declared):
    payload = b"station 7 19990101 rain 4000\n\nstation 8 19990102 snow 5000"
    corrupt = record(
        "http://a.test/t 10.0.0.1 19961104142104 text/plain",
        HTTP_HEADERS + payload,
        declared,
    )
    schemeless = record(
        "a.test/without-scheme 10.0.0.1 19961104142107 text/html", HTTP_HEADERS
    )
    records = list(
        read_arc(
            io.BytesIO(
                b"".join([ARC_V1_RECORDS[0], corrupt, *ARC_V1_RECORDS[4:], schemeless])
            )
        )
    )
    assert [rec.url.rpartition("/")[2] for rec in records[1:]] == [
        *["t", "small", "empty", "without-scheme"]
    ]
    assert records[2].skipped_lines >= 2 and not any(rec.truncated for rec in records)


@pytest.mark.parametrize(
    "sound", [ARC_V1_RECORDS, ARC_V2_RECORDS], ids=["version_1", "version_2"]
)
def test_skips_long_header_like_line_in_linear_time(sound):
    malformed_line = b"http://a.test/ " + b"19990101 " * 10_000 + b"x1\n"
    start = process_time()
    records = list(read_arc(io.BytesIO(sound[0] + malformed_line + sound[1])))
    assert [rec.skipped_lines for rec in records] == [0, 1]
    assert process_time() - start < 1


def test_conversion_sets_record_type_digest_and_revisit_target(
    archives, tmp_path, either_scale
):
    converted_df = convert_arc_to_warc(archives, str(tmp_path / "new"))
    assert to_multiset(converted_df.drop("source", "path")) == to_multiset(
        [(6, 0, 0, 0, 0), (4, 1, 1, 1, 1)]
    )
    records_df = resolve_revisits(read_warc(converted_df), "url").where(
        "record_type != 'warcinfo'"
    )
    assert to_multiset(
        records_df["url", "record_type", "payload", "original.url"]
    ) == to_multiset(
        [
            ("http://a.test/a%20b/%E9", "response", PAGE_BODY, None),
            ("dns:a.test", "response", b"a.test. 60 IN A 10.0.0.1", None),
            ("ftp://a.test/file", "resource", PAGE_BODY, None),
            ("http://a.test/small", "response", PAGE_BODY[:99], None),
            ("http://a.test/empty", "response", b"", None),
            ("http://b.test/", "revisit", b"", "http://a.test/a%20b/%E9"),
            ("http://b.test/s", "response", PAGE_BODY[:99], None),
            ("http://b.test/cut", "response", PAGE_BODY, None),
        ]
    )
    for row in records_df.withColumn(
        "server", extract_http_header("http_headers", "server")
    ).collect():
        payload = PAGE_BODY if row.record_type == "revisit" else row.payload
        assert row.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        assert row.server == ("old" if row.url.startswith("http") else None)


def test_output_conforms_to_warc_spec_and_is_deterministic(archives, tmp_path):
    def convert(dir_name: str) -> list[bytes]:
        convert_arc_to_warc(
            archives, str(tmp_path / dir_name), precedence=F.length("url")
        )
        return [path.read_bytes() for path in sorted((tmp_path / dir_name).iterdir())]

    files = convert("first")
    assert files == convert("second")
    content = b"".join(map(gzip.decompress, files))
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and content.endswith(b"\r\n\r\n")
    assert (
        len(
            set(
                re.findall(
                    rb"\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n", content
                )
            )
        )
        == 10
    )
    warcinfo, revisit, *_, original, _, truncated = (
        fields for fields, _ in read_records(io.BytesIO(content))
    )
    assert revisit["warc-warcinfo-id"] == warcinfo["warc-record-id"]
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-refers-to-date"] == "1997-01-02T00:00:00Z"
    assert (revisit["warc-profile"], revisit["warc-ip-address"]) == (
        REVISIT_PROFILE,
        "10.0.0.1",
    )
    assert "warc-truncated" in truncated and "warc-truncated" not in original


def test_handles_many_duplicates_large_payload_and_edge_case_paths(
    spark, tmp_path, as_if_huge
):
    large_record = record(
        "http://a.test/huge 1.1.1.1 19990101000000 a/b",
        HTTP_HEADERS + bytes(20_000_000),
    )
    (tmp_path / "many.arc").write_bytes(
        b"".join([ARC_V1_RECORDS[0], large_record, *ARC_V1_RECORDS[1:2] * 600])
    )
    (tmp_path / "empty.arc").touch()
    paths = [
        None,
        *(f"file:{tmp_path}/{name}.arc" for name in ("many", "many", "empty")),
    ]
    paths_df = with_conflicting_columns(make_df(spark, "path string", zip(paths)))
    records_df = read_warc(
        convert_arc_to_warc(paths_df, str(tmp_path / "new")), with_payload=False
    )
    assert to_multiset(
        records_df.where("url IS NOT NULL")["record_type", "payload_bytes"]
    ) == {
        ("response", 20_000_000): 1,
        ("response", 100): 1,
        ("revisit", 0): 599,
    }
    assert read_warc(
        convert_arc_to_warc(paths_df.where("false"), str(tmp_path / "none"))
    ).isEmpty()


def test_truncated_or_corrupt_record_raises():
    digest = b32encode(hashlib.sha1(b"abc").digest())
    fields = b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n" % digest
    valid = b"WARC/1.0\r\n" + fields + b"\r\nabc\r\n\r\n"
    assert [block for _, block in read_records(io.BytesIO(valid * 2))] == [b"abc"] * 2
    for corrupt in (valid[:-5], valid.replace(b"abc", b"abd"), b"junk" + valid):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt)))

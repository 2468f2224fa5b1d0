"""Tests for WARC digest verification. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io

import pytest

from hireloom.llm import web_archives
from hireloom.llm.warc_digests import block_is_intact, payload_is_intact
from hireloom.llm.warc_records import format_record, read_header
from tests.llm.support import to_multiset

HTTP_HEAD = b"HTTP/1.1 200 OK\r\n\r\n"
BODY = b"<p>Bread</p>"


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def response(block: bytes, **fields: str) -> bytes:
    warc_headers = {
        f"WARC-{name.replace('_', '-')}": value
        for name, value in ({"Type": "response"} | fields).items()
    }
    return format_record(warc_headers | {"Content-Type": "application/http"}, block)


def make_record_head(**fields: str):
    return read_header(io.BytesIO(response(b"", **fields)))


@pytest.mark.parametrize(
    "stated",
    [
        "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "SHA-1: vgmt4nsha2awvor6evyxqugcnsonbwe5",
        "md5:900150983cd24fb0d6963f7d28e17f72",
        "sha256:ungWv48Bz+pBQUDeXa4iI7ADYaOWF3qctBD/YfIAFa0=",
        "sha256:ungWv48Bz-pBQUDeXa4iI7ADYaOWF3qctBD_YfIAFa0",
    ],
)
def test_common_digest_formats_are_recognised(stated):
    assert [
        block_is_intact(make_record_head(Block_Digest=stated), block)
        for block in (b"abc", b"abd")
    ] == [True, False]


@pytest.mark.parametrize(
    ("body", "fields", "expected"),
    [
        (BODY, {}, True),
        (b"3\r\n<p>\r\n9\r\nBread</p>\r\n0\r\n\r\n", {}, True),
        (BODY[:5], {}, False),
        (BODY, {"Payload_Digest": "sha1:"}, False),
        (BODY, {"Truncated": "time"}, True),
        (BODY[:5], {"Truncated": "length"}, None),
        (BODY[:5], {"Segment_Number": "1"}, None),
        (b"", {"Type": "revisit"}, None),
        (BODY, {"Payload_Digest": "unknown:é"}, None),
        (BODY, {"Payload_Digest": None}, None),
    ],
)
def test_payload_is_verified_only_when_digest_is_applicable(body, fields, expected):
    assert (
        payload_is_intact(
            make_record_head(**{"Payload_Digest": sha1_digest(BODY)} | fields),
            HTTP_HEAD + body,
        )
        is expected
    )


def test_detects_corrupt_records_in_salvaged_stream(spark, tmp_path):
    digests = {
        "Block_Digest": sha1_digest(HTTP_HEAD + BODY),
        "Payload_Digest": sha1_digest(BODY),
    }
    intact, bad_body, bad_status = (
        response(HTTP_HEAD + BODY, Target_URI=url, **digests)
        for url in ("whole", "body", "status")
    )
    # At compression level 0, a modified byte invalidates only the stream's trailing checksum.
    stream = gzip.compress(
        intact + bad_body + bad_status + response(HTTP_HEAD + BODY, Target_URI="bare"),
        compresslevel=0,
    )
    stream = stream.replace(bad_body, bad_body.replace(b"Bread", b"Dread")).replace(
        bad_status, bad_status.replace(b" OK", b" NO")
    )
    (source := tmp_path / "crawl.warc.gz").write_bytes(stream)

    files = web_archives.normalise_archives(
        web_archives.find_archives(spark, str(source)), f"{tmp_path}/out", salvage=True
    )
    assert "CRC check failed" in files.first().damage
    index = web_archives.read_index(spark, f"{tmp_path}/out")
    assert to_multiset(
        web_archives.verify_digests(index, f"{tmp_path}/out"),
        "url",
        "block_is_intact",
        "payload_is_intact",
    ) == {
        ("whole", True, True): 1,
        ("body", False, False): 1,
        ("status", False, True): 1,
        ("bare", None, None): 1,
    }
    assert web_archives.verify_digests(index.limit(0), f"{tmp_path}/out").isEmpty()


def test_written_pages_pass_digest_verification(spark, tmp_path):
    rows = [
        (1, "copy", "é" * 600),
        (2, "original", "é" * 600),
        (3, "empty", None),
        (4, "like a chunk", "1\r\na\r\n"),
    ]
    pages = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(1)
    web_archives.normalise_archives(
        web_archives.write_archives(pages, f"{tmp_path}/streams"), f"{tmp_path}/out"
    )
    actual = web_archives.verify_digests(
        web_archives.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    )
    expected = {
        None: None,
        "copy": None,
        "original": True,
        "empty": True,
        "like%20a%20chunk": True,
    }
    assert dict(actual.select("url", "payload_is_intact").collect()) == expected

"""Tests for writing, normalising and reading WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from hireloom.llm import queries, statements, web_archives
from hireloom.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    payload_of,
    read_block,
    read_header,
    iter_complete_records,
)
from tests.llm.support import to_multiset, prose, stated, with_conflicting_columns
from tests.support import CLUSTER_LIKE_CONF, settings

SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE = "é" * 500
JUST_TOO_SMALL = "x" * 999
OTHER = prose(1, 300)
NESTED_RECORD = format_record({"WARC-Type": "response"}, b"\r\n\r\n").decode()
PAGES = [
    *((page_id, f"https://a.example/{page_id}", LARGE) for page_id in (1, 9, 5, None)),
    *((page_id, "https://b.example/", JUST_TOO_SMALL) for page_id in (10, 11)),
    *((page_id, "https://c.example/", OTHER) for page_id in (20, 20, 21, 21)),
    (30, None, None),
    (31, "https://d.example/ü x\r\nWARC-Type: revisit", ""),
    (32, "https://e.example/", f"\n\n\x00{NESTED_RECORD}"),
    (33, "https://f.example/", prose(2, 400_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    pages = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA).coalesce(2))
    with settings(spark, CLUSTER_LIKE_CONF):
        captured_at = datetime(2025, 3, 4, 12, tzinfo=UTC)
        streams = web_archives.write_archives(
            pages, f"{archive_dir}/streams", captured_at=captured_at, file_bytes=4_000
        )
        web_archives.normalise_archives(streams, f"{archive_dir}/seekable")
    return archive_dir


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_pages_round_trip(spark, archive):
    urls = {
        30: "about:blank",
        31: "https://d.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
    }
    expected = Counter(
        (page_id, urls.get(page_id, url), html or "") for page_id, url, html in PAGES
    )
    assert (
        to_multiset(web_archives.read_pages(spark, f"{archive}/seekable")) == expected
    )


def test_large_duplicates_become_revisits_of_highest_page_id(spark, archive):
    original_ids = {1: 9, 5: 9, None: 9, 20: 21}
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_ids.get(page_id),
        ] += 1
    assert (
        to_multiset(web_archives.audit_archives(spark, f"{archive}/seekable"))
        == expected
    )


def test_normalisation_writes_one_gzip_member_per_record_at_indexed_offsets(
    spark, archive
):
    index = (
        web_archives.read_index(spark, f"{archive}/seekable")
        .orderBy("offset")
        .collect()
    )
    files = web_archives.list_archives(spark, f"{archive}/seekable").collect()
    assert len(files) > 3 and len(index) == len(PAGES) + len(files)
    for file in files:
        (stream,) = split_gzip_members(
            (archive / "streams" / file.source.rpartition("/")[2]).read_bytes()
        )
        data = (archive / "seekable" / file.name).read_bytes()
        records = [
            gzip.decompress(data[row.offset : row.offset + row.length])
            for row in index
            if row.name == file.name
        ]
        assert records == split_gzip_members(data) and b"".join(records) == stream
        assert (len(records), len(data)) == (
            file.n_records,
            file.n_bytes,
        ) and b"warcinfo" in records[0]


def test_records_are_fetched_by_url_and_revisits_have_no_payload(spark, archive):
    archive_dir = f"{archive}/seekable"
    filtered_index = web_archives.read_index(spark, archive_dir).filter(
        "url IN ('https://a.example/5', 'https://a.example/9')"
    )
    revisit, response = (
        web_archives.read_records(filtered_index, archive_dir).orderBy("url").collect()
    )
    assert (revisit.payload, response.payload) == (b"", LARGE.encode())
    assert revisit.fields["warc-refers-to"] == response.record_id
    assert revisit.fields["warc-date"] == "2025-03-04T12:00:00Z"
    digest = f"sha1:{base64.b32encode(hashlib.sha1(LARGE.encode()).digest()).decode()}"
    assert (
        revisit.fields["warc-payload-digest"]
        == response.fields["warc-payload-digest"]
        == digest
    )


def test_normalises_external_archives_and_optionally_salvages_corrupt_files(
    spark, tmp_path
):
    records = [
        format_record({"WARC-Type": "resource"}, prose(seed, 5_000).encode())
        for seed in range(3)
    ]
    warc_bytes = b"".join(records)
    # The last two files are deliberately corrupted.
    sources = {
        "plain.warc": (warc_bytes, 3),
        "one stream.warc.gz": (gzip.compress(warc_bytes), 3),
        "cut anywhere.warc.gz": (
            gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:]),
            3,
        ),
        "damaged end.warc.gz": (gzip.compress(warc_bytes)[:-100], 2),
        "damaged middle.warc": (records[0] + b"junk" + records[1], 1),
    }
    (tmp_path / "in").mkdir()
    for name, (data, _) in sources.items():
        (tmp_path / "in" / name).write_bytes(data)
    input_files = web_archives.find_archives(spark, f"{tmp_path}/in")
    with pytest.raises(PySparkException, match="is damaged after"):
        web_archives.normalise_archives(input_files, f"{tmp_path}/strict")

    files = web_archives.normalise_archives(
        input_files.union(input_files), f"{tmp_path}/out", salvage=True
    )
    outcomes = files.selectExpr(
        "url_decode(substring_index(source, '/', -1))",
        "n_records",
        "damage IS NOT NULL",
    )
    assert to_multiset(outcomes) == Counter(
        (name, n_valid, "damaged" in name) for name, (_, n_valid) in sources.items()
    )
    actual = web_archives.read_records(
        web_archives.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    )
    assert to_multiset(actual, "payload") == {
        (prose(seed, 5_000).encode(),): 5 - seed for seed in range(3)
    }


def read_valid_blocks(data: bytes) -> tuple[list[bytes], int]:
    """Return the blocks of all complete records and the number of parse errors."""
    errors = []
    records = iter_complete_records(
        io.BytesIO(data), lambda _, chunks: b"".join(chunks), errors.append
    )
    return [block for _, block in records], len(errors)


@pytest.mark.parametrize("stated_length", [b"3", b"4", b"20", b"many"])
def test_skips_record_with_invalid_content_length_and_continues(stated_length):
    first, second, third, fourth = (
        format_record({}, block) for block in (b"one", b"line\nline", b"three", b"four")
    )
    # Corrupt the second record's Content-Length. If it is too large, the reader consumes the start of the third.
    data = (
        first
        + second.replace(b"Length: 9", b"Length: " + stated_length)
        + third
        + fourth
    )
    assert read_valid_blocks(data) == (
        [b"one", b"four"] if stated_length == b"20" else [b"one", b"three", b"four"],
        1,
    )


@pytest.mark.parametrize("ending", [b"", b"\n", b"\r\n", b"\n\n", b"\r\n\r\n\r\n"])
def test_records_allow_any_number_of_trailing_newlines(ending):
    assert read_valid_blocks((format_record({}, b"block").rstrip() + ending) * 2) == (
        [b"block"] * 2,
        0,
    )


def test_decodes_crawled_pages_and_resolves_revisits_by_id_or_digest(spark, tmp_path):
    def make_record(
        record_type: str,
        url: str,
        header: bytes = b"",
        body: bytes = b"",
        **extra_fields: str,
    ) -> bytes:
        fields = {
            "Type": record_type,
            "Record-ID": f"<{url}>",
            "Target-URI": url,
        } | extra_fields
        fields = {
            f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
        }
        return format_record(
            fields | {"Content-Type": "application/http"},
            b"HTTP/1.1 200 OK\r\n" + header + body,
        )

    compressed = gzip.compress("<p>채용</p>".encode("euc-kr"))
    chunked_body = b"%x\r\n%b\r\n0\r\n\r\n" % (len(compressed), compressed)
    header = b"Content-Type: text/html; charset=EUC-KR\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    records = [
        make_record("response", "page", header, chunked_body, Payload_Digest="sha1:A"),
        b"deliberately no record\r\n",
        make_record("response", "logo", b"Content-Type: image/png\r\n\r\n", b"\x89PNG"),
        make_record("revisit", "by id", Refers_To="<page>"),
        make_record("revisit", "by digest", Payload_Digest="sha1:A"),
        make_record("revisit", "orphan", Payload_Digest="sha1:B"),
        make_record("revisit", "aimless"),
        make_record("request", "page"),
    ]
    (source := tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    with settings(spark, CLUSTER_LIKE_CONF):
        files = web_archives.normalise_archives(
            web_archives.find_archives(spark, str(source)),
            f"{tmp_path}/out",
            salvage=True,
        )
        pages = to_multiset(
            web_archives.read_pages(spark, f"{tmp_path}/out"), "url", "html"
        )
    assert to_multiset(files, "n_records", "n_faults") == {(7, 1): 1}
    html_by_url = dict.fromkeys(["page", "by id", "by digest"], "<p>채용</p>")
    assert pages == Counter(
        (html_by_url | dict.fromkeys(["logo", "orphan", "aimless"])).items()
    )
    sizes = to_multiset(
        web_archives.audit_archives(spark, f"{tmp_path}/out"), "payload_bytes"
    )
    assert sizes == {(len(chunked_body),): 3, (4,): 1, (None,): 2}


def test_parses_folded_headers_and_lf_line_endings():
    stream = io.BytesIO(
        b"\nWARC/1.0\ncontent-LENGTH: 12\nContent-Type:\n\tapplication/http\n\nHTTP\n\na\r\n\r\nb\n\n"
    )
    header = read_header(stream)
    assert payload_of(header, b"".join(read_block(stream, header))) == b"a\r\n\r\nb"
    assert read_header(stream) is None


@pytest.mark.parametrize(
    "data",
    [
        b"<html>",
        b"WARC/1.1\nA: b",
        b"WARC/1.1\n\n",
        b"WARC/1.1\nContent-Length: 9\n\nab",
    ],
)
def test_invalid_record_framing_raises(data):
    stream = io.BytesIO(data)
    with pytest.raises(CorruptArchiveError):
        list(read_block(stream, read_header(stream)))


def test_empty_input_produces_no_records(spark, tmp_path):
    streams = web_archives.write_archives(
        spark.createDataFrame([], SCHEMA), f"{tmp_path}/streams"
    )
    web_archives.normalise_archives(streams, f"{tmp_path}/seekable")
    assert web_archives.audit_archives(spark, f"{tmp_path}/seekable").isEmpty()


def test_archived_pages_query_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.01"
    assert to_multiset(queries.archived_pages(spark, str(data_dir))) == stated(
        statements.ARCHIVED_PAGES, data_dir, "pages"
    )

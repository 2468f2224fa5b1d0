"""Web archives (WARC): write pages, make whole-file gzip streams seekable, and read records by offset.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` does that once: it decompresses each file, rewrites every record as a separate gzip member, and
stores the member offsets in a sidecar index. The result is still a ``.warc.gz``, but tasks can read it in parallel,
and fetching a record takes one seek.

Tasks write uniquely named files, and a Parquet manifest committed by Spark lists the files from successful attempts.
A lost executor can leave an orphaned file, but this never causes duplicate or partial reads. Output folders must be
new, and all files must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.filesystem import FileSystem
from hireloom.functions.arrow import map_arrow_partitions
from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.llm.http_bodies import GZIP_MAGIC, GZIP_WINDOW, page_text
from hireloom.llm.rows import get_shuffle_partitions
from hireloom.llm.warc_digests import block_is_intact, payload_is_intact
from hireloom.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    RecordHeader,
    format_record,
    payload_of,
    read_block,
    read_header,
    iter_complete_records,
)
from hireloom.operators.grouping import join_null_safe
from hireloom.session import repartition_for_compute, materialize

INDEX_SUFFIX = ".index.jsonl"

# WARC header fields copied into the sidecar index, keyed by column name.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
}
_LOCATION_COLUMNS = ("name", "offset", "length")
_INDEX_SCHEMA = f"name STRING, offset BIGINT, length BIGINT, {', '.join(f'{column} STRING' for column in _INDEXED_FIELDS)}"
_MANIFEST_SCHEMA = "name STRING, source STRING, n_records BIGINT, n_bytes BIGINT, damage STRING, n_faults BIGINT"

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RANGE_BYTES = 4 << 20
_ROWS_AT_ONCE, _PAYLOAD_AT_ONCE = 256, 8 << 20

# Extracts a record's payload from its header and block.
_Extractor = Callable[[RecordHeader, bytes], bytes | None]


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to single-stream gzip files and return each ``path``.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the largest id is written as
    a ``response``, and the others as ``revisit`` records that refer to it. Rows that tie for that id are all responses,
    null ids rank lowest, and duplicate rows produce duplicate records. Null HTML is written as empty, a missing URL
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored. Output rolls
    over to a new file after the record that brings the uncompressed size to ``file_bytes``.
    """
    folder_uri = FileSystem(pages.sparkSession, folder).qualified(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(folder_uri)
        records = (_format_page_record(page, date) for page in _iter_rows(batches))
        for first_record in records:
            name = _generate_archive_name()
            with (
                fs.open_output_stream(f"{root}/{name}", None) as file,
                gzip.open(file, "wb", 1) as stream,
            ):
                stream.write(_format_warcinfo_record(date))
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [name]})

    map_arrow_partitions(
        _with_originals(pages, revisit_from), write_partition, "name STRING"
    ).write.parquet(f"{folder}/manifest")
    return select_columns(
        list_archives(pages.sparkSession, folder),
        path=f"{literal(f'{folder_uri}/')} || name",
    )


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List each file ``path`` in a folder or glob pattern for ``normalise_archives``, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS path")
    )


def normalise_archives(
    archives: DataFrame, folder: str, salvage: bool = False, level: int = 6
) -> DataFrame:
    """Rewrite the file at each distinct URI ``path`` with one gzip member per record and a sidecar offset index.

    A source may be single-member gzip, multi-member gzip or uncompressed. Headers and blocks are preserved byte for
    byte, and a task buffers one compressed record at a time. A corrupt source fails the job unless ``salvage`` is set,
    in which case malformed records are skipped, a decompression error stops reading the file, and both are recorded
    in the manifest. Returns ``list_archives`` for the new folder.
    """
    folder_uri = FileSystem(archives.sparkSession, folder).qualified(folder)
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_file(source["path"], folder_uri, salvage, level)], schema
            )

    sources = materialize(archives.select("path").dropna().distinct())
    map_arrow_partitions(
        repartition_for_compute(sources, sources.count()),
        normalise_partition,
        _MANIFEST_SCHEMA,
    ).write.parquet(f"{folder}/manifest")
    return list_archives(archives.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``name``, ``source``, ``n_records``, ``n_bytes``, ``n_faults``, ``damage`` (first error)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecars: each record's file ``name``, ``offset``, ``length``, type, id, ``url`` and payload digest."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )
    return entries.join(list_archives(spark, folder), "name", "left_semi")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Add each record's header ``fields`` (keyed by lowercase name) and ``payload`` to rows from ``read_index``.

    Only the requested records are read. Files are split by offset range, so a large file does not cause a straggler.
    """
    return _with_record_contents(
        _repartition_by_offset_range(entries), folder, payload_of
    )


def read_pages(
    spark: SparkSession, folder: str, max_decompressed_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` (dechunked, decompressed and decoded) for every response and revisit.

    Revisits are resolved against the index by referenced record id, or by payload digest if they have none. The
    original is then read by offset to avoid shuffling page content. The HTML is null if the original is missing or
    ``page_text`` cannot extract text within ``max_decompressed_bytes``, which guards against decompression bombs.
    Archives written by other tools have null page ids.
    """

    def extract_text(header: RecordHeader, block: bytes) -> bytes | None:
        body = payload_of(header, block)
        return page_text(block[: len(block) - len(body)], body, max_decompressed_bytes)

    index = read_index(spark, folder)
    responses, revisits = (
        index.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    resolved_revisits = select_columns(
        _resolve_revisits(
            _select_captures(read_records(revisits, folder)),
            responses,
            *_LOCATION_COLUMNS,
        ),
        "page_id url",
        *_LOCATION_COLUMNS,
    )
    # Repartition round-robin to avoid skew, since many revisits may refer to the same original.
    revisit_pages = _with_record_contents(
        resolved_revisits.repartition(get_shuffle_partitions(spark)),
        folder,
        extract_text,
    )
    response_pages = _select_captures(
        _with_record_contents(
            _repartition_by_offset_range(responses), folder, extract_text
        )
    )
    return select_columns(
        response_pages.unionByName(revisit_pages, allowMissingColumns=True),
        "page_id url",
        html="string(payload)",
    )


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read back every response and revisit and return its ``page_id``, record type and the page it ``refers_to``.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the stored payload. Revisits use the payload
    of their original.
    """
    entries = read_index(spark, folder).where("record_type IN ('response', 'revisit')")
    payload_stats = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha1(payload)",
    }
    captures = materialize(
        with_columns(
            _select_captures(read_records(entries, folder)), **payload_stats
        ).drop("payload", "url")
    )
    responses, revisits = (
        captures.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    resolved_revisits = _resolve_revisits(
        revisits,
        with_columns(responses, refers_to="page_id"),
        "refers_to",
        *payload_stats,
    )
    combined = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return select_columns(combined, "page_id", *payload_stats, "record_type refers_to")


def verify_digests(entries: DataFrame, folder: str) -> DataFrame:
    """Verify the declared digests for rows from ``read_index``, adding ``block_is_intact`` and ``payload_is_intact``.

    A whole-file gzip stream has only a trailing checksum, and an uncompressed file has none. Salvaging can therefore
    keep a corrupted record and give it a valid gzip checksum. This check detects such records. A result is null if
    the record declares no verifiable digest. Tasks return only the results, not the payloads.
    """

    def check_digests(header: RecordHeader, block: bytes) -> bytes:
        return json.dumps(
            [block_is_intact(header, block), payload_is_intact(header, block)]
        ).encode()

    checked = _with_record_contents(
        _repartition_by_offset_range(entries), folder, check_digests
    )
    parsed = with_columns(
        checked, verdicts="from_json(string(payload), 'ARRAY<BOOLEAN>')"
    )
    return select_columns(
        parsed,
        *_LOCATION_COLUMNS,
        *_INDEXED_FIELDS,
        block_is_intact="verdicts[0]",
        payload_is_intact="verdicts[1]",
    )


def _with_originals(pages: DataFrame, revisit_from: int) -> DataFrame:
    """Add the ``original`` page for each revisit (null otherwise). Duplicate payloads are detected by digest."""
    payloads = select_columns(
        pages,
        page_id="bigint(page_id)",
        url="binary(url)",
        payload="binary(coalesce(html, ''))",
    )
    hashed = with_columns(payloads, content="unhex(sha2(payload, 256))")
    by_digest = hashed.where(f"length(payload) >= {int(revisit_from)}").groupBy(
        "content"
    )
    duplicates = by_digest.agg(
        *to_aliased_columns(original="max(struct(page_id, url))", copies="count(*)")
    ).where("copies > 1")
    joined = join_null_safe(hashed, materialize(duplicates.drop("copies")), ["content"])
    return with_columns(
        joined, original="if(original.page_id <=> page_id, NULL, original)"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    def format_uri(capture: dict) -> str:
        return quote(capture["url"] or "about:blank", string.punctuation)

    def make_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{format_uri(capture)} {capture["page_id"]} {page["content"].hex()}').urn}>"

    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        _PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return format_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": format_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _format_warcinfo_record(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    block = b"software: hireloom\r\nformat: WARC File Format 1.1\r\n"
    return format_record(fields | {"Content-Type": "application/warc-fields"}, block)


def _normalise_file(source: str, folder_uri: str, salvage: bool, level: int) -> dict:
    """Rewrite one archive, write its sidecar index, and return its manifest row."""
    (source_fs, path), (target_fs, root) = ArrowFileSystem.from_uri(
        source
    ), ArrowFileSystem.from_uri(folder_uri)
    name, n_records, offset, first_error, n_errors = (
        _generate_archive_name(),
        0,
        0,
        None,
        0,
    )

    def handle_error(error: Exception) -> None:
        nonlocal first_error, n_errors
        first_error, n_errors = (
            first_error or f"after {n_records} records: {error}",
            n_errors + 1,
        )
        if not salvage:
            raise CorruptArchiveError(f"{source} is damaged {first_error}") from error

    with (
        source_fs.open_input_stream(path, None) as stream,
        target_fs.open_output_stream(
            f"{root}/{name}", None, io.DEFAULT_BUFFER_SIZE
        ) as archive,
        target_fs.open_output_stream(
            f"{root}/{name}{INDEX_SUFFIX}", None, io.DEFAULT_BUFFER_SIZE
        ) as sidecar,
    ):
        try:
            for header, member in _iter_gzip_members(stream, level, handle_error):
                indexed_fields = {
                    column: header.fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                entry = {
                    "name": name,
                    "offset": offset,
                    "length": len(member),
                } | indexed_fields
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            handle_error(error)
    manifest_row = {
        "name": name,
        "source": source,
        "n_records": n_records,
        "n_bytes": offset,
    }
    return manifest_row | {"damage": first_error, "n_faults": n_errors}


def _iter_gzip_members(
    source: BinaryIO, level: int, on_fault: Callable[[Exception], None]
) -> Iterator[tuple[RecordHeader, bytes]]:
    """Read a stream in one pass and yield each complete record compressed as a separate gzip member."""

    def compress_record(header: RecordHeader, block: Iterator[bytes]) -> bytes:
        compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
        return b"".join(
            [
                *map(compressor.compress, chain([header.raw], block, [RECORD_END])),
                compressor.flush(),
            ]
        )

    stream = io.BufferedReader(source)
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.open(stream)
    return iter_complete_records(stream, compress_record, on_fault)


def _repartition_by_offset_range(entries: DataFrame) -> DataFrame:
    ranges = select_columns(
        entries,
        *_LOCATION_COLUMNS,
        *_INDEXED_FIELDS,
        range=f"offset DIV {_RANGE_BYTES}",
    )
    return ranges.repartition(
        get_shuffle_partitions(entries.sparkSession), "name", "range"
    ).drop("range")


def _with_record_contents(
    entries: DataFrame, folder: str, extract: _Extractor
) -> DataFrame:
    """Add the ``fields`` and ``payload`` of the record at each row's location, or nulls if it has no location."""
    folder_uri = FileSystem(entries.sparkSession, folder).qualified(folder)
    output_schema = StructType(
        [
            *entries.schema,
            *StructType.fromDDL("fields MAP<STRING, STRING>, payload BINARY"),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, payload_bytes = [], 0
        for record in _fetch_records(_iter_rows(batches), folder_uri, extract):
            records.append(record)
            payload_bytes += len(record.get("payload") or b"")
            if payload_bytes >= _PAYLOAD_AT_ONCE or len(records) == _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, payload_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_arrow_partitions(
        entries.sortWithinPartitions("name", "offset"), fetch_partition, output_schema
    )


def _fetch_records(
    entries: Iterator[dict], folder_uri: str, extract: _Extractor
) -> Iterator[dict]:
    fs, root = ArrowFileSystem.from_uri(folder_uri)
    for name, file_entries in groupby(entries, itemgetter("name")):
        if name is None:
            yield from file_entries
            continue
        with (
            fs.open_input_file(f"{root}/{name}") as file,
            io.BufferedReader(file, 1 << 16) as archive,
        ):
            for (offset, length), record_entries in groupby(
                file_entries, itemgetter("offset", "length")
            ):
                archive.seek(offset)
                record = io.BytesIO(zlib.decompress(archive.read(length), GZIP_WINDOW))
                header = read_header(record)
                content = {
                    "fields": header.fields,
                    "payload": extract(header, b"".join(read_block(record, header))),
                }
                yield from (entry | content for entry in record_entries)


def _select_captures(records: DataFrame) -> DataFrame:
    return select_columns(
        records,
        *_INDEXED_FIELDS,
        "payload",
        page_id=f"try_cast(fields['{_PAGE_ID_FIELD.lower()}'] AS BIGINT)",
        reference="if(record_type = 'revisit', coalesce(fields['warc-refers-to'], stated_digest), NULL)",
    )


def _resolve_revisits(
    revisits: DataFrame, responses: DataFrame, *columns: str
) -> DataFrame:
    """Copy ``columns`` to each revisit from the response it refers to. If several match, use the greatest tuple."""
    response_lookup = select_columns(
        responses, *columns, reference="explode(array(record_id, stated_digest))"
    )
    aggregations = to_aliased_columns(original=f"max(struct({', '.join(columns)}))")
    originals = (
        response_lookup.dropna(subset="reference")
        .groupBy("reference")
        .agg(*aggregations)
    )
    return join_null_safe(
        revisits.drop(*columns),
        originals.select("reference", "original.*"),
        ["reference"],
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from batch.slice(start, _ROWS_AT_ONCE).to_pylist()


def _generate_archive_name() -> str:
    return f"{uuid.uuid4().hex}.warc.gz"

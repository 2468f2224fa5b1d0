"""Parse and serialize WARC records (ISO 28500): a version line, header fields, a block of declared length, two CRLFs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a stream is truncated or does not contain valid WARC records."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None. Fields must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def iter_complete_records[T](
    stream: BinaryIO,
    consume: Callable[[RecordHeader, Iterator[bytes]], T],
    on_error: Callable[[CorruptArchiveError], None],
) -> Iterator[tuple[RecordHeader, T]]:
    """Yield each complete record's header with the result of calling ``consume`` on the header and block chunks.

    ``on_error`` is called for every record that is malformed, truncated or does not match its declared length. Unless
    it raises, parsing resumes at the next version line, even if that line is inside the corrupt record.
    """
    line = b"\n"
    while line:
        try:
            if not (head := read_header(stream, line)):
                return
            result = consume(head, read_block(stream, head))
            line = _read_record_end(stream)
        except CorruptArchiveError as error:
            on_error(error)
            line = next(
                filter(
                    _VERSION_LINE.fullmatch,
                    iter(lambda: stream.readline(_CHUNK_BYTES), b""),
                ),
                b"",
            )
        else:
            yield head, result


def read_header(stream: BinaryIO, line: bytes = b"\n") -> RecordHeader | None:
    """Parse the next header, starting from the last ``line`` read and skipping blank lines. Return None at EOF."""
    while line.isspace():
        line = stream.readline(_CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
    lines, fields, name = [line], {}, None
    while lines[-1] not in (b"\r\n", b"\n"):
        if not (line := stream.readline()):
            raise CorruptArchiveError("a header is cut off")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record states no length")
    return RecordHeader(b"".join(lines), fields)


def read_block(stream: BinaryIO, head: RecordHeader) -> Iterator[bytes]:
    """Yield the block after ``head`` in chunks. Only Content-Length delimits it, so it may contain nested records."""
    remaining_bytes = int(head.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError("a block is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def payload_of(head: RecordHeader, block: bytes) -> bytes:
    """Return the raw body if the block is an HTTP message, otherwise the entire block."""
    if not head.fields.get("content-type", "").lower().startswith("application/http"):
        return block
    bodies = [block.partition(blank_line)[2] for blank_line in (b"\n\r\n", b"\n\n")]
    return max(bodies, key=len)


def _read_record_end(stream: BinaryIO) -> bytes:
    """Consume the two newlines after a block and return the last line read. Allow fewer before a new record or EOF."""
    for _ in range(2):
        if not (line := stream.readline(_CHUNK_BYTES)).isspace():
            if line and not _VERSION_LINE.fullmatch(line):
                raise CorruptArchiveError("a block does not end where its length says")
            break
    return line

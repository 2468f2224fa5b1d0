"""Decode raw HTTP responses into page text.

Crawlers store responses as received: possibly chunked, compressed, and in any charset. Some partially decode the body
but keep the original headers, so a body without the expected chunk size or magic number is passed through unchanged.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import zstandard

GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b", 31

_TEXT_TYPE = re.compile(r"text/|application/(xhtml\+)?xml|$")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""")
_DECLARED_CHARSET = re.compile(
    rb"""<(?:meta\s[^>]*?charset|\?xml\s[^>]*?encoding)\s*=\s*["']?([\w.:-]+)"""
)
# The HTML standard requires the charset declaration to appear within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Superset encodings that browsers substitute for the declared ones, keyed by Python codec name.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}


def page_text(header: bytes, body: bytes, max_bytes: int) -> bytes | None:
    """Return the page as UTF-8. UTF-8 content is preserved byte for byte, and a truncated body yields partial text.

    Return None if the response is not text, fails to decompress, decompresses to more than ``max_bytes`` bytes, or
    uses unsupported compression (Brotli or LZW).
    """
    header_lines = (
        line.partition(":") for line in header.decode("latin-1").lower().split("\n")
    )
    headers = {name.strip(): value.strip() for name, _, value in header_lines}
    if not _TEXT_TYPE.match(content_type := headers.get("content-type", "")):
        return None
    encodings = re.findall(
        r"[\w-]+",
        f"{headers.get('content-encoding', '')} {headers.get('transfer-encoding', '')}",
    )
    for encoding in reversed(encodings):
        if (
            body := (
                decode_chunked(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
        ) is None:
            return None
    for label in _charset_labels(content_type, body):
        with suppress(LookupError, ValueError):
            if (charset := codecs.lookup(label).name) == "utf-8":
                return body
            return body.decode(
                _ENCODING_SUPERSETS.get(charset, charset), "replace"
            ).encode(errors="replace")
    return body if _is_utf8(body) else body.decode("cp1252", "replace").encode()


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body that does not start with a chunk size is returned unchanged."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes | None:
    try:
        if encoding in ("gzip", "x-gzip") and body.startswith(GZIP_MAGIC):
            content = _inflate(body, GZIP_WINDOW, max_bytes)
        elif encoding == "zstd" and body.startswith(zstandard.FRAME_HEADER):
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(body, read_across_frames=True)
                .read(max_bytes + 1)
            )
        elif encoding == "deflate":
            content = _inflate_zlib_or_raw(body, max_bytes)
        else:
            return None if encoding in ("br", "compress", "x-compress") else body
    except (zlib.error, zstandard.ZstdError):
        return None
    return content if len(content) <= max_bytes else None


def _inflate(body: bytes, wbits: int, max_bytes: int) -> bytes:
    """Decompress all members of the stream, returning at most ``max_bytes + 1`` bytes."""
    content = bytearray()
    while True:
        decompressor = zlib.decompressobj(wbits)
        content += decompressor.decompress(body, max_bytes + 1 - len(content))
        if len(content) > max_bytes or not (
            body := decompressor.unused_data
        ).startswith(GZIP_MAGIC):
            return bytes(content)


def _inflate_zlib_or_raw(body: bytes, max_bytes: int) -> bytes:
    """Decompress a ``deflate`` body, which servers send with or without the zlib wrapper."""
    try:
        return _inflate(body, zlib.MAX_WBITS, max_bytes)
    except zlib.error:
        return _inflate(body, -zlib.MAX_WBITS, max_bytes)


def _charset_labels(content_type: str, body: bytes) -> Iterator[str]:
    """Yield candidate charsets in priority order: Content-Type header, byte-order mark, in-page declaration."""
    yield from _CHARSET.findall(content_type)
    yield from (
        label for bom, label in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    # Ignore UTF-16 declarations: if the declaration is readable as ASCII, the page cannot be UTF-16.
    declared_labels = _DECLARED_CHARSET.findall(body[:_CHARSET_PRESCAN_BYTES].lower())
    yield from (
        label.decode() for label in declared_labels if not label.startswith(b"utf-16")
    )


def _is_utf8(body: bytes) -> bool:
    """Check whether the body is valid UTF-8, allowing a truncated final character."""
    try:
        codecs.getincrementaldecoder("utf-8")().decode(body)
    except UnicodeDecodeError:
        return False
    return True

"""All test responses are synthetic, and some are deliberately corrupted."""

import gzip
import random
import zlib

import pytest
import zstandard

from hireloom.llm.http_bodies import page_text
from tests.llm.support import prose

PAGE = f"<p>{prose(1, 400)}</p>".encode()
COMPRESSED_BODIES = {
    "gzip": ("gzip", gzip.compress(PAGE)),
    "two members": ("x-gzip", gzip.compress(PAGE[:99]) + gzip.compress(PAGE[99:])),
    "wrapped deflate": ("deflate", zlib.compress(PAGE)),
    "bare deflate": ("Deflate", zlib.compress(PAGE, wbits=-15)),
    "zstd": ("zstd", zstandard.compress(PAGE)),
    "twice": ("deflate, gzip", gzip.compress(zlib.compress(PAGE))),
}


def text(body: bytes, *headers: str, largest: int = 1 << 20) -> bytes | None:
    return page_text(
        "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode(), body, largest
    )


def encode_chunked(body: bytes, chunk_size: int) -> bytes:
    chunks = [
        body[start : start + chunk_size] for start in range(0, len(body), chunk_size)
    ]
    return (
        b"".join(b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nTrailer: 1\r\n\r\n"
    )


@pytest.mark.parametrize(
    "coding, body", COMPRESSED_BODIES.values(), ids=list(COMPRESSED_BODIES)
)
def test_decodes_compressed_and_chunked_bodies_within_size_limit(coding, body):
    encoding_header = f"Content-Encoding: {coding}"
    assert text(body, encoding_header, largest=len(PAGE)) == PAGE
    assert text(body, encoding_header, largest=len(PAGE) - 1) is None
    for chunk_size in (1, 26, 10_000):
        assert (
            text(
                encode_chunked(body, chunk_size),
                encoding_header,
                "Transfer-Encoding: chunked",
            )
            == PAGE
        )


def test_already_decoded_body_passes_through_regardless_of_size():
    assert (
        text(PAGE, "Content-Encoding: gzip", "Transfer-Encoding: chunked", largest=1)
        == PAGE
    )
    assert text(b"", "Content-Encoding: gzip", "Transfer-Encoding: chunked") == b""
    assert text(encode_chunked(b"", 1), "Transfer-Encoding: chunked") == b""


def test_truncated_response_returns_decoded_prefix():
    prefix = text(
        encode_chunked(gzip.compress(PAGE), 100)[:750],
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    assert 500 < len(prefix) < len(PAGE) and PAGE.startswith(prefix)


def test_non_text_or_undecodable_body_returns_none():
    assert text(b"%PDF", "Content-Type: application/pdf") is None
    assert text(b"\x1b\x03", "Content-Encoding: br") is None
    assert text(b"\x1f\x8b no gzip stream", "Content-Encoding: gzip") is None


@pytest.mark.parametrize(
    "page, charset, content_type",
    [
        ("“café” €", "cp1252", "text/html; charset=ISO-8859-1"),
        ("café au lait", "cp1252", "text/html"),
        ("café au lait", "utf-8", "text/html; charset=no-such-set"),
        ("café au lait", "utf-8", "text/html; charset=zlib"),
        ("<meta charset='Shift_JIS'>求人①", "cp932", "text/html"),
        (
            '<META http-equiv=content-type content="text/html; charset=koi8-r">работа',
            "koi8-r",
            "",
        ),
        ('<?xml version="1.0" encoding="gb2312"?>招聘', "gbk", "application/xhtml+xml"),
        ("<meta charset=utf-16>é", "utf-8", "text/html"),
        ("<p>é</p>", "utf-16", "text/html"),
        ("\ufeff<meta charset=koi8-r>é", "utf-8", 'text/html; charset="UTF-8"'),
    ],
)
def test_detects_charset_from_header_bom_or_content(page, charset, content_type):
    assert text(page.encode(charset), f"Content-Type: {content_type}").decode() == page


def test_corrupted_bodies_do_not_raise():
    rng = random.Random(2)
    for _ in range(2_000):
        coding, compressed = rng.choice(list(COMPRESSED_BODIES.values()))
        body = bytearray(encode_chunked(compressed, 200))
        body[rng.randrange(len(body))] = rng.randrange(256)
        decoded = text(
            bytes(body), f"Content-Encoding: {coding}", "Transfer-Encoding: chunked"
        )
        assert decoded is None or isinstance(decoded, bytes)

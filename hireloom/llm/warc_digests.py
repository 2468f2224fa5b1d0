"""Verify a WARC record against the digests in its header.

A digest has the form ``algorithm:value``. The standard does not specify the value's encoding, and crawlers use
base32, hexadecimal and base64, with or without padding.
"""

from __future__ import annotations

import base64
import hashlib

from hireloom.llm.http_bodies import decode_chunked
from hireloom.llm.warc_records import RecordHeader, payload_of

_ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")


def block_is_intact(head: RecordHeader, block: bytes) -> bool | None:
    """Verify the block digest. Return None if it is missing or uses an unsupported algorithm."""
    return _matches_digest(block, head.fields.get("warc-block-digest", ""))


def payload_is_intact(head: RecordHeader, block: bytes) -> bool | None:
    """Verify the payload digest. Return None if it is missing, unsupported or may cover data outside this record.

    The last case applies to revisit, segmented and truncated records. Crawlers differ on whether they hash a chunked
    body before or after decoding it, so both forms are accepted.
    """
    expected_digest = head.fields.get("warc-payload-digest", "")
    payload = payload_of(head, block)
    if (
        head.fields.get("warc-type") == "revisit"
        or "warc-segment-number" in head.fields
    ):
        return None
    is_intact = _matches_digest(payload, expected_digest) or _matches_digest(
        decode_chunked(payload), expected_digest
    )
    return None if not is_intact and "warc-truncated" in head.fields else is_intact


def _matches_digest(content: bytes, expected_digest: str) -> bool | None:
    label, _, value = expected_digest.partition(":")
    if (algorithm := label.strip().lower().replace("-", "")) not in _ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    value = value.strip().rstrip("=").encode()
    expected_by_encoder = {
        base64.b16encode: value.upper(),
        base64.b32encode: value.upper(),
        base64.b64encode: value,
        base64.urlsafe_b64encode: value,
    }
    return any(
        encode(digest).rstrip(b"=") == expected
        for encode, expected in expected_by_encoder.items()
    )

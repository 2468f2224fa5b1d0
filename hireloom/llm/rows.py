"""Row and batch utilities shared by the corpus operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireloom.functions.sql import select_columns
from hireloom.session import materialize

NULL_ID_SENTINEL = 2**63 - 1
# Spark strings may contain arbitrary bytes, but converting them to Python strings requires valid UTF-8.
TEXT = "make_valid_utf8(text)"
SPACE_JOINED_WORDS = (
    r"trim(regexp_replace(coalesce(text, ''), r'\s(?:\s+|(?<! ))', ' '))"
)

# Composite join key that identifies a document even if its id is null or duplicated.
DOCUMENT_KEY = {
    "doc_key": f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL})",
    "text_key": "xxhash64(text)",
}
DOCUMENT_KEY_COLUMNS = list(DOCUMENT_KEY)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def boxed(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in a ``row`` struct to avoid clashes with temporary columns."""
    return select_columns(docs, **DOCUMENT_KEY, row="struct(*)")


def expand_struct(df: DataFrame, struct_col: Column, kept: str = "*") -> DataFrame:
    """Select the ``kept`` columns and flatten ``struct_col`` into top-level columns, replacing any with the same name."""
    struct_alias = f"fields_{uuid.uuid4().hex}"
    nested_df = df.select(kept, struct_col.alias(struct_alias))
    return nested_df.withColumns(
        {
            field: F.col(struct_alias)[field]
            for field in nested_df.schema[struct_alias].dataType.names
        }
    ).drop(struct_alias)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately rather than on garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for small but compute-heavy data that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most ``max_bytes`` of ``column``. A slice may exceed the limit by one row."""
    return (
        batch[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        )
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return slices whose ``sizes`` sum to at most ``max_size``. A slice may exceed the limit by one element."""
    starts = run_starts((np.cumsum(sizes) - sizes) // max_size).tolist()
    return map(slice, starts, [*starts[1:], None])


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive ranges of the given sizes, return each element's range index and offset within that range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) - (np.cumsum(sizes) - sizes)[range_indices],
    )


def remove_spans(text: bytes, spans: Iterable[Sequence[int]]) -> tuple[bytes, int, int]:
    """Remove the ``(start, n_words)`` spans and return the remaining text, original word count and removed word count.

    Retained words keep their trailing whitespace, except at the end of the text.
    """
    words = _WORD_AND_SPACE.findall(text)
    keep_mask = bytearray([1]) * len(words)
    for start, n_words in spans:
        keep_mask[start : start + n_words] = bytes(n_words)
    return b"".join(compress(words, keep_mask)).rstrip(), len(words), keep_mask.count(0)


def windows(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Return all sliding windows of ``size`` consecutive words."""
    return zip(*(words[offset:] for offset in range(size)))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def hash_weights(mask: str) -> np.ndarray:
    """Build weights for ``window_hashes``: a deterministic odd multiplier per ``1`` in ``mask`` and zero per ``0``."""
    return np.array(
        [
            (xxh64_intdigest(mask, position) | 1) * int(bit)
            for position, bit in enumerate(mask)
        ],
        np.uint64,
    )


def window_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash each sliding window of ``len(weights)`` words, ignoring positions with zero weight."""
    return np.correlate(hashes, weights) if len(hashes) >= len(weights) else hashes[:0]

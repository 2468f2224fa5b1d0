"""Lossless prefilter for the suffix trees: find the text spans that could contain a long repeat.

Most suffixes in a corpus branch off near the root and never reach a deep node, and shuffling them would
cost about a dozen times the text size. Each window of words therefore selects an *anchor* (a minimizer): its
half-length n-gram with the smallest hash. Identical windows select identical anchors, so a window with no shared
anchor cannot occur in another document. Hash collisions only add candidates; the trees compare the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import map_arrow_batches, apply_row_udf
from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.llm.rows import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    hash_weights,
    run_starts,
    materialize_with_shuffle_cleanup,
    split_batch_by_bytes,
    window_hashes,
    word_hashes,
)

_TEXT_BYTES_PER_BUCKET = 16 << 20
_TEXT_BYTES_PER_BATCH = 8 << 20
_MAX_SHUFFLED_PER_ANCHOR = 256
_MAX_WINDOWS_PER_SPAN = 1 << 15
# Sentinel hash for anchors that were accepted within their batch and need no check after the shuffle.
_RESOLVED_MARKER = 0


def find_shared_spans(docs: DataFrame, window_size: int, text_bytes: int) -> DataFrame:
    """Return candidate spans: space-joined ``words`` that begin at word ``start`` and cover ``n_windows`` windows.

    Every window that occurs in two documents falls in exactly one span of each. ``symbols`` holds a 32-bit hash
    of each word, so that later passes can count and route suffixes without reading the words.
    """
    texts = with_columns(
        select_columns(docs, **DOCUMENT_KEY, text="binary(text)"),
        owner="xxhash64(doc_key, text_key)",
    )
    n_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET,
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_anchors(chunk, window_size, n_buckets)
            for chunk in split_batch_by_bytes(batch, "text", _TEXT_BYTES_PER_BATCH)
        )

    schema = "bucket BIGINT, hashes ARRAY<INT>, owners ARRAY<BIGINT>, places ARRAY<INT>"
    buckets = map_arrow_batches(
        texts.select("owner", "text"), partition_anchors, schema
    ).groupBy("bucket")
    shared_anchors = buckets.applyInArrow(
        _find_shared_anchors, "owner BIGINT, place INT"
    ).repartition("owner")
    # A bitmap lets Spark collect a document's anchor positions with a hash aggregate instead of a sort.
    blocks = with_columns(shared_anchors, block="place DIV 64").groupBy(
        "owner", "block"
    )
    bitmaps = blocks.agg(
        *to_aliased_columns(bits="bit_or(shiftleft(1L, place % 64))")
    ).groupBy("owner")
    anchors = materialize_with_shuffle_cleanup(
        bitmaps.agg(
            *to_aliased_columns(bitmap="flatten(collect_list(array(block, bits)))")
        )
    )

    spans_schema = (
        "ARRAY<STRUCT<start: INT, n_windows: INT, words: BINARY, symbols: BINARY>>"
    )
    spans = apply_row_udf(
        lambda text, bitmap: _extract_anchored_spans(text, bitmap, window_size),
        spans_schema,
        "text",
        "bitmap",
    )
    return texts.join(anchors, "owner").select(*DOCUMENT_KEY_COLUMNS, F.inline(spans))


def _anchor_length(window_size: int) -> int:
    return (window_size + 1) // 2


def _bucket_anchors(
    batch: pa.RecordBatch, window_size: int, n_buckets: int
) -> pa.RecordBatch:
    """Group the batch's anchors into one row per hash bucket.

    An anchor that is shared or frequent within the batch is resolved locally. Only one representative goes to its
    hash bucket, and its occurrences are partitioned by document, so that common n-grams do not cause skew.
    """
    weights = hash_weights("1" * _anchor_length(window_size))
    anchors_per_doc = [
        _select_anchors(text or b"", weights, window_size)
        for text in batch["text"].to_pylist()
    ]
    hashes, positions = map(np.concatenate, zip(*anchors_per_doc))
    owners = np.repeat(
        batch["owner"].to_numpy(),
        [len(anchor_hashes) for anchor_hashes, _ in anchors_per_doc],
    )

    order = np.argsort(hashes)
    starts, sizes, is_shared = _group_hash_runs(hashes[order], owners[order])
    is_resolved = is_shared | (sizes > _MAX_SHUFFLED_PER_ANCHOR)
    resolved_indices = order[np.repeat(is_resolved, sizes)]
    output_indices = np.concatenate(
        [np.arange(len(hashes)), order[starts[is_resolved]]]
    )

    hashes = hashes[output_indices]
    owners = owners[output_indices]
    positions = positions[output_indices]
    buckets = (hashes >> 32).astype(np.int64) % n_buckets
    hashes[resolved_indices], buckets[resolved_indices] = (
        _RESOLVED_MARKER,
        owners[resolved_indices] % n_buckets,
    )
    return _group_by_bucket(
        buckets, hashes=hashes.astype(np.int32), owners=owners, places=positions
    )


def _select_anchors(
    text: bytes, weights: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each n-gram that is a window's minimizer. Ties go to the leftmost."""
    words = text.split()
    if len(words) < window_size:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    ngram_hashes = window_hashes(word_hashes(words), weights)
    min_positions = sliding_window_view(
        ngram_hashes, window_size - len(weights) + 1
    ).argmin(axis=1)
    min_positions += np.arange(len(min_positions))
    positions = min_positions[run_starts(min_positions)]
    return ngram_hashes[positions], positions.astype(np.int32)


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the bucket's distinct anchors that are already resolved or whose hash occurs in multiple documents."""
    hashes, owners, positions = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("hashes", "owners", "places")
    )
    order = np.argsort(hashes)
    _, sizes, is_shared = _group_hash_runs(hashes[order], owners[order])
    shared_indices = order[
        np.repeat(is_shared, sizes) | (hashes[order] == _RESOLVED_MARKER)
    ]
    anchors = pa.table(
        {"owner": owners[shared_indices], "place": positions[shared_indices]}
    )
    return anchors.group_by(anchors.column_names, use_threads=False).aggregate([])


def _group_hash_runs(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal hashes, return its start index, its size, and whether it covers multiple documents."""
    starts = run_starts(hashes)
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    return starts, np.diff(starts, append=len(hashes)), is_shared


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct bucket, collecting each of ``columns`` into a list."""
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = pa.array(np.append(starts, len(buckets)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **list_columns})


def _extract_anchored_spans(
    text: bytes, bitmap: list[int], window_size: int
) -> list[tuple[int, int, bytes, bytes]]:
    """Extract the runs of windows that contain an anchor. ``bitmap`` alternates block indices and 64-bit masks."""
    words = text.split()
    bits = np.zeros(max(len(words) // 64, *bitmap[::2]) + 1, "<i8")
    bits[bitmap[::2]] = bitmap[1::2]
    is_anchor = np.unpackbits(bits.view(np.uint8), bitorder="little")[
        : len(words) - _anchor_length(window_size) + 1
    ]
    has_anchor = (
        np.correlate(
            is_anchor, np.ones(window_size - _anchor_length(window_size) + 1, int)
        )
        > 0
    )
    spans = []
    for run_start, run_end in (
        np.flatnonzero(np.diff(has_anchor, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        for start in range(run_start, run_end, _MAX_WINDOWS_PER_SPAN):
            n_windows = min(run_end - start, _MAX_WINDOWS_PER_SPAN)
            span_words = words[start : start + n_windows + window_size - 1]
            spans.append(
                (
                    start,
                    n_windows,
                    b" ".join(span_words),
                    word_hashes(span_words).astype(np.uint32).tobytes(),
                )
            )
    return spans

"""Lossless pruning for phrase counting: split texts at boundaries that no frequent phrase can span.

A phrase cannot be more frequent than any of its bigrams, so the first pass finds the hashes of frequent bigrams and
the second splits the texts at all other bigrams. No words are dropped, a hash collision only skips a split, and
reported counts are never derived from hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.sql import select_columns
from hireloom.llm.hash_filter import build_bloom_filter, might_contain
from hireloom.llm.rows import (
    hash_weights,
    run_starts,
    materialize_with_shuffle_cleanup,
    split_batch_by_bytes,
    window_hashes,
    word_hashes,
)

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_END = b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + _SEGMENT_END * len(_SEGMENT_DELIMITERS),
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_TEXT_BYTES_PER_RANGE = 8 << 20


class _TokenizedBatch(NamedTuple):
    """Tokenized texts in a single language. ``pair_hashes`` and ``in_same_piece`` have one entry per bigram."""

    lang: bytes
    words: pa.Array
    pair_hashes: np.ndarray
    in_same_piece: np.ndarray


def find_frequent_fragments(docs: DataFrame, min_count: int) -> DataFrame:
    """Return ``(lang, fragment, weight)`` rows: space-joined words from one segment and their occurrence count.

    Every occurrence of a word, or of a phrase seen at least ``min_count`` times in its language, lies within a single
    fragment. A fragment may appear in multiple rows; sum their weights to get its total count.
    """
    texts = select_columns(
        docs.filter("text IS NOT NULL"),
        lang="binary(coalesce(string(lang), 'und'))",
        text="binary(text)",
    )
    bigram_filter = build_bloom_filter(
        materialize_with_shuffle_cleanup(_find_frequent_bigrams(texts, min_count))
    )

    def split_into_fragments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _extract_fragments(tokenized, bigram_filter.value)
            for tokenized in _tokenize_batch(batch)
        )

    fragments = map_arrow_batches(
        texts, split_into_fragments, "lang BINARY, fragment BINARY, weight BIGINT"
    )
    return select_columns(
        fragments, lang="string(lang)", fragment="string(fragment)", weight="weight"
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Iterator[_TokenizedBatch]:
    for lang in batch["lang"].unique().to_pylist():
        for chunk in split_batch_by_bytes(
            batch.filter(pc.equal(batch["lang"], lang)), "text", _TEXT_BYTES_PER_BATCH
        ):
            normalized = (
                _SEGMENT_END.join(chunk["text"].to_pylist())
                .translate(_NORMALIZATION_TABLE)
                .replace(_SEGMENT_END, b" " + _SEGMENT_END + b" ")
            )
            tokens = pc.split_pattern(pa.array([normalized]), " ").flatten()
            is_segment_end = pc.equal(tokens, _SEGMENT_END).to_numpy(
                zero_copy_only=False
            )
            is_word = (pc.binary_length(tokens).to_numpy() > 0) & ~is_segment_end
            if is_word.any():
                words = tokens.filter(is_word)
                segment_ids = np.cumsum(is_segment_end)[is_word]
                encoded = words.dictionary_encode()
                hashes = (
                    word_hashes(encoded.dictionary.to_pylist()) ^ xxh64_intdigest(lang)
                )[encoded.indices.to_numpy()]
                yield _TokenizedBatch(
                    lang,
                    words,
                    window_hashes(hashes, hash_weights("11")),
                    segment_ids[1:] == segment_ids[:-1],
                )


def _find_frequent_bigrams(texts: DataFrame, min_count: int) -> DataFrame:
    """Return the ``hash`` of each frequent bigram.

    Most bigrams are unique, so partial counts are shuffled as arrays, one per hash range.
    """
    n_ranges = (
        2
        + (texts.selectExpr("sum(length(text))").first()[0] or 0)
        // _TEXT_BYTES_PER_RANGE
    )

    def count_bigrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tokenized in _tokenize_batch(batch):
            hashes, counts = np.unique(
                tokenized.pair_hashes[tokenized.in_same_piece].view(np.int64),
                return_counts=True,
            )
            range_ids = hashes // (2**64 // n_ranges - 1)
            range_starts = run_starts(range_ids)
            offsets = pa.array(np.append(range_starts, len(hashes)), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (hashes, counts.astype(np.int32))
            ]
            yield pa.record_batch(
                [range_ids[range_starts], *list_arrays], ["range", "hashes", "counts"]
            )

    def merge_and_filter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = np.empty(0, np.int64)
        counts = np.empty(0)
        for batch in batches:
            hashes, inverse_indices = np.unique(
                np.append(hashes, batch["hashes"].flatten()), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, np.append(counts, batch["counts"].flatten())
            )
        yield pa.record_batch({"hash": hashes[counts >= min_count]})

    partial_counts = map_arrow_batches(
        texts, count_bigrams, "range BIGINT, hashes ARRAY<BIGINT>, counts ARRAY<INT>"
    )
    return partial_counts.groupBy("range").applyInArrow(
        merge_and_filter_counts, "hash BIGINT"
    )


def _extract_fragments(
    tokenized: _TokenizedBatch, bigram_filter: np.ndarray
) -> pa.RecordBatch:
    in_same_fragment = tokenized.in_same_piece & might_contain(
        bigram_filter, tokenized.pair_hashes
    )
    offsets = np.flatnonzero(np.concatenate([[True], ~in_same_fragment, [True]]))
    fragment_words = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tokenized.words
    )
    fragments, weights = pc.binary_join(fragment_words, b" ").value_counts().flatten()
    return pa.record_batch(
        {
            "lang": pa.repeat(tokenized.lang, len(weights)),
            "fragment": fragments,
            "weight": weights,
        }
    )

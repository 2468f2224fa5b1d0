"""Word-level suffix tree of a corpus, partitioned into independent subtrees by variable-length prefixes.

The top of the tree is derived from prefix counts: a prefix shared by too many suffixes is *heavy* and is
extended until each suffix has a non-heavy prefix. These are hash-partitioned into groups that fit in memory, and
one task builds each group's subtrees. The tree is truncated at the minimum repeat length, so only that many words
are shuffled per suffix; a longer repeat appears as a chain of full-depth nodes along consecutive suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.sql import with_columns, to_aliased_columns
from hireloom.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    hash_weights,
    materialize_with_shuffle_cleanup,
    split_batch_by_bytes,
)
from hireloom.operators.grouping import join_null_safe

# Maximum number of heavy prefixes per prefix length; they are broadcast at 8 bytes each.
MAX_HEAVY_PREFIXES = 4_000_000

_TEXT_BATCH_SIZE = 1 << 20
_SYMBOL_BATCH_BYTES = 4 << 20
_GROUPS_PER_CORE = 3
_POSITION_SCHEMA = "doc_key BIGINT, text_key BIGINT, start INT"

type HeavyPrefixes = dict[int, np.ndarray]


def find_repeated_suffixes(
    spans: DataFrame, depth: int, group_size: int, wave_bytes: int
) -> DataFrame:
    """Find the suffixes that share their first ``depth`` words with a suffix of an earlier document.

    Each row has the document key and ``start``, plus the ``source_id`` and ``source_start`` of the first occurrence.
    Groups hold about ``group_size`` suffixes and are processed in waves that each shuffle about ``wave_bytes``, or
    enough to keep all cores busy. These settings bound memory and disk usage and do not affect the result.
    """
    sc = spans.sparkSession.sparkContext
    n_suffixes, n_bytes = spans.selectExpr(
        "nvl(sum(n_windows), 0)", "nvl(sum(length(words)), 0)"
    ).first()
    n_groups = max(n_suffixes // group_size + 1, sc.defaultParallelism)
    n_waves = 1 + min(
        depth * n_bytes // (wave_bytes + 1),
        n_groups // (_GROUPS_PER_CORE * sc.defaultParallelism),
    )
    heavy_threshold = max(group_size // 4, n_suffixes // MAX_HEAVY_PREFIXES + 1)
    heavy_prefixes_bc = sc.broadcast(
        find_heavy_prefixes(spans, depth, heavy_threshold)
        if n_suffixes > heavy_threshold
        else {}
    )

    def build_leaves(group_range: range) -> DataFrame:
        def route_suffixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for chunk in split_batch_by_bytes(batch, "words", _TEXT_BATCH_SIZE):
                yield _build_leaf_batch(
                    chunk, depth, heavy_prefixes_bc.value, n_groups, group_range
                )

        return map_arrow_batches(
            spans, route_suffixes, f"subtrees BIGINT, suffix BINARY, {_POSITION_SCHEMA}"
        )

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_repeats_in_group(group, depth)

    results = []
    for wave in range(n_waves):
        groups = build_leaves(
            range(wave * n_groups // n_waves, (wave + 1) * n_groups // n_waves)
        ).groupBy("subtrees")
        results.append(
            materialize_with_shuffle_cleanup(
                groups.applyInArrow(
                    find_repeats,
                    f"{_POSITION_SCHEMA}, source_id BIGINT, source_start INT",
                )
            )
        )
    if depth in heavy_prefixes_bc.value:
        # A prefix still heavy at full depth is a single node with too many leaves for one task, so aggregate and join.
        skewed_leaves = with_first_occurrence(
            materialize_with_shuffle_cleanup(
                build_leaves(range(n_groups, n_groups + 1))
            ),
            "suffix",
        )
        results.append(
            skewed_leaves.filter("doc_key > source_id").select(*results[0].columns)
        )
    return reduce(DataFrame.union, results)


def with_first_occurrence(df: DataFrame, key_column: str) -> DataFrame:
    """Add the location where each ``key_column`` value first occurs, without collecting the rows that share it."""
    first_occurrences = df.groupBy(key_column).agg(
        *to_aliased_columns(source="min(struct(doc_key, start))")
    )
    with_source = join_null_safe(df, first_occurrences, [key_column], "inner")
    return with_columns(
        with_source, source_id="source.doc_key", source_start="source.start"
    ).drop("source")


def find_heavy_prefixes(spans: DataFrame, depth: int, threshold: int) -> HeavyPrefixes:
    """Return the hashes of prefixes shared by more than ``threshold`` suffixes, keyed by length in words."""
    heavy_prefixes = {}
    for length in _prefix_lengths(depth):
        counts = _count_children(spans, depth, heavy_prefixes, length)
        prefix_hashes = (
            counts.filter(f"size > {threshold}").toArrow()["prefix"].to_numpy()
        )
        if not len(prefix_hashes):
            break
        heavy_prefixes[length] = np.sort(prefix_hashes)
    return heavy_prefixes


def subtrees(leaves: pa.Table, depth: int) -> tuple[pa.Table, np.ndarray]:
    """Return a group's subtrees as a suffix array (the sorted leaves) and a longest common prefix (LCP) array.

    The leaves below an internal node that is ``d`` words deep form a run with LCP values of at least ``d``.
    """
    sorted_leaves = leaves.sort_by(
        [(column, "ascending") for column in ("suffix", "doc_key", "start")]
    )
    words = pc.list_flatten(pc.split_pattern(sorted_leaves["suffix"], " "))
    is_match = pc.equal(words[depth:], words[:-depth]).to_numpy().reshape(-1, depth)
    return sorted_leaves, np.append(
        0, np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
    )


def _find_repeats_in_group(group: pa.Table, depth: int) -> pa.Table:
    leaves, lcp_lengths = subtrees(group, depth)
    source_indices = np.maximum.accumulate(
        np.where(lcp_lengths < depth, np.arange(len(leaves)), 0)
    )
    sources = leaves.select(["doc_key", "start"]).take(source_indices)
    positions = {name: leaves[name] for name in (*DOCUMENT_KEY_COLUMNS, "start")}
    with_source = pa.table(
        positions | {"source_id": sources["doc_key"], "source_start": sources["start"]}
    )
    return with_source.filter(
        pc.greater(with_source["doc_key"], with_source["source_id"])
    )


def _count_children(
    spans: DataFrame, depth: int, heavy_prefixes: HeavyPrefixes, length: int
) -> DataFrame:
    """Count the suffixes under each prefix of ``length`` words whose shorter prefixes are all heavy."""
    heavy_prefixes_bc = spans.sparkSession.sparkContext.broadcast(heavy_prefixes)

    def count_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in split_batch_by_bytes(batch, "symbols", _SYMBOL_BATCH_BYTES):
            prefixes, lengths = _compute_routing_prefixes(
                chunk, depth, heavy_prefixes_bc.value
            )
            distinct_prefixes, counts = np.unique(
                prefixes[lengths == length], return_counts=True
            )
            yield pa.record_batch({"prefix": distinct_prefixes, "size": counts})

    partial_counts = map_arrow_batches(
        spans.select("n_windows", "symbols"),
        count_prefixes,
        "prefix BIGINT, size BIGINT",
    )
    return partial_counts.groupBy("prefix").agg(*to_aliased_columns(size="sum(size)"))


def _build_leaf_batch(
    spans: pa.RecordBatch,
    depth: int,
    heavy_prefixes: HeavyPrefixes,
    n_groups: int,
    group_range: range,
) -> pa.RecordBatch:
    """Return the suffixes routed to ``group_range``. Those with only heavy prefixes go to the extra group ``n_groups``."""
    prefixes, lengths = _compute_routing_prefixes(spans, depth, heavy_prefixes)
    group_ids = np.where(lengths > depth, n_groups, prefixes % n_groups)
    selected = np.flatnonzero(
        (group_range.start <= group_ids) & (group_ids < group_range.stop)
    )
    all_span_indices, word_offsets = _locate_suffixes(spans, depth)
    span_indices = all_span_indices[selected]
    word_offsets = word_offsets[selected]

    text = b" ".join([b"", *spans["words"].to_pylist(), b""])
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    byte_ranges = zip(
        (spaces[word_offsets] + 1).tolist(), spaces[word_offsets + depth].tolist()
    )
    return pa.record_batch(
        {
            "subtrees": group_ids[selected],
            "suffix": pa.array(
                [text[start:end] for start, end in byte_ranges], pa.binary()
            ),
            **{name: spans[name].take(span_indices) for name in DOCUMENT_KEY_COLUMNS},
            "start": (
                spans["start"].to_numpy()[span_indices]
                + selected
                - all_span_indices.searchsorted(span_indices)
            ).astype("i4"),
        }
    )


def _locate_suffixes(
    spans: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's span index and its starting offset in the batch's concatenated words."""
    span_indices = np.repeat(np.arange(len(spans)), spans["n_windows"].to_numpy())
    return span_indices, np.arange(len(span_indices)) + span_indices * (depth - 1)


def _compute_routing_prefixes(
    spans: pa.RecordBatch, depth: int, heavy_prefixes: HeavyPrefixes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of each suffix's shortest non-heavy prefix; the length is ``depth + 1`` if none exists."""
    symbols = np.frombuffer(b"".join(spans["symbols"].to_pylist()), np.uint32)
    _, starts = _locate_suffixes(spans, depth)
    prefixes = np.zeros(len(starts), np.int64)
    lengths = np.zeros(len(starts), int)
    pending = np.arange(len(starts))
    for length in _prefix_lengths(depth):
        words = sliding_window_view(symbols, length)[starts[pending]]
        prefixes[pending], lengths[pending] = (words @ hash_weights("1" * length)).view(
            np.int64
        ), length
        if length not in heavy_prefixes:
            return prefixes, lengths
        nearest = heavy_prefixes[length].take(
            heavy_prefixes[length].searchsorted(prefixes[pending]), mode="clip"
        )
        pending = pending[nearest == prefixes[pending]]
    lengths[pending] = depth + 1
    return prefixes, lengths


def _prefix_lengths(depth: int) -> list[int]:
    """Return the prefix lengths to try, doubling up to ``depth`` because each length costs one counting pass."""
    return sorted(
        {min(2**exponent, depth) for exponent in range(depth.bit_length() + 1)}
    )

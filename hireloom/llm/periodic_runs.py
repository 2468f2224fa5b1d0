"""Detect and collapse repetition loops in degenerate text.

A *run* is a maximal span in which words ``period`` positions apart are equal; its period is the smallest such
distance. Every word in a run with ``k`` repeats occurs at least ``k`` times in it. A segment can therefore be split
at any less frequent word, which lowers the counts in each part and allows further splits. This prunes most ordinary
prose, and only the remaining candidate segments are scanned at every lag.

Words are compared without normalisation. Rows are processed independently with no shuffle, so ids may be null or
duplicated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import with_columns, select_columns, struct_of
from hireloom.llm.rows import slice_by_size, expand_ranges, expand_struct, remove_spans

_RUNS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>>"
_PROBES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.min_words < 1:
            raise ValueError("a run needs at least two repeats and one word")


class Run(NamedTuple):
    start: int
    period: int
    length: int


def with_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add the ``runs`` found in each ``text``, sorted by ``start`` (zero-based word index) and ``period``.

    Runs may overlap or nest. Null or empty text yields an empty array.
    """
    return docs.withColumn(
        "runs",
        apply_row_udf(
            lambda text: find_runs((text or b"").split(), rule),
            _RUNS_SCHEMA,
            "binary(text)",
        ),
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Remove the words after each run's first period from ``text``, adding ``runs`` and the ``n_removed`` word count.

    ``runs`` is as in ``with_runs``. Retained words keep their trailing whitespace. Null text and text without runs
    are unchanged.
    """

    def collapse_text(text: bytes | None) -> tuple[list[Run], bytes | None, int]:
        runs = find_runs((text or b"").split(), rule)
        if not runs:
            return runs, None, 0
        collapsed_text, _, n_removed = remove_spans(
            text, [(run.start + run.period, run.length - run.period) for run in runs]
        )
        return runs, collapsed_text, n_removed

    result_col = apply_row_udf(
        collapse_text,
        f"runs {_RUNS_SCHEMA}, text BINARY, n_removed BIGINT",
        "binary(row.text)",
        is_pure=False,
    )
    result_df = select_columns(docs, row="struct(*)").withColumn("found", result_col)
    fields_sql = struct_of(
        text="coalesce(string(found.text), row.text)",
        runs="found.runs",
        n_removed="found.n_removed",
    )
    return expand_struct(result_df, F.expr(fields_sql), kept="row.*")


def with_strongest_run(docs: DataFrame) -> DataFrame:
    """Add ``strongest``, the first of ``runs`` with the highest exact ``length / period``, or null if there is none."""
    pick_stronger_sql = "(best, run) -> if(run.length * best.period > best.length * run.period, run, best)"
    return with_columns(
        docs, strongest=f"aggregate(runs, get(runs, 0), {pick_stronger_sql})"
    )


def find_runs(words: Sequence[bytes], rule: RunRule = RunRule()) -> list[Run]:
    """Return all runs in ``words``, sorted. Worst-case time is near-linear in the number of words."""
    return sorted(
        run._replace(start=start + run.start)
        for start, end in find_candidate_segments(words, rule)
        for run in _lag_scan(words[start:end], rule)
    )


def find_candidate_segments(
    words: Sequence[bytes], rule: RunRule
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for segments of at least ``min_words`` words, each occurring at least ``min_repeats`` times.

    After the initial split, scan for a rare word from both ends and recount only the shorter part. This keeps
    unbalanced splits, which remove one word at a time, from costing more than balanced ones.
    """
    counts = Counter(words)
    frequent_mask = bytes([counts[word] >= rule.min_repeats for word in words])
    pending = [
        match.span()
        for match in re.finditer(b"\x01{%d,}" % rule.min_words, frequent_mask)
    ]
    while pending:
        start, end = pending.pop()
        counts = Counter(words[start:end])
        while end - start >= rule.min_words:
            scan_order = chain.from_iterable(
                zip(range(start, (start + end + 1) // 2), reversed(range(end)))
            )
            split_index = next(
                (i for i in scan_order if counts[words[i]] < rule.min_repeats), None
            )
            if split_index is None:
                yield start, end
                break
            left = (start, split_index)
            right = (split_index + 1, end)
            (shorter_start, shorter_end), (start, end) = (
                (left, right)
                if split_index - start < end - split_index
                else (right, left)
            )
            counts.subtract([*words[shorter_start:shorter_end], words[split_index]])
            if shorter_end - shorter_start >= rule.min_words:
                pending.append((shorter_start, shorter_end))


def _lag_scan(words: Sequence[bytes], rule: RunRule) -> list[Run]:
    """Find the runs in one segment by comparing it with itself at each lag.

    A run shifted by its period matches itself over a known minimum length, so probing at that stride cannot miss it.
    The same span also matches at multiples of the period; only the smallest lag is kept.
    """
    block_ids = _compute_block_ids(words)
    all_lags = np.arange(1, len(words) // rule.min_repeats + 1)
    all_min_lengths = np.maximum(rule.min_words, rule.min_repeats * all_lags) - all_lags
    n_probes = (len(words) - all_lags) // all_min_lengths
    period_by_span = {}
    for batch_slice in slice_by_size(n_probes, _PROBES_PER_BATCH):
        lag_indices, probe_indices = expand_ranges(n_probes[batch_slice])
        lags = all_lags[batch_slice][lag_indices]
        min_lengths = all_min_lengths[batch_slice][lag_indices]
        probes = (probe_indices + 1) * min_lengths - 1
        is_match = block_ids[0][probes] == block_ids[0][probes + lags]
        lags = lags[is_match]
        min_lengths = min_lengths[is_match]
        starts, ends = _extend_matches(probes[is_match], lags, block_ids)
        for start, end, lag in np.column_stack([starts, ends + lags, lags])[
            ends - starts >= min_lengths
        ].tolist():
            period_by_span.setdefault((start, end), lag)
    return [
        Run(start, period, end - start)
        for (start, end), period in period_by_span.items()
    ]


def _compute_block_ids(words: Sequence[bytes]) -> list[np.ndarray]:
    """Assign ids to the blocks of 1, 2, 4, ... words at each position. Same-size blocks share an id iff they are equal."""
    vocabulary = {}
    block_ids = [
        np.array(
            [vocabulary.setdefault(word, len(vocabulary)) for word in words], np.int32
        )
    ]
    while len(previous_ids := block_ids[-1]) > (
        block_size := 1 << (len(block_ids) - 1)
    ):
        pair_keys = (
            previous_ids[:-block_size].astype(np.int64) * len(words)
            + previous_ids[block_size:]
        )
        block_ids.append(np.unique(pair_keys, return_inverse=True)[1].astype(np.int32))
    return block_ids


def _extend_matches(
    probes: np.ndarray, lags: np.ndarray, names: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the match around each probe at its lag, by binary lifting over block ids ``names``."""

    def matches_at_lag(block_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        in_bounds = (positions >= 0) & (positions + lags < len(block_ids))
        return in_bounds & (
            block_ids.take(positions, mode="clip")
            == block_ids.take(positions + lags, mode="clip")
        )

    starts = ends = probes
    for level, block_ids in reversed(list(enumerate(names))):
        size = 1 << level
        starts = starts - size * matches_at_lag(block_ids, starts - size)
        ends = ends + size * matches_at_lag(block_ids, ends)
    return starts, ends

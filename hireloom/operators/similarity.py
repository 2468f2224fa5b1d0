"""Exact similarity joins on edit distance.

Two names score ``100 * (longer length - edit distance) / longer length``, rounded half up. Both join
strategies find every pair that meets the minimum score. They first prune pairs that fail a necessary
condition for a match, so the edit distance is only computed for a small set of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.numbers import rounded_percent
from hireloom.functions.sql import (
    array_of,
    with_columns,
    with_columns_no_pushdown,
    to_aliased_columns,
    select_columns,
)
from hireloom.operators.grouping import with_join_hint, with_join_hint_for_size
from hireloom.session import repartition_for_compute, run_concurrently

# At or above this score, a name's segments are long enough to be selective join keys.
SEGMENT_JOIN_MIN_SCORE = 75
NAMES_PER_TILE = 1024

_LONGER_LENGTH = "greatest(length(name), length(other))"


def similar_names(names: DataFrame, others: DataFrame, min_score: int) -> DataFrame:
    """Return all pairs ``(name, other, score)`` scoring at least ``min_score``.

    ``names`` has the column ``name`` and ``others``, the smaller side, has ``other``. Both must be deduplicated.
    """
    if min_score not in range(1, 101):
        raise ValueError("min_score must be a whole number from 1 to 100")
    find_candidates = (
        _find_segment_candidates
        if min_score >= SEGMENT_JOIN_MIN_SCORE
        else _find_lcs_candidates
    )
    candidates = find_candidates(names, others, int(min_score))
    distances = with_columns_no_pushdown(
        candidates,
        edits=f"levenshtein(name, other, {_max_edit_distance(_LONGER_LENGTH, int(min_score))})",
    )
    score = f"if(edits = 0, 100, {rounded_percent(f'{_LONGER_LENGTH} - edits', _LONGER_LENGTH)})"
    return select_columns(distances.filter("edits >= 0"), "name other", score=score)


def _max_edit_distance(longer_length: str, min_score: int) -> str:
    return f"int({longer_length} * {201 - 2 * min_score}L DIV 200)"


def _min_match_length(length: str, min_score: int) -> str:
    return f"({length} - {_max_edit_distance(length, min_score)})"


def _max_match_length(length: str, min_score: int) -> str:
    return f"int({length} * 200L DIV {2 * min_score - 1})"


def _find_segment_candidates(
    names: DataFrame, others: DataFrame, min_score: int
) -> DataFrame:
    """Find candidate pairs for high thresholds using the pigeonhole principle (Li et al., "Pass-Join", VLDB 2011).

    Split ``other`` into one more segment than the maximum edit distance. At least one segment is then unchanged,
    with no more edits on either side of it than there are segments on that side, which bounds its position shift.
    """
    segment_count = f"{_max_edit_distance(_max_match_length('other_length', min_score), min_score)} + 1"

    def explode_segments(rows: DataFrame) -> DataFrame:
        segments = with_columns(rows, parts=segment_count).selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        )
        start = "bigint(part) * other_length DIV parts"
        end = "(part + 1L) * other_length DIV parts"
        return with_columns(
            segments, start=f"int({start})", width=f"int({end} - {start})"
        )

    segment_index = select_columns(
        explode_segments(_with_letter_bitsets(others, "other")),
        "other other_length other_few other_many part",
        piece="substr(other, start + 1, width)",
    )
    lengths = f"sequence({_min_match_length('name_length', min_score)}, {_max_match_length('name_length', min_score)})"
    candidate_lengths = _with_letter_bitsets(
        repartition_for_compute(names), "name"
    ).selectExpr("*", f"explode({lengths}) AS other_length")
    matched_lengths = candidate_lengths.join(
        select_columns(others, other_length="length(other)").distinct(),
        "other_length",
        "left_semi",
    )
    length_diff = "name_length - other_length"
    segments_after = "(parts - 1 - part)"
    search_windows = with_columns(
        explode_segments(matched_lengths),
        earliest=f"greatest(0, start - part, start + {length_diff} - {segments_after})",
        latest=f"least(name_length - width, start + part, start + {length_diff} + {segments_after})",
    ).filter("earliest <= latest")
    probes = select_columns(
        search_windows.selectExpr("*", "explode(sequence(earliest, latest)) AS moved"),
        "name name_length name_few name_many other_length part",
        piece="substr(name, moved + 1, width)",
    )
    lookup = with_join_hint(segment_index, "octet_length(other) + 80")
    pairs = probes.join(lookup, ["other_length", "part", "piece"]).filter(
        _shares_enough_letters(min_score)
    )
    return select_columns(pairs, "name other").distinct()


def _with_letter_bitsets(rows: DataFrame, column: str) -> DataFrame:
    """Select ``column`` with its length and two bitsets recording which letters occur at least 1, 2, 3 and 4 times."""
    merge_fn = """(seen, bit) -> named_struct('once', seen.once | bit, 'twice', seen.twice | (seen.once & bit),
        'thrice', seen.thrice | (seen.twice & bit), 'more', seen.more | (seen.thrice & bit))"""
    bits = f"transform(regexp_extract_all({column}, '(?s).', 0), letter -> shiftleft(1L, ascii(letter) % 32))"
    initial_value = "named_struct('once', 0L, 'twice', 0L, 'thrice', 0L, 'more', 0L)"
    finish_fn = f"""seen -> named_struct('{column}_length', length({column}),
        '{column}_few', seen.once | shiftleft(seen.twice, 32), '{column}_many', seen.thrice | shiftleft(seen.more, 32))"""
    return rows.selectExpr(
        column,
        f"inline(array(aggregate({bits}, {initial_value}, {merge_fn}, {finish_fn})))",
    )


def _shares_enough_letters(min_score: int) -> str:
    """Build a filter on an edit distance lower bound: one edit per letter the other name lacks, plus any added length."""
    longer_length = "greatest(name_length, other_length)"

    def build_lower_bound(source: str, target: str) -> str:
        extra_letters = f"bit_count({source}_few & ~{target}_few) + bit_count({source}_many & ~{target}_many)"
        return f"{extra_letters} + {longer_length} - {source}_length"

    min_edits = f"greatest({build_lower_bound('name', 'other')}, {build_lower_bound('other', 'name')})"
    return f"{min_edits} <= {_max_edit_distance(longer_length, min_score)}"


def _find_lcs_candidates(
    names: DataFrame, others: DataFrame, min_score: int
) -> DataFrame:
    """Find candidate pairs for low thresholds, where matches may not share any selective substring.

    Names of similar length are grouped into bounded-size tiles, and only tiles of compatible length are joined.
    Each character of the longer name outside the longest common subsequence (LCS) costs one edit, so a
    bit-parallel LCS computation prunes nearly all pairs from two tiles without materializing them as rows.
    """

    def generate_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for left, right in zip(batch["names"], batch["others"]):
            lengths = [
                np.array([len(text) for text in tile.as_py()]) for tile in (left, right)
            ]
            lcs_bounds = _compute_lcs_upper_bounds(left.as_py(), right.as_py())
            left_indices, right_indices = np.nonzero(
                200 * lcs_bounds >= (2 * min_score - 1) * np.maximum.outer(*lengths)
            )
            yield pa.record_batch(
                [left.values.take(left_indices), right.values.take(right_indices)],
                ["name", "other"],
            )

    band_range = [
        _length_band(_min_match_length("shortest", min_score)),
        _length_band(_max_match_length("longest", min_score)),
    ]
    tiled_names, tiled_others = run_concurrently(
        names.sparkSession,
        [lambda: _build_tiles(names, "name"), lambda: _build_tiles(others, "other")],
    )
    probes = tiled_names.tiles.selectExpr(
        "names", f"explode(sequence({', '.join(band_range)})) AS band"
    )
    lookup = with_join_hint_for_size(
        select_columns(tiled_others.tiles, "others band"), tiled_others.n_bytes
    )
    tile_pairs = repartition_for_compute(
        probes, tasks=tiled_names.n_names // NAMES_PER_TILE
    ).join(lookup, "band")
    return map_arrow_batches(
        tile_pairs, generate_candidates, "name STRING, other STRING"
    )


def _length_band(length: str) -> str:
    return f"int(log(1.3, {length} + 1))"


class _TiledNames(NamedTuple):
    tiles: DataFrame
    n_names: int
    n_bytes: int


def _build_tiles(rows: DataFrame, column: str) -> _TiledNames:
    """Hash names into tiles within each length band. Bands grow geometrically, so fewer than 100 counts are collected."""
    banded = with_columns(
        rows.dropna(subset=column), band=_length_band(f"length({column})")
    )
    band_sizes = (
        banded.groupBy("band")
        .agg(
            *to_aliased_columns(
                n_names="count(*)", n_bytes=f"sum(octet_length({column}) + 16)"
            )
        )
        .collect()
    )
    counts = {size.band: size.n_names for size in band_sizes}
    n_tiles = [
        math.ceil(counts.get(band, 1) / NAMES_PER_TILE)
        for band in range(max(counts, default=0) + 1)
    ]
    bucketed = with_columns(
        banded, tile=f"pmod(xxhash64({column}), {array_of(n_tiles)}[band])"
    )
    aggregations = to_aliased_columns(
        texts=f"collect_list({column})",
        shortest=f"min(length({column}))",
        longest=f"max(length({column}))",
    )
    tiles = (
        bucketed.groupBy("band", "tile")
        .agg(*aggregations)
        .withColumnRenamed("texts", f"{column}s")
    )
    return _TiledNames(
        tiles, sum(counts.values()), sum(size.n_bytes for size in band_sizes)
    )


def _compute_lcs_upper_bounds(texts: list[str], patterns: list[str]) -> np.ndarray:
    """Compute an upper bound on the LCS length of each text and pattern pair (Hyyrö, 2004).

    The bound is exact for patterns of up to 64 characters, one per bit. Longer patterns sum over 64-character chunks.
    """
    text_codes, pattern_codes = (
        np.array(strings).view(np.uint32).reshape(len(strings), -1)
        for strings in (texts, patterns)
    )
    alphabet = np.union1d(text_codes, pattern_codes)
    text_letters = alphabet.searchsorted(text_codes)
    pattern_letters = alphabet.searchsorted(pattern_codes)
    lengths = np.array([len(pattern) for pattern in patterns])
    lcs_bounds = np.zeros((len(texts), len(patterns)), np.int32)
    cache_block_size = max(1, 32_768 // len(patterns))
    for offset in range(0, pattern_letters.shape[1], 64):
        chunk = pattern_letters[:, offset : offset + 64]
        word_type = np.min_scalar_type(2 ** chunk.shape[1] - 1).type
        match_masks = np.zeros((len(alphabet), len(patterns)), word_type)
        for bit, letters in enumerate(chunk.T):
            match_masks[letters, np.arange(len(patterns))] |= (
                offset + bit < lengths
            ).astype(word_type) << word_type(bit)
        for block_start in range(0, len(texts), cache_block_size):
            block = text_letters[block_start : block_start + cache_block_size]
            unmatched = np.full((len(block), len(patterns)), ~word_type(0))
            for letters in block.T:
                matched = unmatched & match_masks[letters]
                unmatched = (unmatched + matched) | (unmatched - matched)
            lcs_bounds[
                block_start : block_start + cache_block_size
            ] += np.bitwise_count(~unmatched)
    return lcs_bounds

"""Spaced-seed matching over tokens, with token-by-token verification of candidate alignments.

A seed hashes a few adjacent tokens through a mask that ignores some positions, so it tolerates substitutions at those
positions. Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. In
scripts written without spaces, each character is a token.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from hireloom.llm.rows import (
    hash_weights,
    slice_by_size,
    run_starts,
    expand_ranges,
    window_hashes,
    word_hashes,
)

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
# Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSEGMENTED_SCRIPT_CHAR = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\uff66-\uff9f"
    "\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Fallbacks for short items that the rule's masks could miss, ordered from most to least selective.
_SHORT_MASKS = ("1110111", "11011", "1111", "111", "11", "1")
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    A shorter item must occur in full, with substitutions allowed in proportion to its length, rounded down: by default,
    one for 7 to 12 tokens. The ``masks`` are validated to detect every overlap, wherever its substitutions fall.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110100111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise ValueError("a window needs more tokens than substitutions")
        if not self._always_hit(self.masks, self.window):
            raise ValueError(
                f"the masks miss an overlap with {self.substitutions} substitutions"
            )

    def tolerance[Size: (int, np.ndarray)](self, size: Size) -> Size:
        """Return the number of substitutions allowed in ``size`` tokens, where ``size`` is at most ``window``."""
        return self.substitutions * size // self.window

    def weights_for(self, item_sizes: Iterable[int]) -> list[np.ndarray]:
        """Return the ``hash_weights`` of the masks needed to find items with the given token counts."""
        weights_by_mask = {}
        for size in item_sizes:
            weights_by_mask |= self._masks_by_size[min(size, self.window)]
        return list(weights_by_mask.values())

    @cached_property
    def _masks_by_size(self) -> list[dict[str, np.ndarray]]:
        candidates = [self.masks, *([mask] for mask in _SHORT_MASKS)]
        by_size = [
            next(
                (
                    candidate
                    for candidate in candidates
                    if self._always_hit(candidate, size)
                ),
                [],
            )
            for size in range(self.window + 1)
        ]
        return [{mask: hash_weights(mask) for mask in masks} for masks in by_size]

    def _always_hit(self, masks: Sequence[str], size: int) -> bool:
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in masks
            for shift in range(size - len(mask) + 1)
        ]
        mismatch_patterns = combinations(range(size), self.tolerance(size))
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_patterns
        )


class Overlap(NamedTuple):
    item_id: int | None
    start: int
    item_start: int
    n_tokens: int
    n_substituted: int


class SeedIndex(NamedTuple):
    """Concatenated token hashes for a set of items, with their sorted seeds and each seed's position."""

    item_ids: list[int | None]
    bounds: np.ndarray
    tokens: np.ndarray
    masks: list[np.ndarray]
    seeds: np.ndarray
    places: np.ndarray


def tokens(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSEGMENTED_SCRIPT_CHAR.sub(
            r" \g<0> ", _NON_ASCII_SEPARATOR.sub(" ", text)
        )
    return text.encode().translate(_PUNCTUATION_TO_SPACE).split()


def token_hashes(text: str | None) -> np.ndarray:
    return word_hashes(tokens(text))


def compute_seeds(
    hashes: np.ndarray, masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds for all masks and the starting token position of each seed."""
    seeds = [window_hashes(hashes, weights) for weights in masks] or [hashes[:0]]
    return np.concatenate(seeds), np.concatenate(
        [np.arange(len(mask_seeds)) for mask_seeds in seeds]
    )


def build_index(
    item_ids: list[int | None], items: list[np.ndarray], rule: OverlapRule
) -> SeedIndex:
    """Build a seed index from the ``token_hashes`` of one or more items."""
    bounds = np.cumsum([0, *map(len, items)])
    seeds_per_item = [
        compute_seeds(hashes, rule.weights_for([len(hashes)])) for hashes in items
    ]
    seeds = np.concatenate([item_seeds for item_seeds, _ in seeds_per_item])
    positions = np.concatenate(
        [start + offsets for start, (_, offsets) in zip(bounds, seeds_per_item)]
    )
    order = np.argsort(seeds)
    masks = rule.weights_for(map(len, items))
    return SeedIndex(
        item_ids, bounds, np.concatenate(items), masks, seeds[order], positions[order]
    )


def find_document_overlaps(
    hashes: np.ndarray, index: SeedIndex, rule: OverlapRule
) -> list[Overlap]:
    """Return the document's best overlap with each item, by number of matching tokens. Ties go to the first."""
    alignments = _find_candidate_alignments(hashes, index)
    if alignments is None:
        return []
    items, shifts = alignments
    lengths = np.minimum(index.bounds[items + 1] - index.bounds[items], len(hashes))
    batches = slice_by_size(lengths, _BATCH_SIZE)
    overlaps = np.concatenate(
        [
            _verify_alignments(hashes, index, items[batch], shifts[batch], rule)
            for batch in batches
        ]
    )
    items, _, _, n_tokens, n_substituted = overlaps.T
    order = np.lexsort([n_substituted - n_tokens, items])
    return [
        Overlap(index.item_ids[item], *rest)
        for item, *rest in overlaps[order[run_starts(items[order])]].tolist()
    ]


def _find_candidate_alignments(
    hashes: np.ndarray, index: SeedIndex
) -> tuple[np.ndarray, np.ndarray] | None:
    """Look up the document's seeds in the index. Each hit gives an item and its implied start in the document."""
    seeds, positions = compute_seeds(hashes, index.masks)
    first_hits = index.seeds.searchsorted(seeds)
    n_hits = index.seeds.searchsorted(seeds, "right") - first_hits
    if not n_hits.any():
        return None

    # Pack item and shift into one integer key to deduplicate the many hits along the same alignment.
    width = len(index.tokens) + len(hashes)
    packed = np.empty(0, np.int64)
    for batch in slice_by_size(n_hits, _BATCH_SIZE):
        seed_indices, offsets = expand_ranges(n_hits[batch])
        hits = index.places[first_hits[batch][seed_indices] + offsets]
        items = index.bounds.searchsorted(hits, "right") - 1
        shifts = positions[batch][seed_indices] - hits + index.bounds[items]
        packed = np.sort(np.append(packed, items * width + shifts + len(index.tokens)))
        packed = packed[run_starts(packed)]
    return packed // width, packed % width - len(index.tokens)


def _verify_alignments(
    hashes: np.ndarray,
    index: SeedIndex,
    items: np.ndarray,
    shifts: np.ndarray,
    rule: OverlapRule,
) -> np.ndarray:
    """Concatenate the candidate alignments and verify them token by token.

    Each run of windows within the substitution limit is trimmed to start and end on matching tokens. It produces one
    row with the fields of ``Overlap``, using the item's position in the index instead of its id.
    """
    item_sizes = index.bounds[items + 1] - index.bounds[items]
    alignment_starts = np.maximum(shifts, 0)
    lengths = np.minimum(shifts + item_sizes, len(hashes)) - alignment_starts
    window_sizes = np.minimum(item_sizes, rule.window)
    min_matches = window_sizes - rule.tolerance(window_sizes)

    # Pad each alignment by one position so its last run cannot merge with the next alignment's first run.
    alignment_ids, offsets = expand_ranges(lengths + 1)
    positions = alignment_starts[alignment_ids] + offsets
    item_tokens = index.tokens.take(
        positions + (index.bounds[items] - shifts)[alignment_ids], mode="clip"
    )
    is_match = hashes.take(positions, mode="clip") == item_tokens
    matches_before = np.append(0, np.cumsum(is_match))
    matches_by_end = matches_before.take(
        np.arange(len(alignment_ids)) + window_sizes[alignment_ids], mode="clip"
    )
    is_valid_window = (offsets <= (lengths - window_sizes)[alignment_ids]) & (
        matches_by_end - matches_before[:-1] >= min_matches[alignment_ids]
    )

    start_indices, end_indices = (
        np.flatnonzero(np.diff(is_valid_window, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    match_positions = positions[is_match]
    run_alignments = alignment_ids[start_indices]
    starts = match_positions[matches_before[start_indices]]
    n_matches = matches_by_end[end_indices - 1] - matches_before[start_indices]
    n_tokens = match_positions[matches_by_end[end_indices - 1] - 1] + 1 - starts
    return np.column_stack(
        [
            items[run_alignments],
            starts,
            starts - shifts[run_alignments],
            n_tokens,
            n_tokens - n_matches,
        ]
    )

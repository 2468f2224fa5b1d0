"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in ``d`` bits agree on at least two of ``d + 2`` blocks. Distinct fingerprints are
therefore bucketed by each pair of blocks, and Hamming distances are verified within each bucket. Oversized
buckets are split again, by the same principle, on the bits that still vary. This preserves connectivity.
Exact duplicates count as one fingerprint, and each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import (
    array_of,
    with_columns,
    to_aliased_columns,
    select_columns,
)
from hireloom.llm.components import connected_components
from hireloom.llm.rows import DOCUMENT_KEY, DOCUMENT_KEY_COLUMNS, boxed, windows
from hireloom.operators.grouping import with_join_hint, join_null_safe, first_per_group
from hireloom.session import materialize

SEED = 42
_VOTES_PER_BATCH = 1 << 16
_BUCKET_KEY = ["mask", "bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable through edges of Hamming distance at most ``max_distance``; it is
    null only if no member has an id. Null and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved in the result, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties between equal or null ids are broken by the text hash and then by the remaining columns.
    """
    groups = with_columns(
        _assign_components(docs, shingle_words, max_distance),
        doc_key=DOCUMENT_KEY["doc_key"],
    )
    key_counts = materialize(groups.groupBy("root", *DOCUMENT_KEY_COLUMNS).count())
    canonical_keys = key_counts.groupBy("root").agg(
        *to_aliased_columns(first="min(struct(doc_key, text_key))")
    )
    flagged_keys = select_columns(
        join_null_safe(key_counts, canonical_keys, ["root"]),
        *DOCUMENT_KEY_COLUMNS,
        "count",
        stays="first = struct(doc_key, text_key)",
    )
    duplicate_keys = materialize(flagged_keys.filter("NOT stays OR count > 1"))
    canonical_rows = (
        boxed(docs)
        .join(with_join_hint(duplicate_keys, "64"), DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )

    # Only rows that tie on both id and text need a full-row comparison.
    if (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        return canonical_rows
    tiebreaker = F.col("row").withField("text", F.lit("")).cast("string")
    tied_rows = (
        boxed(docs)
        .join(with_join_hint(tied_keys, "64"), DOCUMENT_KEY_COLUMNS, "left_semi")
        .withColumn("others", tiebreaker)
    )
    return canonical_rows.union(
        first_per_group(tied_rows, DOCUMENT_KEY_COLUMNS, ["others"]).select("row.*")
    )


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = (text or b"").lower().split()
    shingles = map(b" ".join, windows(words, min(shingle_words, len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int = 4096
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    At most ``bucket_size`` fingerprints are compared pairwise at a time; this limit does not affect the components.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and a bucket must hold 2 ** max_distance fingerprints"
        )

    def assign_buckets(df: DataFrame, masks: str) -> DataFrame:
        return df.selectExpr("fingerprint", f"explode({masks}) AS mask").selectExpr(
            "*", "fingerprint & mask AS bits"
        )

    def refine_masks(varying_bits: int) -> list[int]:
        return [
            ~varying_bits | block
            for block in _split_mask(varying_bits, max_distance + 1)
        ]

    entries = assign_buckets(
        distinct_fingerprints,
        array_of(a | b for a, b in combinations(_split_mask(-1, max_distance + 2), 2)),
    )
    entries_within_limit = []
    while True:
        bucket_stats = to_aliased_columns(
            size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
        )
        oversized_buckets = materialize(
            entries.groupBy(*_BUCKET_KEY)
            .agg(*bucket_stats)
            .filter(f"size > {bucket_size}")
        )
        if oversized_buckets.isEmpty():
            break
        entries_within_limit.append(
            join_null_safe(entries, oversized_buckets, _BUCKET_KEY, "left_anti")
        )
        splits = oversized_buckets.withColumn(
            "masks",
            apply_row_udf(refine_masks, "ARRAY<BIGINT>", "varying", is_pure=False),
        )
        entries = materialize(
            assign_buckets(
                join_null_safe(entries, splits, _BUCKET_KEY, "inner"), "masks"
            ).distinct()
        )

    levels = [
        df.groupBy(*_BUCKET_KEY).agg(
            *to_aliased_columns(members="collect_list(fingerprint)")
        )
        for df in [*entries_within_limit, entries]
    ]
    buckets = reduce(DataFrame.union, levels).filter("size(members) > 1")
    forest = apply_row_udf(
        lambda members: _build_spanning_forest(members, max_distance),
        "ARRAY<STRUCT<a: BIGINT, b: BIGINT>>",
        "members",
    )
    return buckets.select(F.inline(forest)).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = apply_row_udf(
        lambda text: fingerprint(text, shingle_words), "BIGINT", "binary(text)"
    ).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(
            "doc_id",
            *to_aliased_columns(text_key=DOCUMENT_KEY["text_key"]),
            fingerprint_col,
        )
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *to_aliased_columns(first_id="min(doc_id)")
        )
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = select_columns(
        distinct_fingerprints.join(roots, "fingerprint", "left"),
        "fingerprint first_id",
        root="nvl(root, fingerprint)",
    )
    components = join_null_safe(
        with_roots,
        with_roots.groupBy("root").agg(
            *to_aliased_columns(component_id="min(first_id)")
        ),
        ["root"],
    )
    return join_null_safe(
        doc_fingerprints, components.drop("first_id"), ["fingerprint"]
    )


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit ``mask`` round-robin across ``n_blocks`` masks."""
    bits = [
        1 << position if position < 63 else -(1 << 63)
        for position in range(64)
        if mask >> position & 1
    ]
    return [sum(bits[offset::n_blocks]) for offset in range(n_blocks)]


def _build_spanning_forest(
    members: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    unvisited = np.sort(np.array(members, np.int64))
    edges = []
    while len(unvisited) > 1:
        component, unvisited = [int(unvisited[0])], unvisited[1:]
        for current in component:
            is_neighbor = (
                np.bitwise_count((unvisited ^ current).view(np.uint64)) <= max_distance
            )
            if is_neighbor.any():
                component.extend(unvisited[is_neighbor].tolist())
                unvisited = unvisited[~is_neighbor]
        edges.extend((component[0], node) for node in component[1:])
    return edges

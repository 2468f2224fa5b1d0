"""Detect benchmark items in training documents using spaced seeds, which tolerate word substitutions.

Benchmark seeds are joined to document seeds, then the two texts are aligned around each hit and compared token by
token. An insertion or deletion splits an overlap into two that are evaluated independently.

The corpus is scanned a fixed number of times regardless of benchmark size. The first pass hashes it, using a
bounded-size Bloom filter to drop most seeds before the join. The second extracts excerpts around the hits. Only
these excerpts are shuffled to the matching benchmark block, where results are aggregated, so a passage shared by
many items and many documents does not produce a row per pair.

Every item containing a letter or digit is searched. Matching depends only on a row's text, so ids may be null or
duplicated. Null and empty texts never match. Items are deduplicated by text, keeping the smallest id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.llm.hash_filter import build_bloom_filter, might_contain
from hireloom.llm.rows import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    TEXT,
    boxed,
)
from hireloom.llm.spaced_seeds import (
    Overlap,
    OverlapRule,
    build_index,
    find_document_overlaps,
    compute_seeds,
    token_hashes,
)
from hireloom.operators.grouping import with_join_hint, join_null_safe
from hireloom.session import materialize, short_lived_steps

BLOCK_BYTES = 4 << 20

_EXCERPT_BYTES_PER_TASK = 8 << 20
_OVERLAP_FIELDS = (
    "item_id: BIGINT, start: INT, item_start: INT, n_tokens: INT, n_substituted: INT"
)

type _Report = Callable[[list[Overlap]], list[tuple]]


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the match count ``n_items`` and the longest overlap per row of ``docs``.

    The overlap columns are the same as in ``find_overlaps`` and are null for clean documents. Ties are broken by
    the smallest ``item_id``.
    """
    joined = join_null_safe(
        select_columns(docs, "doc_id", **DOCUMENT_KEY),
        _summarize_overlaps(docs, benchmark, rule, block_bytes),
        DOCUMENT_KEY_COLUMNS,
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "longest.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
    min_tokens: int = 1,
) -> DataFrame:
    """Drop rows that have an overlap with at least ``min_tokens`` matching tokens, preserving the input columns.

    By default, every row flagged by ``detect_contamination`` is dropped. Increase ``min_tokens`` if the benchmark
    contains trivial items.
    """
    summaries = _summarize_overlaps(docs, benchmark, rule, block_bytes)
    contaminated_keys = summaries.where(
        f"longest.n_tokens - longest.n_substituted >= {int(min_tokens)}"
    ).select(*DOCUMENT_KEY_COLUMNS)
    return (
        boxed(docs)
        .join(
            with_join_hint(contaminated_keys, "64"), DOCUMENT_KEY_COLUMNS, "left_anti"
        )
        .select("row.*")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest overlap for each matching pair from ``docs(doc_id, text)`` and ``benchmark(item_id, text)``.

    An overlap spans ``n_tokens`` tokens from ``start`` in the document and from ``item_start`` in the item. Each task
    indexes about ``block_bytes`` of benchmark token hashes at a time; this setting does not affect the result.
    """
    overlaps = _search_overlaps(
        docs, benchmark, rule, block_bytes, list, _OVERLAP_FIELDS
    )
    return overlaps.selectExpr(
        f"nullif(doc_key, {NULL_ID_SENTINEL}) AS doc_id", *Overlap._fields
    )


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    """Return ``n_items`` and the ``longest`` overlap for each contaminated document key."""

    def summarize(overlaps: list[Overlap]) -> list[tuple]:
        longest = min(
            overlaps,
            key=lambda overlap: (
                overlap.n_substituted - overlap.n_tokens,
                overlap.item_id is not None,
                overlap,
            ),
        )
        return [(len(overlaps), longest)]

    block_summaries = _search_overlaps(
        docs,
        benchmark,
        rule,
        block_bytes,
        summarize,
        f"n_items: BIGINT, longest: STRUCT<{_OVERLAP_FIELDS}>",
    )
    longest_expr = (
        "min_by(longest, struct(longest.n_substituted - longest.n_tokens, longest))"
    )
    return (
        block_summaries.distinct()
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*to_aliased_columns(n_items="sum(n_items)", longest=longest_expr))
    )


def _search_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    block_bytes: int,
    report_fn: _Report,
    fields: str,
) -> DataFrame:
    """Apply ``report_fn`` to the overlaps for each document key and ``block``; ``fields`` is its output schema."""
    with short_lived_steps(docs.sparkSession, keep_last=True):
        items = _assign_benchmark_blocks(benchmark, block_bytes)
        texts = select_columns(docs, "text", **DOCUMENT_KEY)
        excerpts = materialize(
            _extract_excerpts(
                texts, materialize(_find_seed_hits(texts, items, rule)), rule
            )
        )
        return materialize(_verify_excerpts(excerpts, items, rule, report_fn, fields))


def _assign_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and return each one's ``item_id``, ``tokens`` (64-bit hashes) and hash-assigned ``block``."""
    distinct_items = benchmark.groupBy(*to_aliased_columns(text=TEXT)).agg(
        *to_aliased_columns(item_id="min(bigint(item_id))")
    )
    tokens_col = apply_row_udf(
        lambda text: token_hashes(text).tobytes(), "BINARY", "text"
    )
    items = materialize(
        distinct_items.select("item_id", tokens_col.alias("tokens"))
    ).where("length(tokens) > 0")
    n_blocks = (
        1 + (items.selectExpr("sum(length(tokens))").first()[0] or 0) // block_bytes
    )
    return with_columns(items, block=f"pmod(xxhash64(tokens), {n_blocks})")


def _find_seed_hits(texts: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Join document seeds to benchmark seeds and return the ``hits`` for each document.

    Each hit is a ``(block, cell)`` pair, where ``cell`` is the window-sized span of text in which the seed starts.
    """

    def compute_item_seeds(tokens: bytes) -> np.ndarray:
        hashes = np.frombuffer(tokens, np.uint64)
        return compute_seeds(hashes, rule.weights_for([len(hashes)]))[0].view(np.int64)

    seed_col = F.explode(apply_row_udf(compute_item_seeds, "ARRAY<BIGINT>", "tokens"))
    benchmark_seeds = materialize(
        items.select("block", seed_col.alias("hash")).distinct()
    )
    seed_filter = build_bloom_filter(benchmark_seeds)
    sizes = (
        items.selectExpr(f"least(length(tokens) DIV 8, {rule.window})")
        .distinct()
        .collect()
    )
    masks = rule.weights_for(size for (size,) in sizes)

    def find_candidate_seeds(text: str | None) -> list[tuple[int, int]]:
        seeds, positions = compute_seeds(token_hashes(text), masks)
        is_candidate = might_contain(seed_filter.value, seeds)
        return list(
            zip(
                seeds[is_candidate].view(np.int64).tolist(),
                (positions[is_candidate] // rule.window).tolist(),
            )
        )

    candidates = texts.select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(
            apply_row_udf(
                find_candidate_seeds, "ARRAY<STRUCT<hash: BIGINT, cell: BIGINT>>", TEXT
            )
        ),
    )
    return (
        candidates.join(with_join_hint(benchmark_seeds, "48"), "hash")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*to_aliased_columns(hits="collect_set(array(block, cell))"))
    )


def _extract_excerpts(
    texts: DataFrame, hits: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the ``places`` (positions) and ``tokens`` of all windows that may hold a hit, per document and block."""

    def extract(text: str, doc_hits: list[list[int]]) -> list[tuple[int, bytes, bytes]]:
        hashes = token_hashes(text)
        cells_by_block = defaultdict(set)
        excerpts = []
        for block, cell in doc_hits:
            cells_by_block[block].update((cell - 1, cell, cell + 1))
        for block, cells in cells_by_block.items():
            positions = np.add.outer(
                rule.window * np.array(sorted(cells)), np.arange(rule.window)
            ).ravel()
            positions = positions[(0 <= positions) & (positions < len(hashes))]
            excerpts.append(
                (
                    block,
                    positions.astype(np.int32).tobytes(),
                    hashes[positions].tobytes(),
                )
            )
        return excerpts

    excerpts_col = apply_row_udf(
        extract,
        "ARRAY<STRUCT<block: BIGINT, places: BINARY, tokens: BINARY>>",
        TEXT,
        "hits",
    )
    return texts.join(
        with_join_hint(hits, "64 + 48 * size(hits)"), DOCUMENT_KEY_COLUMNS
    ).select(*DOCUMENT_KEY_COLUMNS, F.inline(excerpts_col))


def _verify_excerpts(
    excerpts: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    report_fn: _Report,
    fields: str,
) -> DataFrame:
    """Compare each benchmark block with its excerpts, replicating hot blocks across tasks to mitigate skew."""
    result_ddl = f"ARRAY<STRUCT<{fields}>>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_ddl))

    def verify_group(group_excerpts: pa.Table, block: pa.Table) -> pa.Table:
        item_hashes = [
            np.frombuffer(tokens, np.uint64) for tokens in block["tokens"].to_pylist()
        ]
        index = build_index(block["item_id"].to_pylist(), item_hashes, rule)
        reports = []
        for packed_positions, tokens in zip(
            group_excerpts["places"].to_pylist(), group_excerpts["tokens"].to_pylist()
        ):
            positions = np.frombuffer(packed_positions, np.int32)
            hashes = np.zeros(positions[-1] + 1, np.uint64)
            hashes[positions] = np.frombuffer(tokens, np.uint64)
            reports.append(
                report_fn(overlaps)
                if (overlaps := find_document_overlaps(hashes, index, rule))
                else []
            )
        return group_excerpts.select([*DOCUMENT_KEY_COLUMNS, "block"]).append_column(
            "found", pa.array(reports, arrow_type)
        )

    salt_counts = excerpts.groupBy("block").agg(
        *to_aliased_columns(
            n_shares=f"ceil(sum(length(tokens)) / {_EXCERPT_BYTES_PER_TASK})"
        )
    )
    salted_excerpts = with_columns(
        join_null_safe(excerpts, salt_counts, ["block"]),
        share="pmod(xxhash64(doc_key, text_key), n_shares)",
    )
    replicated_items = with_columns(
        items.join(salt_counts, "block"), share="explode(sequence(0L, n_shares - 1))"
    )
    # Re-alias the items' block column because the two sides of a cogroup must not share column lineage.
    replicated_items = select_columns(
        replicated_items, "item_id tokens share", block="block"
    )
    cogrouped = (
        salted_excerpts.drop("n_shares")
        .groupBy("block", "share")
        .cogroup(replicated_items.groupBy("block", "share"))
    )
    verified = cogrouped.applyInArrow(
        verify_group,
        f"doc_key BIGINT, text_key BIGINT, block BIGINT, found {result_ddl}",
    )
    return verified.select(*DOCUMENT_KEY_COLUMNS, "block", F.inline("found"))

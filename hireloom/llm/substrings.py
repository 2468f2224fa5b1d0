"""Exact substring deduplication against earlier documents, using prefix-partitioned suffix trees.

Words are compared without normalization. A document is earlier than another if its id is smaller. Rows with equal
ids, rows with null ids, and repeats within one document are not deduplicated against each other.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import (
    with_columns,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.llm.rows import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    boxed,
    materialize_with_shuffle_cleanup,
    get_shuffle_partitions,
    expand_struct,
    remove_spans,
)
from hireloom.llm.shared_stretches import find_shared_spans
from hireloom.llm.suffix_trees import find_repeated_suffixes, with_first_occurrence
from hireloom.operators.grouping import first_per_group
from hireloom.session import short_lived_steps

_MATCH_SCHEMA = "start: INT, n_words: INT, source_id: BIGINT, source_start: INT"
_MATCH_FIELDS = ("start", "n_words", "source_id", "source_start")


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 13, group_size: int = 200_000
) -> DataFrame:
    """Find spans of at least ``min_words`` words in ``docs(doc_id, text)`` that also occur in an earlier document.

    In each result row, the ``n_words`` words at zero-based offset ``start`` of ``doc_id`` equal those at offset
    ``source_start`` of ``source_id``. The suffix trees find the initial matches, which are then extended in both
    directions until the texts differ or end. Every repeated window is covered by some row, and no span is contained
    in another; for identical spans, the earliest source is reported. Each task holds about ``group_size`` suffixes at
    a time. Duplicate rows are reported once.
    """
    texts = select_columns(docs, **DOCUMENT_KEY, text="binary(text)")
    matches_with_context = apply_row_udf(
        _with_context,
        f"ARRAY<STRUCT<{_MATCH_SCHEMA}, offset: INT, context: BINARY>>",
        "text",
        "matches",
    )
    extended_match = apply_row_udf(
        _extended,
        "ARRAY<BIGINT>",
        "text",
        "context",
        "offset",
        *_MATCH_FIELDS,
        is_pure=False,
    )
    with short_lived_steps(docs.sparkSession, keep_last=True):
        match_aggs = to_aliased_columns(
            matches=f"collect_set(array({', '.join(_MATCH_FIELDS)}))"
        )
        matches = materialize_with_shuffle_cleanup(
            _find_repeated_spans(docs, min_words, group_size)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(*match_aggs)
        )
        contexts = materialize_with_shuffle_cleanup(
            texts.join(matches, DOCUMENT_KEY_COLUMNS).select(
                *DOCUMENT_KEY_COLUMNS, F.inline(matches_with_context)
            )
        )
        with_source_text = contexts.join(
            select_columns(texts, "text", source_id="doc_key"), "source_id"
        )
        extended_per_document = (
            with_source_text.select(
                *DOCUMENT_KEY_COLUMNS, extended_match.alias("match")
            )
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(*to_aliased_columns(matches="collect_set(match)"))
        )
        maximal_matches = F.inline(
            apply_row_udf(_outermost, f"ARRAY<STRUCT<{_MATCH_SCHEMA}>>", "matches")
        )
        return materialize_with_shuffle_cleanup(
            extended_per_document.select(
                *to_aliased_columns(doc_id=f"nullif(doc_key, {NULL_ID_SENTINEL})"),
                maximal_matches,
            )
        )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, group_size: int = 200_000
) -> DataFrame:
    """Remove the ``find_maximal_repeats`` spans from ``text``, adding the original ``n_words`` and ``n_removed``.

    All rows are returned, and remaining words keep their trailing whitespace. Null texts and texts without repeats
    are unchanged. Duplicate rows get the same result.
    """
    fields = struct_of(
        text="coalesce(string(cut.text), row.text)",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
    )
    return expand_struct(
        _with_deduplicated_text(docs, min_words, group_size),
        F.expr(fields),
        kept="row.*",
    )


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 13, group_size: int = 200_000
) -> DataFrame:
    """Like ``remove_repeated_spans``, but return only the input columns and drop rows whose words were all removed."""
    remaining_docs = _with_deduplicated_text(docs, min_words, group_size).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return expand_struct(
        remaining_docs,
        F.expr(struct_of(text="coalesce(string(cut.text), row.text)")),
        kept="row.*",
    )


def _find_repeated_spans(docs: DataFrame, min_words: int, group_size: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    text_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    spans = materialize_with_shuffle_cleanup(
        with_columns(
            find_shared_spans(docs, min_words, text_bytes),
            digest="unhex(sha2(words, 256))",
        )
    )

    # Identical spans produce identical leaves, so only the first occurrence is added to the suffix trees.
    spans_with_source = with_first_occurrence(spans, "digest")
    source_spans = spans_with_source.filter("doc_key = source_id").select(
        *DOCUMENT_KEY_COLUMNS, "start", "n_windows", "words", "symbols"
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    source_spans = materialize_with_shuffle_cleanup(
        first_per_group(
            source_spans, [*DOCUMENT_KEY_COLUMNS, "start"], ["n_windows"]
        ).repartition(n_partitions)
    )
    suffixes = find_repeated_suffixes(
        source_spans, min_words, group_size, wave_bytes=text_bytes
    )

    window_spec = (
        "PARTITION BY doc_key, text_key ORDER BY source_id, source_start - start, start"
    )
    with_chain_ids = with_columns(
        suffixes,
        shift="source_start - start",
        chain=f"start - row_number() OVER ({window_spec})",
    )
    span_aggs = to_aliased_columns(
        start="min(start)", n_windows="int(count(*))", source_start="min(source_start)"
    )
    merged_spans = with_chain_ids.groupBy(
        *DOCUMENT_KEY_COLUMNS, "source_id", "shift", "chain"
    ).agg(*span_aggs)

    repeated_spans = merged_spans.unionByName(
        spans_with_source.filter("doc_key > source_id"), allowMissingColumns=True
    )
    return select_columns(
        repeated_spans,
        *DOCUMENT_KEY_COLUMNS,
        "start source_id source_start",
        n_words=f"n_windows + {min_words - 1}",
    )


def _with_deduplicated_text(
    docs: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    with short_lived_steps(docs.sparkSession, keep_last=True):
        per_document = _find_repeated_spans(docs, min_words, group_size).groupBy(
            *DOCUMENT_KEY_COLUMNS
        )
        spans = materialize_with_shuffle_cleanup(
            per_document.agg(
                *to_aliased_columns(spans="collect_set(array(start, n_words))")
            )
        )
    dedup_result = apply_row_udf(
        _cut,
        "text BINARY, n_words BIGINT, n_removed BIGINT",
        "binary(row.text)",
        "spans",
        is_pure=False,
    )
    return (
        boxed(docs)
        .join(spans, DOCUMENT_KEY_COLUMNS, "left")
        .select("row", dedup_result.alias("cut"))
    )


def _cut(
    text: bytes | None, spans: list[list[int]] | None
) -> tuple[bytes | None, int, int]:
    return remove_spans(text, spans) if spans else (None, len((text or b"").split()), 0)


def _with_context(text: bytes, matches: list[list[int]]) -> list[tuple]:
    """Append to each match the offset and text of its contiguous run of matches, which bounds how far it can extend."""
    runs = []
    for match in sorted(matches):
        start, end = match[0], match[0] + match[1]
        if not runs or start > runs[-1]["end"]:
            runs.append({"start": start, "end": end, "matches": []})
        runs[-1]["end"] = max(runs[-1]["end"], end)
        runs[-1]["matches"].append(match)
    words = text.split()
    contexts = [b" ".join(words[run["start"] : run["end"]]) for run in runs]
    return [
        (*match, run["start"], context)
        for run, context in zip(runs, contexts)
        for match in run["matches"]
    ]


def _extended(
    source: bytes | None,
    context: bytes,
    offset: int,
    start: int,
    n_words: int,
    source_id: int,
    source_start: int,
) -> list[int] | None:
    """Extend the match in both directions. Return None if ``source`` has the right id but not the matched text."""

    def common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
        return sum(takewhile(bool, map(operator.eq, left, right)))

    context_words = context.split()
    source_words = (source or b"").split()
    n_before = common_prefix_length(
        reversed(context_words[: start - offset]), reversed(source_words[:source_start])
    )
    length = common_prefix_length(
        context_words[start - offset :], source_words[source_start:]
    )
    return (
        [start - n_before, n_before + length, source_id, source_start - n_before]
        if length >= n_words
        else None
    )


def _outermost(matches: list[list[int]]) -> list[tuple[int, ...]]:
    maximal_matches, max_end = [], 0
    for start, n_words, *source in sorted(
        matches, key=lambda match: (match[0], -match[1], match)
    ):
        if start + n_words > max_end:
            maximal_matches.append((start, n_words, *source))
            max_end = start + n_words
    return maximal_matches

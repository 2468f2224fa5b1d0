"""Collocations: phrases that occur far more often than their parts would by chance.

Only the longest windows are counted. ``lead`` adds each word's successors as columns, padded with nulls at the end
of a segment, so every occurrence of a phrase is the prefix of exactly one window. A ROLLUP over the window columns
then sums the counts of all shorter phrases, down to single words and the language's total.

ASCII letters are lowercased. Phrases never span *segments*, which end at ``. , ; : ! ?`` and at line breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from hireloom.functions.sql import (
    count_true,
    with_columns,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.llm.fragments import find_frequent_fragments
from hireloom.llm.rows import materialize_with_shuffle_cleanup, get_shuffle_partitions
from hireloom.operators.grouping import join_null_safe, top_per_group
from hireloom.session import short_lived_steps


def top_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    limit: int = 2000,
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return the top ``limit`` phrases per language in ``docs(lang, text)``, with the columns of ``score_phrases``.

    ``rank`` starts at 1 and orders by score, then count, both descending, then by the phrase's bytes. A phrase is
    dropped if a longer frequent phrase containing it accounts for at least ``subsumption_percent`` percent of its
    occurrences. A null language is ``und``, null text is empty, duplicates are counted, and other columns are ignored.
    """
    with short_lived_steps(docs.sparkSession, keep_last=True):
        counts = count_phrases(docs, min_count, max_words)
        candidates = drop_subsumed_phrases(
            score_phrases(counts), counts, subsumption_percent
        )
        ranked = top_per_group(
            materialize_with_shuffle_cleanup(candidates),
            ["lang"],
            ["score DESC", "count DESC", "phrase"],
            limit,
        )
        return materialize_with_shuffle_cleanup(
            with_columns(ranked, rank="bigint(rank)")
        )


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return ``(lang, phrase, length, count)`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    Overlapping occurrences are counted. Each language also has an empty phrase that holds its total word count.
    """
    if max_words < 1:
        raise ValueError("max_words must be positive")
    distinct_fragments = (
        find_frequent_fragments(docs, min_count)
        .groupBy("lang", "fragment")
        .agg(*to_aliased_columns(weight="sum(weight)"))
    )
    fragments = materialize_with_shuffle_cleanup(distinct_fragments)

    # Prefixes share their window's first word, so windows can be hashed on it into batches that each fit on disk.
    sizes = fragments.selectExpr("octet_length(fragment) + 1 AS size", "weight")
    distinct_ratio = sizes.selectExpr("nvl(sum(size) / sum(size * weight), 0)").first()[
        0
    ]
    n_batches = max(1, round(distinct_ratio * max_words))
    windows = build_padded_windows(fragments, max_words)
    batches = [
        windows.filter(f"pmod(xxhash64(word_1), {n_batches}) = {batch_id}")
        for batch_id in range(n_batches)
    ]
    batch_counts = [
        materialize_with_shuffle_cleanup(
            count_prefixes(batch).filter(f"count >= {int(min_count)} OR length = 0")
        )
        for batch in batches
    ]
    if n_batches == 1:
        return batch_counts[0]
    return materialize_with_shuffle_cleanup(
        reduce(DataFrame.union, batch_counts)
        .groupBy("lang", "phrase", "length")
        .agg(*to_aliased_columns(count="sum(count)"))
    )


def build_padded_windows(fragments: DataFrame, max_words: int) -> DataFrame:
    """Build a null-padded window ``word_1``, ``word_2``, ... at each word of ``fragments(lang, fragment, weight)``."""
    keyed = with_columns(
        fragments, key="unhex(sha2(concat_ws(' ', hex(lang), fragment), 256))"
    )
    # Repartition before exploding so that the window function does not need to shuffle individual words.
    repartitioned = keyed.repartition(
        get_shuffle_partitions(fragments.sparkSession), "key"
    )
    words = repartitioned.selectExpr(
        "key", "lang", "weight", "posexplode(split(fragment, ' ')) AS (place, word_1)"
    )
    lead_exprs = {
        f"word_{1 + n}": f"lead(word_1, {n}) OVER (PARTITION BY key ORDER BY place)"
        for n in range(1, max_words)
    }
    return select_columns(words, "lang weight word_1", **lead_exprs)


def count_prefixes(windows: DataFrame) -> DataFrame:
    """Count ``build_padded_windows`` output and roll it up to ``(lang, phrase, length, count)`` for every prefix."""
    word_columns = [name for name in windows.columns if name.startswith("word_")]
    window_counts = windows.groupBy("lang", *word_columns).agg(
        *to_aliased_columns(count="sum(weight)")
    )
    rollup_counts = window_counts.rollup("lang", *word_columns).agg(
        *to_aliased_columns(count="sum(count)", summed_over="bit_count(grouping_id())")
    )
    prefixes = with_columns(
        rollup_counts,
        length=f"{len(word_columns)} - summed_over",
        phrase=f"concat_ws(' ', {', '.join(word_columns)})",
    )
    # Drop prefixes that include null padding, since they are not valid phrases.
    unpadded = prefixes.filter(
        f"length = {count_true(f'{column} IS NOT NULL' for column in word_columns)}"
    )
    return unpadded.select("lang", "phrase", "length", "count")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each multi-word phrase from ``count_phrases`` by its lowest-scoring split, taking the first on a tie.

    A split into parts that occur ``left_count`` and ``right_count`` times among ``n_words`` words scores
    ``1000 * count * n_words / (left_count * right_count)``, computed exactly and rounded down.
    """
    phrases = counts.filter("length > 1").selectExpr(
        "*", "explode(sequence(1, length - 1)) AS cut"
    )
    splits = with_columns(
        phrases,
        left="substring_index(phrase, ' ', cut)",
        right="substring_index(phrase, ' ', cut - length)",
    )
    for side in ("left", "right"):
        splits = join_null_safe(
            splits,
            select_columns(
                counts, "lang", **{side: "phrase", f"{side}_count": "count"}
            ),
            ["lang", side],
        )
    splits = join_null_safe(
        splits,
        select_columns(counts.filter("length = 0"), "lang", n_words="count"),
        ["lang"],
    )

    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score = f"(1000 * {to_decimal('count')} * n_words) DIV ({to_decimal('left_count')} * right_count)"
    split_struct = struct_of(
        score=score, cut="cut", left_count="left_count", right_count="right_count"
    )
    min_splits = splits.groupBy("lang", "phrase", "count", "n_words").agg(
        *to_aliased_columns(weakest=f"min({split_struct})")
    )
    return min_splits.select("lang", "phrase", "count", "n_words", "weakest.*")


def drop_subsumed_phrases(
    phrases: DataFrame, counts: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase from ``counts`` that has at least ``percent`` of their count.

    Extending a phrase never increases its count, so only phrases that are one word longer need to be checked.
    """
    subphrase_expr = "explode(array(substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)))"
    subphrases = select_columns(
        counts.filter("length > 2"), "lang count", phrase=subphrase_expr
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        *to_aliased_columns(outer_count="max(count)")
    )
    joined = join_null_safe(phrases, superphrase_counts, ["lang", "phrase"])
    return joined.filter(
        f"outer_count IS NULL OR 100 * outer_count < {int(percent)} * count"
    ).drop("outer_count")

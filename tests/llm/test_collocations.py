import random
import re
from collections import Counter

import numpy as np
import pytest

from hireloom.llm import collocations, hash_filter, queries, statements
from hireloom.llm.fragments import find_frequent_fragments
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    stated,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONF, settings


def make_corpus(spark, rows):
    return spark.createDataFrame(rows, "lang STRING, text STRING").coalesce(3)


def count_ngrams(rows, max_words) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^ \t]+", segment)]
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(
    rows, min_count, max_words, limit, subsumption_pct
) -> Counter:
    counts = count_ngrams(rows, max_words)
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    padded_phrases = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, words), count in frequent.items()
    ]
    candidates_by_lang = {}
    for ((lang, words), count), (_, phrase, _) in zip(frequent.items(), padded_phrases):
        enclosing_counts = (
            n
            for other_lang, text, n in padded_phrases
            if other_lang == lang and phrase != text and phrase in text
        )
        if any(100 * n >= subsumption_pct * count for n in enclosing_counts):
            continue
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        numerator = 1000 * count * counts[lang, ()]
        score, *weakest_split = min(
            (numerator // (left * right), split, left, right)
            for split, left, right in splits
        )
        candidates_by_lang.setdefault(lang, []).append(
            (-score, -count, " ".join(words), *weakest_split, counts[lang, ()])
        )
    return Counter(
        (lang, rank, -score, -count, *rest)
        for lang, candidates in candidates_by_lang.items()
        for rank, (score, count, *rest) in enumerate(sorted(candidates)[:limit], 1)
    )


def collect_collocations(df) -> Counter:
    return to_multiset(
        df,
        "lang",
        "rank",
        "score",
        "count",
        "phrase",
        "cut",
        "left_count",
        "right_count",
        "n_words",
    )


@pytest.mark.parametrize("options", [(4, 5, 2000, 100), (6, 3, 7, 60)])
def test_matches_brute_force_on_random_corpus_with_edge_cases(spark, options):
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york city hall tour guide",
        "ad hoc",
        "x\x00y",
        "\U0001f600",
        "\uffff",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r\n",
        "\x0b",
        "?!",
        "\xa0",
    ]

    def make_text(seed: int) -> str:
        sampled_words = rng.choices([*words, prose(seed, 1)], k=rng.randrange(40))
        return "".join(word + rng.choice(separators) for word in sampled_words)

    rows = [
        (rng.choice(["en", "de", "und", "", None]), make_text(seed))
        for seed in range(200)
    ]
    rows += (
        [("odd", text) for _, text in EDGE_CASE_DOCUMENTS]
        + [("loop", "la " * 5_000), ("wordless", "...")]
        + rows[:9]
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = collect_collocations(
            collocations.top_collocations(
                with_conflicting_columns(make_corpus(spark, rows)), *options
            )
        )
    assert actual == reference_collocations(rows, *options) and len(actual) > 20


def test_phrase_is_scored_by_weakest_split_and_subsumes_subphrases(spark):
    rows = [("en", "New York city, new york City. new york; the city\nnew")]
    # Word counts (11 total): "new" 4, "york" 3, "city" 3. "york city" occurs only inside the longer phrase.
    assert sorted(
        collect_collocations(
            collocations.top_collocations(make_corpus(spark, rows), min_count=2)
        )
    ) == [
        ("en", 1, 2750, 3, "new york", 1, 4, 3, 11),
        ("en", 2, 2444, 2, "new york city", 2, 3, 3, 11),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**15 + 37
    count = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 3
    counts = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, count),
    ]
    schema = "lang STRING, phrase STRING, length INT, count BIGINT"
    scored_df = collocations.score_phrases(spark.createDataFrame(counts, schema))
    assert scored_df.first().score == 1000 * count * total // (left * right)


def test_single_rollup_of_longest_windows_counts_all_ngram_lengths(spark):
    rows = [("en", "a b a b a", 1), ("en", "b a", 1), ("de", "a", 1)]
    fragments = spark.createDataFrame(
        rows, "lang STRING, fragment STRING, weight BIGINT"
    )
    counts_df = collocations.count_prefixes(
        collocations.build_padded_windows(fragments, 4)
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Generate"), plan.count("Expand"), plan.count("Window ")) == (
        1,
        1,
        1,
    )
    actual = {
        (row.lang, tuple(row.phrase.split())): row["count"]
        for row in counts_df.collect()
    }
    assert actual == count_ngrams([row[:2] for row in rows], 4)


def test_texts_are_split_at_infrequent_bigrams(spark):
    fragments = find_frequent_fragments(
        make_corpus(spark, [("en", "a b rare a b b. a b c, c c")]), 3
    )
    assert set(to_multiset(fragments, "fragment", "weight")) == {
        ("a b", 3),
        ("b", 1),
        ("c", 3),
        ("rare", 1),
    }


def test_saturated_bloom_filter_does_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(hash_filter, "MOST_CELLS", 1)
    rows = [("en", prose(seed % 30, 20)) for seed in range(45)]
    expected = {
        (" ".join(words), count)
        for (_, words), count in count_ngrams(rows, 3).items()
        if count > 1
    }
    assert (
        set(
            to_multiset(
                collocations.count_phrases(make_corpus(spark, rows), 2, 3),
                "phrase",
                "count",
            )
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = hash_filter.build_bloom_filter(hashes.filter("id < 20000")).value
    matches = hash_filter.might_contain(
        bloom_filter, hashes.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert matches[:20_000].all() and matches[20_000:].sum() < 40


def test_empty_corpus_has_no_collocations(spark):
    assert collocations.top_collocations(make_corpus(spark, [])).isEmpty()


def test_phrase_collocations_query_matches_reference_sql(spark, test_data):
    expected = stated(statements.PHRASE_COLLOCATIONS, test_data / "sf0.01", "documents")
    assert (
        to_multiset(queries.phrase_collocations(spark, str(test_data / "sf0.01")))
        == expected
        and expected
    )

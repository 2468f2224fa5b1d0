import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from hireloom.llm import periodic_runs
from hireloom.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    find_candidate_segments,
    with_runs,
    with_strongest_run,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)


def reference_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for lag in range(1, len(words) // rule.min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(word_ids[lag:] == word_ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            np.diff(bounds)[:, 0] + lag >= max(rule.min_words, rule.min_repeats * lag)
        ].tolist():
            run_words = words[start : end + lag]
            if not any(
                run_words[shorter_lag:] == run_words[:-shorter_lag]
                for shorter_lag in range(1, lag)
            ):
                runs.append((start, lag, len(run_words)))
    return sorted(runs)


def remove_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    removed_positions = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def reference_segments(
    words: list, start: int, end: int, rule: RunRule
) -> list[tuple[int, int]]:
    if end - start < rule.min_words:
        return []
    for split_pos in range(start, end):
        if words[start:end].count(words[split_pos]) < rule.min_repeats:
            return reference_segments(
                words, start, split_pos, rule
            ) + reference_segments(words, split_pos + 1, end, rule)
    return [(start, end)]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[bytes]:
    if not depth:
        return [
            bytes([letter])
            for letter in rng.choices(b"aaabbcdefgh", k=rng.randint(1, 3))
        ]
    pattern = generate_nested_repeats(rng, depth - 1)
    run_words = (pattern * 6)[: rng.randint(1, 6 * len(pattern))]
    return (
        generate_nested_repeats(rng, rng.randrange(depth))
        + run_words
        + generate_nested_repeats(rng, 0)
    )


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 2), RunRule(11, 3)])
def test_nested_runs_match_brute_force(rule):
    for seed in range(300):
        words = generate_nested_repeats(random.Random(seed), 1 + seed % 3)
        assert find_runs(words, rule) == reference_runs(words, rule)
        assert sorted(find_candidate_segments(words, rule)) == reference_segments(
            words, 0, len(words), rule
        )


def test_all_short_texts_over_two_word_vocabulary_match_brute_force():
    for words in (
        list(words)
        for n_words in range(12)
        for words in product([b"a", b"b"], repeat=n_words)
    ):
        assert find_runs(words) == reference_runs(words)


def test_run_requires_six_words_and_four_repeats():
    texts = [
        b"a " * 5,
        b"a " * 6,
        b"a b " * 3 + b"a",
        b"x " + b"a b " * 4 + b"a x",
        b"a A " * 3,
    ]
    assert [find_runs(text.split()) for text in texts] == [
        [],
        [(0, 1, 6)],
        [],
        [(1, 2, 9)],
        [],
    ]


def test_very_long_runs_are_detected_in_full():
    pattern = prose(1, 25_000).encode().split()
    assert find_runs([b"x", *pattern * 4, *pattern[:7], b"y"]) == [(1, 25_000, 100_007)]
    assert find_runs([b"a"] * 200_000) == [(0, 1, 200_000)]


def test_cascading_splits_avoid_quadratic_recounting(monkeypatch):
    rolling_captions = [
        b"%d" % (line + offset) for line in range(5_000) for offset in range(4)
    ]
    input_sizes = []
    monkeypatch.setattr(
        periodic_runs,
        "Counter",
        lambda words: input_sizes.append(len(words)) or Counter(words),
    )
    assert find_runs(rolling_captions) == []
    assert sum(input_sizes) < 3 * len(rolling_captions)


def test_collapse_runs_preserves_first_period_and_its_whitespace(spark):
    rows = [
        (1, "So:\nha  ha ha ha ha ha ha\nend "),
        (2, "x " + "a a a a a a b\n" * 4 + "y"),
        (3, " no  loop "),
    ]
    assert sorted(
        to_multiset(
            collapse_runs(documents(spark, rows)), "doc_id", "text", "n_removed"
        )
    ) == [
        (1, "So:\nha  end", 6),
        (2, "x a b\ny", 26),
        (3, " no  loop ", 0),
    ]


def test_strongest_run_has_most_repeats_with_ties_broken_by_position(spark):
    rows = [(1, "a b " * 6 + "c " * 6), (2, "c " * 6 + "a b " * 6 + "a"), (3, "none")]
    assert sorted(
        to_multiset(
            with_strongest_run(with_runs(documents(spark, rows))), "doc_id", "strongest"
        )
    ) == [
        (1, (0, 2, 12)),
        (2, (6, 2, 13)),
        (3, None),
    ]


def test_edge_case_rows_and_conflicting_columns_pass_through_without_shuffle(spark):
    collapsed_df = collapse_runs(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assert to_multiset(collapsed_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)
    assert set(
        to_multiset(collapsed_df.selectExpr("found", "row", "size(runs)", "n_removed"))
    ) == {("mine", "mine", 0, 0)}
    assert set(CONFLICTING_COLUMNS) < set(collapsed_df.columns)
    assert (
        "Exchange" not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collapse_runs(documents(spark, [])).isEmpty()

import math
import operator
import random
import re
from collections import Counter
from itertools import takewhile

import numpy as np
import pytest

from hireloom.llm import quality
from hireloom.llm.queries import quality_verdicts, read
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngram_counts = Counter(
        tuple(words[start : start + 8]) for start in range(len(words) - 7)
    )
    repeat_starts = [
        start
        for start in range(len(words) - 7)
        if ngram_counts[tuple(words[start : start + 8])] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_corpus(spark, rows):
    """Build document and label DataFrames from ``(text, lang, quality)`` rows."""
    labelled_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id BIGINT, text STRING, lang STRING, quality INT",
    ).coalesce(2)
    return labelled_df.drop("quality"), labelled_df.select("doc_id", "quality")


def make_text_with_symbols(seed, symbol_ratio):
    """Generate deliberately noisy text by appending ``#`` symbols in proportion to its length."""
    text = prose(seed, 40)
    return text + " " + "#" * round(symbol_ratio * len(text))


def certificates(calibration) -> dict:
    return {row.stratum: row for row in calibration.certificates.collect()}


def reference_cutoffs(examples, alpha):
    """Compute a stratum's cutoffs by brute force, evaluating each step on every ``(measures, is_good)`` example."""
    cutoff_grids = [rule.ladder for rule in quality.RULES.values()]
    positives = [measures for measures, is_good in examples if is_good]

    def check_violations(measures, step):
        return [measure > grid[step] for measure, grid in zip(measures, cutoff_grids)]

    def is_certified(step):
        failures = sum(any(check_violations(measures, step)) for measures in positives)
        return (
            sum(
                math.comb(len(positives), k) * 0.05**k * 0.95 ** (len(positives) - k)
                for k in range(failures + 1)
            )
            <= alpha
        )

    steps = [0, *takewhile(is_certified, range(1, quality.NUM_CUTOFF_STEPS + 1))]
    gains = np.zeros((len(steps), len(cutoff_grids)), int)
    for measures, is_good in examples:
        violations = np.array([check_violations(measures, step) for step in steps], int)
        gains += (
            -violations
            if is_good
            else violations * violations[violations.any(axis=1).argmax()]
        )
    best_steps = [np.flatnonzero(gain == gain.max()) for gain in gains.T]
    return [
        grid[tied_steps[len(tied_steps) // 2]]
        for grid, tied_steps in zip(cutoff_grids, best_steps)
    ]


def test_query_counts_and_verdicts_match_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir).cache()
    expected = Counter(
        (row.doc_id, *plain_base(row.text))
        for row in read(spark, data_dir, "documents").collect()
    )
    assert to_multiset(verdicts_df, "doc_id", *BASE_COLUMNS) == expected
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    measures_expr = f"array({', '.join(rule.measure for rule in quality.RULES.values())}) AS measures"
    passing_df = (
        quality.with_signals(read(spark, data_dir, "documents"))
        .filter("NOT base_failed")
        .selectExpr("*", measures_expr)
    )
    rows = passing_df.join(read(spark, data_dir, "labels"), "doc_id", "left").collect()
    examples_by_lang = {}
    for row in sorted(
        (row for row in rows if row.quality is not None), key=lambda row: row.quality
    ):
        examples_by_lang.setdefault(row.lang, {})[row.text] = row.measures, row.quality
    eligible_strata = {
        lang: examples.values()
        for lang, examples in examples_by_lang.items()
        if sum(is_good for _, is_good in examples.values()) >= 59
    }
    cutoffs = {
        lang: reference_cutoffs(examples, 0.05 / len(eligible_strata))
        for lang, examples in eligible_strata.items()
    }
    expected_ids = [
        (row.doc_id,)
        for row in rows
        if all(map(operator.le, row.measures, cutoffs.get(row.lang, [])))
    ]
    assert to_multiset(verdicts_df.filter("kept"), "doc_id") == Counter(
        expected_ids
    ) and len(expected_ids) < len(rows)


def test_query_has_low_error_rates_with_enough_labels_per_language(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    verdicts_df = quality_verdicts(spark, data_dir)
    outcomes = to_multiset(
        verdicts_df.filter("NOT base_failed").join(
            read(spark, data_dir, "labels"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, True] <= 0.05 * outcomes[0, False]


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 100), (40, 1000), (9, 10)])
def test_binomial_cdf_at_upper_bound_equals_alpha(failures, trials):
    rate = quality.binomial_upper_bound(failures, trials, 0.05)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.05, rel=1e-4)
    assert (
        quality.binomial_upper_bound(0, 0, 0.05)
        == quality.binomial_upper_bound(4, 4, 0.05)
        == 1
    )


def test_per_stratum_cutoffs_meet_false_rejection_bound_on_unseen_documents(spark):
    rng = random.Random(2)

    def generate_rows(rows_per_class):
        class_specs = [
            ("prose", 1, 0, 0),
            ("prose", 0, 0.05, 0.1),
            ("code", 1, 0, 0.12),
            ("code", 0, 0.1, 0.3),
        ]
        return [
            (
                make_text_with_symbols(rng.getrandbits(32), rng.uniform(low, high)),
                lang,
                label,
            )
            for lang, label, low, high in class_specs
            for _ in range(rows_per_class)
        ]

    calibration = quality.calibrate(*make_corpus(spark, generate_rows(300)))
    prose_certificate, code_certificate = map(
        certificates(calibration).get, ("prose", "code")
    )
    assert prose_certificate.symbols < 0.05 < 0.1 < code_certificate.symbols
    assert prose_certificate.false_rejection_bound == pytest.approx(
        1 - (0.05 / 2) ** (1 / 300)
    )
    assert code_certificate.false_rejection_bound <= 0.05

    docs_df, labels_df = make_corpus(spark, generate_rows(300))
    outcomes = to_multiset(
        quality.with_verdict(docs_df, calibration).join(labels_df, "doc_id"),
        "lang",
        "quality",
        "kept",
    )
    assert outcomes["prose", 1, False] == outcomes["prose", 0, True] == 0
    assert outcomes["code", 1, False] <= 15
    assert outcomes["code", 0, False] >= 200


def test_insufficient_labels_yield_no_certificate_even_when_duplicated(spark):
    rows = [(prose(seed, 40), "en", 1) for seed in range(30)] + [
        (make_text_with_symbols(0, 0.5), "en", 0),
        (None, None, None),
    ]
    docs_df, labels_df = make_corpus(spark, rows)
    calibration = quality.calibrate(
        docs_df.union(docs_df).union(docs_df), labels_df.union(labels_df)
    )
    assert certificates(calibration) == {}


def test_duplicate_good_texts_count_as_one_trial(spark):
    rows = [(prose(seed, 40), "en", 1) for seed in [*range(70), *[0] * 500]] + [
        (make_text_with_symbols(0, 0.5), "en", 0)
    ]
    bound = certificates(quality.calibrate(*make_corpus(spark, rows)))[
        "en"
    ].false_rejection_bound
    assert bound == pytest.approx(1 - 0.05 ** (1 / 70))


def test_duplicate_mislabelled_texts_do_not_disable_rule(spark):
    rows = [(prose(seed, 40), "en", 1) for seed in range(300)] + [
        (make_text_with_symbols(0, 0.5), "en", 1)
    ] * 150
    rows += [(make_text_with_symbols(seed, 0.5), "en", 0) for seed in range(30)]
    assert (
        certificates(quality.calibrate(*make_corpus(spark, rows)))["en"].symbols <= 0.2
    )


def test_small_stratum_does_not_use_cutoffs_from_other_strata(spark):
    rows = [
        (prose(seed, 20), f"plain {index}", 1)
        for index in range(210)
        for seed in range(170)
    ]
    rows += [(prose(seed, 20), None, 1) for seed in range(4_000)]
    rows += [
        (make_text_with_symbols(seed, 0.3), lang, 0)
        for seed in range(30)
        for lang in (None, "plain 209")
    ]
    rows += [
        (make_text_with_symbols(seed, 0.3), f"code {size}", 1)
        for size in (5, 149)
        for seed in range(size)
    ]
    docs_df, labels_df = make_corpus(spark, rows)
    calibration = quality.calibrate(docs_df, labels_df)
    assert len(certificates(calibration)) == 212
    assert to_multiset(
        quality.with_verdict(docs_df, calibration).filter("NOT kept"), "lang"
    ) == {(None,): 30, ("plain 209",): 30}


def test_measure_equal_to_cutoff_passes(spark):
    cutoffs_df = spark.createDataFrame(
        [{"stratum": "en"} | dict.fromkeys(quality.RULES, math.inf) | {"symbols": 0.2}]
    )
    words = " ".join(f"w{index:03}" for index in range(20))
    docs_df, _ = make_corpus(
        spark, [(f"{words} {'#' * n_symbols}", "en", 1) for n_symbols in (20, 21)]
    )
    verdicts_df = quality.with_verdict(docs_df, quality.Calibration("lang", cutoffs_df))
    assert set(to_multiset(verdicts_df, "n_symbols", "kept")) == {
        (20, True),
        (21, False),
    }


def test_handles_edge_case_rows_boundary_values_and_conflicting_columns(spark):
    phrase = prose(1, 15)
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        prose(2, 19),
        prose(2, 20),
        "a\n\n a\na\n \n \na\r\na",
    ]
    texts += [
        f"{phrase} {prose(3, n_filler_words)} {phrase}" for n_filler_words in (70, 69)
    ]
    docs_df, labels_df = make_corpus(spark, [(text, None, 1) for text in texts])
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("nullif(doc_id % 3, 0) AS doc_id", "text", "lang")
    )
    calibration = quality.calibrate(docs_df, labels_df)
    assert to_multiset(
        quality.with_verdict(docs_df, calibration), *BASE_COLUMNS
    ) == Counter(map(plain_base, texts))
    filtered_df = quality.drop_low_quality(docs_df, calibration)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "text", "kept") == Counter(
        (text, "mine") for text in texts if not plain_base(text)[-1]
    )


def test_handles_empty_input(spark):
    docs_df, labels_df = make_corpus(spark, [])
    assert (
        quality.drop_low_quality(
            docs_df, quality.calibrate(docs_df, labels_df)
        ).collect()
        == []
    )

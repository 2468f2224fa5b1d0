"""Document quality filters with a statistical guarantee on the false rejection rate.

Two base rules always apply: a document needs at least 20 words, and at most 30% of them may fall in repeated 8-word
windows. Every other rule has a grid of cutoffs, ordered from lenient to strict. The grids are fixed before any
labels are seen, so all labelled documents serve as a holdout set. Within each stratum, calibration steps through
all grids together while the exact binomial upper bound on the false rejection rate stays within the limit.
Stopping at the first failure corrects for testing multiple steps (fixed-sequence testing), and dividing the
significance level among strata corrects for testing multiple strata (Bonferroni). Each rule is then relaxed to the
cutoff that best separates the labels, which cannot increase rejections. Cutoffs are never shared between strata:
a stratum without enough labelled evidence uses only the base rules.
"""

from __future__ import annotations

import math
import operator
import string
import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.llm.rows import DOCUMENT_KEY, windows, expand_struct
from hireloom.operators.grouping import with_join_hint
from hireloom.session import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stutters",
    "n_capitals",
    "n_digits",
)
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
REPEAT_WINDOW_SIZE = 8
NUM_CUTOFF_STEPS = 20

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``measure``, a SQL expression over the signals, exceeds a cutoff."""

    measure: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        """The cutoff at each step, from lenient to strict. Step 0 rejects nothing."""
        return [
            math.inf,
            *np.geomspace(self.lenient, self.strict, NUM_CUTOFF_STEPS)
            .round(4)
            .tolist(),
        ]


RULES = {
    "symbols": Rule("try_divide(n_symbols, word_chars)", 0.2, 0.005),
    "stutter": Rule("try_divide(n_stutters, n_words)", 0.7, 0.1),
    "repeated_lines": Rule("try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    "capitals": Rule("try_divide(n_capitals, word_chars)", 0.7, 0.15),
    "digits": Rule("try_divide(n_digits, word_chars)", 0.8, 0.25),
    "long_words": Rule("try_divide(word_chars, n_words)", 25, 8),
    "short_words": Rule("try_divide(n_words, word_chars)", 0.8, 0.3),
}


@dataclass(frozen=True)
class Calibration:
    """Calibrated cutoffs for any number of strata, defined by the SQL expression ``stratum``.

    Each row of ``certificates`` holds a ``stratum`` value, one cutoff column per rule, and ``false_rejection_bound``,
    an upper bound on the fraction of the stratum's good documents that these cutoffs reject.
    """

    stratum: str
    certificates: DataFrame


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> Calibration:
    """Calibrate cutoffs using all rows of ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

    With probability ``1 - alpha``, the cutoffs in every stratum reject at most ``max_false_rejection`` of the distinct
    good texts that pass the base rules. Null is treated as its own stratum. A stratum with too few good texts to meet
    the bound even with zero rejections gets no cutoffs and is excluded from the Bonferroni correction. Texts are
    deduplicated within each stratum because duplicates are not independent trials. Null labels are ignored, and a
    text with conflicting labels counts as good.
    """
    stratum = f"string({stratum})"
    doc_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(is_good="max(quality) = 1"))
    )
    labelled_df = select_columns(docs, "doc_id text", stratum=stratum).join(
        with_join_hint(doc_labels_df, "64"), "doc_id"
    )
    holdout_df = with_signals(labelled_df).filter("NOT base_failed")
    failing_steps_sql = ", ".join(_first_failing_step(rule) for rule in RULES.values())
    texts_df = select_columns(
        holdout_df,
        "stratum is_good",
        text_key=DOCUMENT_KEY["text_key"],
        rungs=f"array({failing_steps_sql})",
    )
    text_aggs = to_aliased_columns(is_good="max(is_good)", first="array_min(rungs)")
    deduplicated_df = texts_df.groupBy("stratum", "text_key", "rungs").agg(*text_aggs)

    # The last rule index represents all rules combined. Bad texts count only toward the rules that reject them first.
    rule_steps_df = deduplicated_df.selectExpr(
        "*", "posexplode(array_append(rungs, first)) AS (rule, rung)"
    )
    counts_df = (
        rule_steps_df.filter("is_good OR rung = first")
        .groupBy("stratum", "is_good", "rule", "rung")
        .count()
    )
    stratum_aggs = to_aliased_columns(
        tallies="collect_list(array(bigint(is_good), rule, rung, count))",
        n_good=f"sum(count) FILTER (WHERE is_good AND rule = {len(RULES)})",
    )
    has_enough_samples = (
        f"pow({literal(1.0 - max_false_rejection)}, n_good) <= {literal(alpha)}"
    )
    strata_df = materialize(
        counts_df.groupBy("stratum").agg(*stratum_aggs).filter(has_enough_samples)
    )
    stratum_alpha = alpha / max(strata_df.count(), 1)

    schema = ", ".join(f"{name} DOUBLE" for name in (*RULES, "false_rejection_bound"))
    cutoffs_col = apply_row_udf(
        lambda step_counts: _calibrate_stratum(
            step_counts, max_false_rejection, stratum_alpha
        ),
        schema,
        "tallies",
    )
    return Calibration(
        stratum, materialize(expand_struct(strata_df, cutoffs_col, kept="stratum"))
    )


def with_verdict(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the quality signals, ``base_failed``, ``failed_rule`` (the first calibrated rule to fail) and ``kept``.

    Rows are evaluated independently, so ids may be null or duplicated. Texts are shuffled only if the cutoffs table is
    too large to broadcast. Null or empty text fails the base rules, and a measure equal to its cutoff passes.
    """
    cutoffs_alias = f"certificate_{uuid.uuid4().hex}"
    cutoffs_df = select_columns(
        calibration.certificates, **{cutoffs_alias: "struct(*)"}
    )
    lookup_df = with_join_hint(
        cutoffs_df, f"nvl(octet_length({cutoffs_alias}.stratum), 0) + 128"
    )
    joined_df = with_signals(docs).join(
        lookup_df, F.expr(f"{calibration.stratum} <=> {cutoffs_alias}.stratum"), "left"
    )
    failed_rule = case_when(
        {
            name: f"{rule.measure} > {cutoffs_alias}.{name}"
            for name, rule in RULES.items()
        }
    )
    return with_columns(
        with_columns(joined_df, failed_rule=failed_rule),
        kept="NOT base_failed AND failed_rule IS NULL",
    ).drop(cutoffs_alias)


def drop_low_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the rows that ``with_verdict`` marks as ``kept``, preserving the input columns."""
    wrapped_df = select_columns(
        docs, "text", stratum=calibration.stratum, row="struct(*)"
    )
    return (
        with_verdict(wrapped_df, Calibration("stratum", calibration.certificates))
        .filter("kept")
        .select("row.*")
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the counts listed in ``SIGNALS``, computed over the full ``text``, and the ``base_failed`` flag."""
    schema = ", ".join(f"{name} BIGINT" for name in SIGNALS)
    return with_columns(
        expand_struct(
            docs, apply_row_udf(_signals, schema, "binary(text)", is_pure=False)
        ),
        base_failed=BASE_FAILED,
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate at which ``P(X <= failures)`` equals ``alpha``."""

    def binomial_cdf(rate: float) -> float:
        log_coefficient = (
            math.lgamma(trials + 1)
            - math.lgamma(failures + 1)
            - math.lgamma(trials - failures + 1)
        )
        last_term = math.exp(
            log_coefficient
            + failures * math.log(rate)
            + (trials - failures) * math.log1p(-rate)
        )
        counts = np.arange(failures, 0, -1)
        return last_term * (
            1 + np.cumprod(counts / (trials - counts + 1) * (1 - rate) / rate).sum()
        )

    low = failures / trials if trials else 1.0
    high = 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if binomial_cdf(middle) > alpha else (low, middle)
    return high


def _calibrate_stratum(
    step_counts: list[list[int]], max_false_rejection: float, alpha: float
) -> dict[str, float]:
    """Compute one stratum's cutoffs and bound from text counts by first failing step: ``(is_good, rule, step, count)``."""
    counts = np.zeros((2, len(RULES) + 1, NUM_CUTOFF_STEPS + 2), int)
    for is_good, rule, step, count in step_counts:
        counts[is_good, rule, step] = count
    cumulative_bad, cumulative_good = counts.cumsum(axis=2)

    max_valid_step, bound = 0, 0.0
    for step in range(1, NUM_CUTOFF_STEPS + 1):
        step_bound = binomial_upper_bound(
            int(cumulative_good[-1, step]), int(cumulative_good[-1, -1]), alpha
        )
        if step_bound > max_false_rejection:
            break
        max_valid_step, bound = step, step_bound

    cutoffs = {}
    for (name, rule), gain in zip(
        RULES.items(), (cumulative_bad - cumulative_good)[:, : max_valid_step + 1]
    ):
        best_steps = np.flatnonzero(gain == gain.max())
        cutoffs[name] = rule.ladder[best_steps[len(best_steps) // 2]]
    return cutoffs | {"false_rejection_bound": bound}


def _first_failing_step(rule: Rule) -> str:
    failure_conditions = {
        step: f"{rule.measure} > {literal(cutoff)}"
        for step, cutoff in enumerate(rule.ladder)
        if step
    }
    return case_when(failure_conditions, NUM_CUTOFF_STEPS + 1)


def _signals(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return (
        len(words),
        len(text) - count_bytes(_NOT_WORD_CHARS),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_window_words(words),
        len(lines),
        sum(map(operator.eq, words, words[1:])),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes(string.digits.encode()),
    )


def _count_repeated_window_words(words: list[bytes]) -> int:
    window_counts = Counter(windows(words, REPEAT_WINDOW_SIZE))
    if len(window_counts) > len(words) - REPEAT_WINDOW_SIZE:
        return 0
    starts = np.flatnonzero(
        [window_counts[window] > 1 for window in windows(words, REPEAT_WINDOW_SIZE)]
    )
    return REPEAT_WINDOW_SIZE + int(
        np.minimum(np.diff(starts), REPEAT_WINDOW_SIZE).sum()
    )

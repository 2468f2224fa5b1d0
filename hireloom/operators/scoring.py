"""Score each job's suitability for the candidate with a model, falling back to keyword matching."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.numbers import percent_score, nan_to_null
from hireloom.functions.payloads import as_number, as_string, fields, parse_payload
from hireloom.functions.sql import (
    count_true,
    with_columns,
    with_columns_no_pushdown,
    literal,
    select_columns,
)
from hireloom.functions.text import SPACE, regex_extract, non_blank, regex_replace
from hireloom.operators.app_log import entries
from hireloom.operators.grouping import first_per_group
from hireloom.session import materialize

# Adds ``model_score`` and ``model_reason`` to a jobs DataFrame, null where the model has no result.
Scorer = Callable[[DataFrame], DataFrame]

# Keywords that raise or lower a listing's score.
POSITIVE_KEYWORDS = "typescript react node python web frontend backend fullstack software engineer developer".split()
NEGATIVE_KEYWORDS = ["senior", "5+ years", "10+ years", "principal", "staff", "manager"]

IS_UNSCORED = f"status = 'discovered' AND {nan_to_null('suitability_score')} IS NULL"


@dataclass(frozen=True)
class ScoringRules:
    """The penalty for a missing salary and the score threshold below which a job is skipped."""

    missing_salary_penalty: int = 10
    skip_below: int = 40


def with_keyword_score(jobs: DataFrame) -> DataFrame:
    """Add ``good_hits``, ``bad_hits`` and ``keyword_score`` (base 50, +5 per good hit, -10 per bad, clamped to 0..100)."""
    lowercased = with_columns(
        jobs, _text=r"lower(concat_ws('\n', title, job_description))"
    )
    hits = with_columns_no_pushdown(
        lowercased,
        good_hits=count_true(
            f"contains(_text, {literal(keyword)})" for keyword in POSITIVE_KEYWORDS
        ),
        bad_hits=count_true(
            f"contains(_text, {literal(keyword)})" for keyword in NEGATIVE_KEYWORDS
        ),
    )
    return with_columns(
        hits,
        keyword_score="greatest(0, least(100, 50 + 5 * good_hits - 10 * bad_hits))",
    ).drop("_text")


# Parse a reply from its first "{" to its last "}" to exclude code fences and surrounding text.
_PARSED_REPLY = parse_payload(
    regex_extract("payload", r"(?s)^[^{]*+(\{.*\})"), fields("score reason")
)
_ASSIGNMENT_PATTERN = rf"""["']?{SPACE}*[:=]{SPACE}*"""
_SCORE_PATTERN = rf"(?i)score{_ASSIGNMENT_PATTERN}(\d+(?:\.\d+)?)"
_QUOTED_REASON_PATTERN = (
    rf"""(?is)reason{_ASSIGNMENT_PATTERN}(["'])((?:\\.|(?!\1).)*+)"""
)
_UNQUOTED_REASON_PATTERN = rf"""(?i)reason{_ASSIGNMENT_PATTERN}([^"'\s][^\n}}]*)"""


def repair_replies(log: DataFrame) -> DataFrame:
    """Extract the score and reason from every logged model reply. ``method`` is json, repaired or failed."""
    replies = with_columns_no_pushdown(
        entries(log, "score"),
        reply=_PARSED_REPLY,
        stated=f"double({regex_extract('payload', _SCORE_PATTERN)})",
    )
    quoted_reason = regex_replace(
        regex_extract("payload", _QUOTED_REASON_PATTERN, 2), r"""\\(["'\\])""", "$1"
    )
    recovered_reason = non_blank(
        f"coalesce({quoted_reason}, {regex_extract('payload', _UNQUOTED_REASON_PATTERN)})"
    )
    return select_columns(
        with_columns(
            replies, number=f"if(reply IS NULL, stated, {as_number('reply.score')})"
        ),
        "seq",
        job_id="target_id",
        method="CASE WHEN reply IS NOT NULL THEN 'json' WHEN stated IS NOT NULL THEN 'repaired' ELSE 'failed' END",
        score=percent_score("number"),
        reason=f"if(reply IS NULL, {recovered_reason}, {as_string('reply.reason')})",
    )


def make_logged_reply_scorer(log: DataFrame) -> Scorer:
    """Create a scorer that uses the external model's latest logged reply for each job, if it contains valid JSON."""

    def score(jobs: DataFrame) -> DataFrame:
        latest_replies = first_per_group(
            log.filter("kind = 'score' AND target_id IS NOT NULL"),
            ["target_id"],
            ["seq DESC"],
        )
        model_scores = select_columns(
            with_columns_no_pushdown(latest_replies, reply=_PARSED_REPLY),
            id="target_id",
            model_score=as_number("reply.score"),
            model_reason=as_string("reply.reason"),
        )
        return jobs.join(model_scores, "id", "left")

    return score


def make_function_scorer(
    score_fn: Callable[[dict], tuple[float, str | None]],
) -> Scorer:
    """Create a scorer that calls ``score_fn(job) -> (score, reason)`` on the executors. Exceptions yield nulls."""

    def try_score(job: dict) -> tuple[float, str | None] | None:
        try:
            score, reason = score_fn(job)
            return float(score), reason and str(reason)
        except Exception:
            logging.getLogger(__name__).exception(
                "the scorer failed on job %s", job["id"]
            )
            return None

    def score(jobs: DataFrame) -> DataFrame:
        listing = (
            "struct(id, title, employer, location, salary, skills, job_description)"
        )
        prediction = apply_row_udf(
            try_score,
            "STRUCT<model_score: DOUBLE, model_reason: STRING>",
            listing,
            is_pure=False,
        )
        return jobs.withColumn("answer", prediction).selectExpr(
            "* EXCEPT (answer)", "inline_outer(array(answer))"
        )

    return score


def score_jobs(
    jobs: DataFrame, scorer: Scorer, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """The jobs with ``suitability_score``, ``suitability_reason`` and ``status`` set.

    ``method`` tells whether the model or the keywords gave the score, and ``penalised`` whether points
    were taken off for a missing salary. Weak jobs are skipped unless they were already applied to.
    """
    penalty = int(rules.missing_salary_penalty)
    raw_scores = with_columns(
        scorer(with_keyword_score(jobs)),
        model_score=nan_to_null("model_score"),
        penalised=f"{non_blank('salary')} IS NULL",
    )
    base_score = f"coalesce({percent_score('model_score')}, keyword_score)"
    keyword_reason = "concat('Keyword match: ', good_hits, ' wanted and ', bad_hits, ' unwanted terms.')"
    scored = with_columns(
        raw_scores,
        method="if(model_score IS NULL, 'keywords', 'model')",
        suitability_score=f"double(greatest(0, {base_score} - if(penalised, {penalty}, 0)))",
        suitability_reason=f"""concat_ws(' ', if(model_score IS NULL, {keyword_reason}, model_reason),
            if(penalised AND {penalty} > 0, '{penalty} points off because no salary is stated.', NULL))""",
    )
    should_skip = f"suitability_score < {literal(rules.skip_below)} AND status NOT IN ('applied', 'in_progress')"
    return with_columns(scored, status=f"if({should_skip}, 'skipped', status)").drop(
        "good_hits", "bad_hits", "keyword_score", "model_score", "model_reason"
    )


def with_shortlist_rank(jobs: DataFrame, size: int, min_score: float) -> DataFrame:
    """Add ``pick``: the rank from 1 to ``size`` of the top jobs scoring at least ``min_score``, otherwise null."""
    qualified = select_columns(
        jobs.filter(f"suitability_score >= {literal(min_score)}"),
        "id job_url suitability_score",
    )
    top_jobs = qualified.orderBy(
        ["suitability_score", "job_url"], ascending=[False, True]
    ).limit(size)
    ranks = select_columns(
        top_jobs,
        "id",
        pick="row_number() OVER (ORDER BY suitability_score DESC, job_url)",
    )
    return jobs.join(materialize(ranks), "id", "left")

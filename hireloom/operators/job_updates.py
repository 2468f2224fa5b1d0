"""Apply user changes to jobs: partial updates, bulk actions and purges.

Requests apply in arrival order without being replayed sequentially. Each rule is expressed as aggregates
that support partial aggregation, so a job with many requests does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.numbers import nan_to_null
from hireloom.functions.payloads import (
    ANY,
    as_number,
    as_string,
    fields,
    parse_payload,
    plain_text,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    literal,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.text import trim_whitespace
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators.grouping import join_null_safe
from hireloom.vocabulary import APPLICATION_STATUSES, JOB_STATUSES, OUTCOMES

type PatchFields = dict[str, tuple[str, str, str]]


def _text_field(
    column: str, key: str, max_length: int, is_required: bool = False
) -> PatchFields:
    has_valid_length = f"length({column}) BETWEEN {int(is_required)} AND {max_length}"
    rule = (
        has_valid_length
        if is_required
        else f"is_variant_null(body.{key}) OR {has_valid_length}"
    )
    return {column: (key, trim_whitespace(as_string(f"body.{key}")), rule)}


# Maps each patchable job column to its (payload key, value expression, validation rule).
PATCH_FIELDS = {
    **_text_field("title", "title", 500, is_required=True),
    **_text_field("location", "location", 200),
    **_text_field("salary", "salary", 200),
    "status": ("status", as_string("body.status"), is_in("status", JOB_STATUSES)),
    "suitability_score": (
        "suitabilityScore",
        as_number("body.suitabilityScore"),
        "suitability_score BETWEEN 0 AND 100",
    ),
}
# Extends PATCH_FIELDS with employer, description, deadline, outcome and the tailored text fields.
ALL_PATCH_FIELDS = {
    **PATCH_FIELDS,
    **_text_field("employer", "employer", 500, is_required=True),
    **_text_field("job_description", "jobDescription", 40_000),
    **_text_field("deadline", "deadline", 100),
    "outcome": (
        "outcome",
        as_string("body.outcome"),
        f"is_variant_null(body.outcome) OR {is_in('outcome', OUTCOMES)}",
    ),
    "tailored_headline": (
        "tailoredHeadline",
        as_string("body.tailoredHeadline"),
        "tailored_headline IS NOT NULL",
    ),
    "tailored_summary": (
        "tailoredSummary",
        as_string("body.tailoredSummary"),
        "tailored_summary IS NOT NULL",
    ),
    "tailored_skills": (
        "tailoredSkills",
        as_string("body.tailoredSkills"),
        "json_array_length(tailored_skills) >= 0",
    ),
}


def check_patches(
    requests: DataFrame, jobs: DataFrame, patchable: PatchFields = PATCH_FIELDS
) -> DataFrame:
    """Add a ``verdict`` (ok, invalid or not_found), the patched values, and ``sets_<column>`` flags."""
    payload_schema = {key: ANY for key, _, _ in patchable.values()}
    parsed_patches = with_columns(
        with_columns_no_pushdown(
            requests, body=parse_payload("payload", payload_schema)
        ),
        **{column: value for column, (_, value, _) in patchable.items()},
        **{
            f"sets_{column}": f"body.{key} IS NOT NULL"
            for column, (key, _, _) in patchable.items()
        },
    )
    rules = [
        f"(NOT sets_{column} OR ({rule}) IS TRUE)"
        for column, (_, _, rule) in patchable.items()
    ]
    validated_patches = with_columns(
        parsed_patches, is_valid=" AND ".join(["body IS NOT NULL", *rules])
    ).drop("body")
    joined = join_null_safe(
        validated_patches,
        select_columns(jobs, target_id="id", is_found="true"),
        ["target_id"],
    )
    verdict = case_when(
        {"invalid": "NOT is_valid", "not_found": "is_found IS NULL"}, "ok"
    )
    return with_columns(joined, verdict=verdict).drop("is_valid", "is_found")


def apply_patches(
    jobs: DataFrame, checked_patches: DataFrame, patchable: PatchFields = PATCH_FIELDS
) -> DataFrame:
    """Apply the valid patches from ``check_patches`` and return the updated jobs with a ``patches`` count."""
    latest_value_aggs = {
        f"new_{column}": f"max_by({column}, seq) FILTER (WHERE sets_{column})"
        for column in patchable
    }
    is_set_aggs = {f"sets_{column}": f"bool_or(sets_{column})" for column in patchable}
    timestamp_conditions = {
        "updated_at": "true",
        "processed_at": "status = 'processing'",
        "applied_at": "status = 'applied'",
    }
    timestamp_aggs = {
        f"new_{column}": f"max_by(logged_at, seq) FILTER (WHERE {condition})"
        for column, condition in timestamp_conditions.items()
    }
    valid_patches = checked_patches.filter("verdict = 'ok'")
    merged_patches = valid_patches.groupBy("target_id").agg(
        *to_aliased_columns(
            patches="count(*)", **latest_value_aggs, **is_set_aggs, **timestamp_aggs
        )
    )
    return with_columns(
        jobs.join(merged_patches.withColumnRenamed("target_id", "id"), "id"),
        **{
            column: f"if(sets_{column}, new_{column}, {column})" for column in patchable
        },
        **{
            column: f"coalesce({format_iso_timestamp(f'new_{column}')}, {column})"
            for column in timestamp_conditions
        },
    ).drop(*latest_value_aggs, *is_set_aggs, *timestamp_aggs)


_MAX_IDS_PER_ACTION = 100


def check_actions(requests: DataFrame) -> DataFrame:
    """Add ``action``, its distinct ``job_ids`` and a ``verdict`` (ok or invalid) to bulk requests."""
    parsed_requests = with_columns_no_pushdown(
        requests, body=parse_payload("payload", fields("action", jobIds=[ANY]))
    )
    actions = with_columns_no_pushdown(
        parsed_requests,
        action=as_string("body.action"),
        ids=f"transform(body.jobIds, id -> {plain_text('id')})",
    )
    is_valid = f"""action IN ('skip', 'move_to_ready', 'rescore')
        AND size(ids) BETWEEN 1 AND {_MAX_IDS_PER_ACTION} AND forall(ids, id -> id IS NOT NULL)"""
    return with_columns(
        actions,
        verdict=f"if({is_valid}, 'ok', 'invalid')",
        job_ids="array_distinct(ids)",
    ).drop("body", "ids")


def compute_action_results(checked_actions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the ``result`` (ok, not_allowed or not_found) and before/after status per valid request and job.

    Status transitions are monotonic (discovered -> ready -> skipped), so a job's first ``move_to_ready``
    and first ``skip`` determine its status at every point in the log.
    """
    job_actions = checked_actions.filter("verdict = 'ok'").selectExpr(
        "seq", "logged_at", "action", "explode(job_ids) AS job_id"
    )
    first_action_seqs = job_actions.groupBy("job_id").agg(
        *to_aliased_columns(
            skip_seq="min(seq) FILTER (WHERE action = 'skip')",
            ready_seq="min(seq) FILTER (WHERE action = 'move_to_ready')",
        )
    )
    status_histories = first_action_seqs.join(
        select_columns(jobs, job_id="id", stored="status"), "job_id"
    )

    def build_status_expr(seq_comparison: str) -> str:
        return f"""CASE WHEN stored IN ('discovered', 'ready') AND skip_seq {seq_comparison} THEN 'skipped'
                        WHEN stored = 'discovered' AND ready_seq {seq_comparison} THEN 'ready' ELSE stored END"""

    transitions = with_columns(
        join_null_safe(job_actions, status_histories, ["job_id"]),
        status_before=build_status_expr("< seq"),
        status_after=build_status_expr("<= seq"),
    )
    result_conditions = {
        "not_found": "stored IS NULL",
        "ok": "status_before != status_after OR (action = 'rescore' AND status_before != 'processing')",
    }
    results = with_columns(
        transitions, result=case_when(result_conditions, "not_allowed")
    )
    return select_columns(
        results, "seq job_id action result status_before status_after logged_at"
    )


def apply_actions(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the final state of the jobs whose status changed in ``compute_action_results``."""
    final_statuses = (
        results.filter("status_before != status_after")
        .groupBy("job_id")
        .agg(
            *to_aliased_columns(
                final_status="max_by(status_after, seq)",
                changed_at="max_by(logged_at, seq)",
            )
        )
    )
    changed_jobs = jobs.join(final_statuses.withColumnRenamed("job_id", "id"), "id")
    return with_columns(
        changed_jobs,
        status="final_status",
        updated_at=format_iso_timestamp("changed_at"),
    ).drop("final_status", "changed_at")


def summarize_actions(results: DataFrame) -> DataFrame:
    """Count the distinct jobs in each request and how many succeeded or failed."""
    return results.groupBy("seq", "action").agg(
        *to_aliased_columns(
            requested="count(*)",
            succeeded="count_if(result = 'ok')",
            failed="count_if(result != 'ok')",
        )
    )


def purge_condition(status: str | None, score_threshold: float | None) -> str:
    """Build the delete predicate for jobs. The score threshold never applies to applications or unscored jobs."""
    is_below_threshold = (
        f"{nan_to_null('suitability_score')} < {literal(score_threshold)}"
    )
    return f"(status = {literal(status)} OR ({is_below_threshold} AND NOT {is_in('status', APPLICATION_STATUSES)})) IS TRUE"


def cascade_delete(
    df: DataFrame, foreign_key: str, deleted_keys: DataFrame
) -> DataFrame:
    """Drop the rows whose ``foreign_key`` is in the single-column ``deleted_keys``."""
    return df.join(deleted_keys.toDF(foreign_key), foreign_key, "left_anti")


def nullify_references(
    df: DataFrame, foreign_key: str, deleted_keys: DataFrame
) -> DataFrame:
    """Set ``foreign_key`` to null where it is in the single-column ``deleted_keys``, keeping all rows."""
    flagged = df.join(
        with_columns(deleted_keys.toDF(foreign_key), _is_deleted="true"),
        foreign_key,
        "left",
    )
    return with_columns(
        flagged, **{foreign_key: f"if(_is_deleted, NULL, {foreign_key})"}
    ).drop("_is_deleted")

"""Validating and applying application stage transitions.

A *transition* is a row with ``seq``, ``job_id``, ``logged_at``, ``is_note`` and the fields of a stage event:
``event_id``, ``occurred_at``, ``to_stage`` (which may be ``no_change``), ``outcome``, ``title``, ``group_id``,
``metadata`` and ``request_seq``. Transitions come from user requests and email, and are applied in ``seq`` order:
arrival order takes precedence over event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.payloads import (
    as_whole_number,
    fields,
    is_absent_or_null,
    is_string,
    parse_payload,
    cast_variant,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.text import non_empty, deterministic_uuid
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators.grouping import join_null_safe, has_large_group, order_groups
from hireloom.operators.stage_log import get_latest_events, status_for_stage
from hireloom.vocabulary import OUTCOMES, STAGES

_METADATA_STRING_KEYS = (
    "note",
    "groupId",
    "groupLabel",
    "eventLabel",
    "externalUrl",
    "reasonCode",
)
_IS_VALID_METADATA_FIELD = f"""CASE
    WHEN member.key = 'actor' THEN {is_in("string(member.value)", ["system", "user"])}
    WHEN member.key = 'eventType' THEN is_variant_null(member.value)
        OR {is_in("string(member.value)", ["interview_log", "status_update", "note"])}
    ELSE {is_in("member.key", _METADATA_STRING_KEYS)} AND (is_variant_null(member.value) OR {is_string("member.value")})
END"""


def validate_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each ``stage_log`` request: its first validation error, or ``ok`` for a valid transition."""
    parsed = with_columns_no_pushdown(
        requests,
        body=parse_payload("payload", fields("toStage occurredAt metadata outcome")),
    )
    with_metadata = with_columns_no_pushdown(
        parsed, members=cast_variant("body.metadata", "MAP<STRING, VARIANT>")
    )

    def is_present_and_invalid(key: str, is_valid: str) -> str:
        return f"NOT {is_absent_or_null(f'body.{key}')} AND ({is_valid}) IS NOT TRUE"

    def get_metadata_field(key: str) -> str:
        return f"string(try_element_at(members, '{key}'))"

    occurred_at = as_whole_number("body.occurredAt")
    error_conditions = {
        "bad_json": "body IS NULL",
        "bad_stage": f"NOT {is_in('string(body.toStage)', ['no_change', *STAGES])}",
        "bad_time": is_present_and_invalid("occurredAt", f"{occurred_at} IS NOT NULL"),
        "bad_metadata": is_present_and_invalid(
            "metadata",
            f"forall(map_entries(members), member -> {_IS_VALID_METADATA_FIELD})",
        ),
        "bad_outcome": is_present_and_invalid(
            "outcome", is_in("string(body.outcome)", OUTCOMES)
        ),
    }
    transitions = with_columns(
        with_metadata,
        fault=case_when(error_conditions),
        job_id="target_id",
        request_seq="seq",
        event_id=deterministic_uuid("'stage request'", "seq"),
        occurred_at=f"coalesce({occurred_at}, unix_seconds(logged_at))",
        to_stage="string(body.toStage)",
        outcome="string(body.outcome)",
        title=get_metadata_field("eventLabel"),
        group_id=get_metadata_field("groupId"),
        metadata="string(body.metadata)",
        is_note=f"{get_metadata_field('eventType')} <=> 'note'",
    ).drop("body", "members")
    joined = join_null_safe(
        transitions, select_columns(jobs, job_id="id", found="'ok'"), ["job_id"]
    )
    return with_columns(joined, verdict="coalesce(fault, found, 'not_found')").drop(
        "fault", "found"
    )


def apply_transitions(jobs: DataFrame, transitions: DataFrame) -> DataFrame:
    """Apply transitions and return the affected jobs in their final state.

    Values are never cleared, so each column comes from the last transition that sets it (the first for ``applied_at``).
    The fold can therefore run as an aggregation, and Spark's partial aggregation handles skewed jobs.
    """
    is_stage_change = "to_stage != 'no_change' AND NOT is_note"
    is_closing = f"outcome IS NOT NULL OR ({is_stage_change} AND to_stage = 'closed')"
    state_aggs = {
        "last_stage": f"max_by(to_stage, seq) FILTER (WHERE {is_stage_change})",
        "last_outcome": "max_by(outcome, seq) FILTER (WHERE outcome IS NOT NULL)",
        "last_close": f"max_by(occurred_at, seq) FILTER (WHERE {is_closing})",
        "first_applied": f"min_by(logged_at, seq) FILTER (WHERE {is_stage_change} AND to_stage = 'applied')",
        "last_logged": "max_by(logged_at, seq)",
    }
    net_changes = transitions.groupBy("job_id").agg(*to_aliased_columns(**state_aggs))
    return with_columns(
        jobs.join(net_changes.withColumnRenamed("job_id", "id"), "id"),
        status=f"if(last_stage IS NULL, status, {status_for_stage('last_stage')})",
        outcome="coalesce(last_outcome, outcome)",
        closed_at="coalesce(last_close, closed_at)",
        applied_at=f"coalesce({non_empty('applied_at')}, {format_iso_timestamp('first_applied')}, applied_at)",
        updated_at=format_iso_timestamp("last_logged"),
    ).drop(*state_aggs)


def build_stage_events(transitions: DataFrame, events: DataFrame) -> DataFrame:
    """Build one stage event per transition to append to the ``events`` log.

    ``from_stage`` is the stage of the job's latest event, by event time, when the transition arrives.
    A transition is *in order* if no preceding event has a later event time. The current stage comes from the last
    in-order transition with an explicit stage, because an in-order ``no_change`` only carries the stage forward.
    """
    latest_stored = select_columns(
        get_latest_events(events),
        "job_id",
        stored_at="latest.occurred_at",
        stored_stage="latest.to_stage",
    )
    is_in_order = "occurred_at >= greatest(occurred_at, stored_at, latest_move_at)"
    history = (
        order_groups(
            join_null_safe(transitions, latest_stored, ["job_id"]),
            ["job_id"],
            ["seq"],
            has_large_group(transitions, ["job_id"]),
        )
        .max_before("latest_move_at", "occurred_at")
        .last_before(
            "moved_stage",
            f"if({is_in_order} AND to_stage != 'no_change', to_stage, NULL)",
        )
        .rows
    )
    from_stage = "coalesce(moved_stage, stored_stage, if(latest_move_at IS NULL, NULL, 'applied'))"
    to_stage = "if(to_stage = 'no_change', coalesce(from_stage, 'applied'), to_stage)"
    return select_columns(
        with_columns(history, from_stage=from_stage),
        "request_seq occurred_at from_stage group_id outcome metadata",
        id="event_id",
        application_id="job_id",
        to_stage=to_stage,
        title=f"coalesce(title, {to_stage})",
    )

"""Replay requests of all kinds together, so that each sees the effects of all earlier requests.

A job's requests are not processed sequentially. Each is converted to an *effect*: the job columns it overwrites,
regardless of their previous values. A column's final value is then an aggregate over the effects. The only prior
state an effect needs is the latest stage event at that point, which comes from window lookups that split skewed jobs.

Events are ordered by time, then with appended events ranking above original ones, then by ``request_seq`` or ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.functions.text import non_empty
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators.grouping import (
    join_null_safe,
    has_large_group,
    order_groups,
    max_over_covering_spans,
    with_row_number,
)
from hireloom.operators.stage_log import implied_outcome, status_for_stage
from hireloom.session import materialize

_EDITABLE_COLUMNS = ("occurred_at", "to_stage", "outcome", "metadata")
_LOGGED_AT_ISO = format_iso_timestamp("logged_at")


def _event_struct(**overrides: str) -> str:
    """Build an event struct that sorts in event order. Each field defaults to the column of the same name."""
    field_names = (
        "occurred_at",
        "request_seq",
        "id",
        "to_stage",
        "outcome",
        "metadata",
    )
    return struct_of(**{field: overrides.get(field, field) for field in field_names})


def _effect_struct(value: str, condition: str = "true") -> str:
    """Build an effect column. The struct wrapper distinguishes setting a null from leaving the value unchanged."""
    return f"if({condition}, {struct_of(value=value)}, NULL)"


def latest_after_corrections(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each correction with its ``job_id`` and the job's latest ``stored`` event right after it is applied.

    ``corrections`` holds the accepted rows of ``validate_corrections``. Each event version is valid between two of
    the job's corrections, so the latest event is the maximum version whose validity interval covers the correction.
    """
    original_events = select_columns(
        events, target_id="id", job_id="application_id", original=_event_struct()
    )
    job_corrections = join_null_safe(
        corrections, original_events, ["target_id"], "inner"
    )
    is_skewed = has_large_group(job_corrections, ["job_id"])
    numbered = materialize(
        with_row_number(job_corrections, ["job_id"], ["seq"], "at", is_skewed)
    )
    counts = numbered.groupBy("job_id").agg(*to_aliased_columns(count="count(*)"))

    changes = {
        column: _effect_struct(column, f"{column} IS NOT NULL")
        for column in _EDITABLE_COLUMNS
    }
    changes["outcome"] = _effect_struct("outcome", "sets_outcome")
    lookback_exprs = {f"earlier_{column}": change for column, change in changes.items()}
    edits = (
        order_groups(numbered, ["target_id"], ["seq"], is_skewed)
        .lasts_before(previous="at", **lookback_exprs)
        .rows
    )

    def build_version(*sources: dict[str, str]) -> str:
        values = {
            column: f"coalesce({', '.join(source[column] for source in sources)}, {_effect_struct(f'original.{column}')}).value"
            for column in _EDITABLE_COLUMNS
        }
        return _event_struct(
            id="target_id", request_seq="original.request_seq", **values
        )

    prior_changes = {column: f"earlier_{column}" for column in _EDITABLE_COLUMNS}
    edits = with_columns(
        edits,
        before=build_version(prior_changes),
        after=f"if(name = 'stage_edit', {build_version(changes, prior_changes)}, NULL)",
    )
    edits = materialize(
        select_columns(edits, "job_id target_id at previous before after")
    )
    superseded = select_columns(
        edits, "job_id", start="coalesce(previous, 0)", end="at", value="before"
    )

    last_versions = edits.groupBy("job_id", "target_id").agg(
        *to_aliased_columns(start="max(at)", value="max_by(after, at)")
    )
    latest_unedited = (
        original_events.join(edits, "target_id", "left_anti")
        .groupBy("job_id")
        .agg(*to_aliased_columns(value="max(original)"))
    )
    current_versions = last_versions.drop("target_id").unionByName(
        with_columns(latest_unedited, start="0L")
    )
    current_versions = select_columns(
        join_null_safe(current_versions, counts, ["job_id"], "inner"),
        "job_id start value",
        end="count + 1",
    )

    latest = max_over_covering_spans(
        superseded.unionByName(current_versions),
        join_null_safe(numbered, counts, ["job_id"]),
        ["job_id"],
    )
    return select_columns(
        numbered.join(latest, ["job_id", "at"]),
        "job_id seq logged_at name target_id",
        stored="value",
    )


def build_timeline(
    moves: DataFrame, corrections: DataFrame, events: DataFrame
) -> DataFrame:
    """Union moves and ``latest_after_corrections``, adding the ``latest`` event before a move or after a correction."""
    requests = with_columns(moves, is_move="true").unionByName(
        with_columns(corrections, is_move="false"), allowMissingColumns=True
    )
    initial_latest = events.groupBy("application_id").agg(
        *to_aliased_columns(at_first=f"max({_event_struct()})")
    )
    requests = materialize(
        join_null_safe(
            requests,
            initial_latest.withColumnRenamed("application_id", "job_id"),
            ["job_id"],
        )
    )

    latest_stored = f"coalesce({_effect_struct('stored', 'NOT is_move')}, corrected, {_effect_struct('at_first')}).value"
    is_appended_latest = f"(appended.occurred_at >= greatest(appended.occurred_at, {latest_stored}.occurred_at)) IS TRUE"
    # A move that ranks above all appended events sets the appended stage, unless it only carries that stage forward.
    is_latest_move = (
        "is_move AND occurred_at >= greatest(occurred_at, appended.occurred_at)"
    )
    inherited_stage = (
        f"if({is_appended_latest}, NULL, coalesce({latest_stored}.to_stage, 'applied'))"
    )
    timeline = (
        order_groups(
            requests, ["job_id"], ["seq"], has_large_group(requests, ["job_id"])
        )
        .last_before("corrected", _effect_struct("stored", "NOT is_move"))
        .max_before(
            "appended",
            f"if(is_move, {_event_struct(id='event_id', request_seq='seq')}, NULL)",
        )
        .last_before(
            "appended_stage",
            f"if({is_latest_move}, if(to_stage = 'no_change', {inherited_stage}, to_stage), NULL)",
        )
        .rows
    )
    appended_fields = {
        field: f"appended.{field}"
        for field in ("occurred_at", "request_seq", "id", "outcome", "metadata")
    }
    latest = f"if({is_appended_latest}, {_event_struct(to_stage='appended_stage', **appended_fields)}, {latest_stored})"
    return with_columns(timeline, latest=latest).drop(
        "stored", "at_first", "corrected", "appended", "appended_stage"
    )


def appended_events(timeline: DataFrame) -> DataFrame:
    """Return the stage event for each move in the output of ``build_timeline``."""
    to_stage = (
        "if(to_stage = 'no_change', coalesce(latest.to_stage, 'applied'), to_stage)"
    )
    return select_columns(
        timeline.filter("is_move"),
        "occurred_at group_id outcome metadata",
        id="event_id",
        application_id="job_id",
        request_seq="seq",
        from_stage="latest.to_stage",
        to_stage=to_stage,
        title=f"coalesce(title, {to_stage})",
    )


def stage_effects(timeline: DataFrame) -> DataFrame:
    """Return the effects of ``build_timeline`` rows: moves, and corrections that trigger a recompute of their job."""
    changes_stage = "(to_stage != 'no_change' AND NOT is_note)"
    move_effects = select_columns(
        timeline.filter("is_move"),
        "job_id seq logged_at",
        status=_effect_struct(status_for_stage("to_stage"), changes_stage),
        outcome=_effect_struct("outcome", "outcome IS NOT NULL"),
        closed_at=_effect_struct(
            "occurred_at",
            f"outcome IS NOT NULL OR ({changes_stage} AND to_stage = 'closed')",
        ),
        action=f"if({changes_stage} AND to_stage = 'applied', 'fill_applied_at', NULL)",
    )
    needs_recompute = "(name = 'stage_delete' OR latest.id = target_id)"
    resolved_outcome = f"coalesce(latest.outcome, {implied_outcome('latest.to_stage', 'latest.metadata')})"
    is_closed = "latest.to_stage <=> 'closed'"
    correction_effects = select_columns(
        with_columns_no_pushdown(
            timeline.filter("NOT is_move"), result=resolved_outcome
        ),
        "job_id seq logged_at",
        status=_effect_struct(
            f"if(latest IS NULL, 'discovered', {status_for_stage('latest.to_stage')})",
            needs_recompute,
        ),
        outcome=_effect_struct(
            "result", f"{needs_recompute} AND (result IS NOT NULL OR NOT {is_closed})"
        ),
        closed_at=_effect_struct(
            f"if(result IS NOT NULL OR {is_closed}, latest.occurred_at, NULL)",
            needs_recompute,
        ),
        applied_at=_effect_struct("string(NULL)", "latest IS NULL"),
    )
    return move_effects.unionByName(correction_effects, allowMissingColumns=True)


def patch_effects(validated_patches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the effects of the accepted rows of ``check_patches``."""
    return select_columns(
        validated_patches.filter("verdict = 'ok'"),
        "seq logged_at",
        job_id="target_id",
        processed_at=_effect_struct(_LOGGED_AT_ISO, "status = 'processing'"),
        applied_at=_effect_struct(_LOGGED_AT_ISO, "status = 'applied'"),
        **{column: _effect_struct(column, f"sets_{column}") for column in columns},
    )


def action_effects(validated_actions: DataFrame) -> DataFrame:
    """Explode the accepted rows of ``check_actions`` by job. An action's result depends on the status at that point."""
    status_actions = validated_actions.filter("verdict = 'ok' AND action != 'rescore'")
    return select_columns(
        status_actions, "seq logged_at action", job_id="explode(job_ids)"
    )


def apply_effects(jobs: DataFrame, *effects: DataFrame) -> DataFrame:
    """Return the final state of each job that has effects, with ``updated_at`` from its last accepted request."""
    all_effects = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), effects
    )
    columns = [column for column in all_effects.columns if column in jobs.columns]
    net_effects = all_effects.groupBy("job_id").agg(
        *to_aliased_columns(
            **{
                f"new_{column}": f"max_by({column}, seq) FILTER (WHERE {column} IS NOT NULL)"
                for column in columns
            },
            status_seq="max(seq) FILTER (WHERE status IS NOT NULL)",
            skip_seq="max(seq) FILTER (WHERE action = 'skip')",
            ready_seq="max(seq) FILTER (WHERE action = 'move_to_ready')",
            first_applied="min_by(logged_at, seq) FILTER (WHERE action = 'fill_applied_at')",
            last_logged="max_by(logged_at, seq)",
        )
    )
    values = {
        column: f"if(new_{column} IS NULL, {column}, new_{column}.value)"
        for column in columns
    }
    updated = with_columns(
        jobs.join(net_effects.withColumnRenamed("job_id", "id"), "id"), **values
    )
    # Actions only advance discovered -> ready -> skipped, so only those after the last status update matter.
    status = """CASE
        WHEN status IN ('discovered', 'ready') AND skip_seq >= greatest(skip_seq, status_seq) THEN 'skipped'
        WHEN status = 'discovered' AND ready_seq >= greatest(ready_seq, status_seq) THEN 'ready' ELSE status END"""
    # applied_at is only cleared while a job has no events, so it is never cleared after a move that could populate it.
    applied_at = f"coalesce({non_empty('applied_at')}, {format_iso_timestamp('first_applied')}, applied_at)"
    final = with_columns(
        updated,
        status=status,
        applied_at=applied_at,
        updated_at=format_iso_timestamp("last_logged"),
    )
    return final.select(*jobs.columns)

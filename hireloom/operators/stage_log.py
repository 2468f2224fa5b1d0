"""Deriving job state from the stage event log, applying corrections and backfilling missing events.

Events are ordered by ``(occurred_at, id)``; results never depend on physical row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.payloads import (
    as_whole_number,
    fields,
    is_absent_or_null,
    parse_payload,
    plain_text,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    to_aliased_columns,
    is_in,
    select_columns,
    struct_of,
)
from hireloom.functions.text import non_empty
from hireloom.functions.times import (
    format_iso_timestamp,
    parse_epoch_seconds,
    parse_timestamp,
)
from hireloom.operators.grouping import join_null_safe, has_large_group, with_row_number
from hireloom.vocabulary import APPLICATION_STATUSES, OUTCOMES, RESPONSE_STAGES, STAGES


def status_for_stage(stage: str) -> str:
    """Return a SQL expression that maps an application stage to a job status."""
    return f"if({stage} = 'applied', 'applied', 'in_progress')"


def metadata_text(metadata: str, key: str) -> str:
    """Return a SQL expression that extracts a non-empty string field from an event's JSON metadata."""
    field_value = let(
        "member", f"{parse_payload(metadata, fields(key))}.{key}", plain_text("member")
    )
    # Skip parsing when the text contains neither the key nor a Unicode escape, since the field cannot be present.
    return rf"if(contains({metadata}, '{key}') OR contains({metadata}, '\\u'), {field_value}, NULL)"


def implied_outcome(stage: str, metadata: str) -> str:
    """Return a SQL expression that infers the outcome of an event with no explicit outcome."""
    is_rejection = (
        f"{stage} = 'closed' AND {metadata_text(metadata, 'reasonCode')} IS NOT NULL"
    )
    return case_when({"offer_accepted": f"{stage} = 'offer'", "rejected": is_rejection})


def get_latest_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest event per ``job_id`` as a ``latest`` struct of its time, id, stage and ``extra_columns``."""
    event_struct = (
        f"struct({', '.join(['occurred_at', 'id', 'to_stage', *extra_columns])})"
    )
    return events.groupBy(F.col("application_id").alias("job_id")).agg(
        *to_aliased_columns(latest=f"max({event_struct})")
    )


def recompute_state(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute each job's status, outcome and closing time from its latest event.

    Adds that event's ``event_id`` and ``stage``. Jobs without events are reset to ``discovered``.
    """
    latest = get_latest_events(events, "outcome", "metadata").withColumnRenamed(
        "job_id", "id"
    )
    with_stage = with_columns(
        jobs.join(latest, "id", "left"), event_id="latest.id", stage="latest.to_stage"
    )
    return with_columns(
        with_columns_no_pushdown(
            with_stage,
            result=f"coalesce(latest.outcome, {implied_outcome('stage', 'latest.metadata')})",
        ),
        status=f"if(stage IS NULL, 'discovered', {status_for_stage('stage')})",
        outcome="coalesce(result, if(stage = 'closed', outcome, NULL))",
        closed_at="if(stage = 'closed' OR result IS NOT NULL, latest.occurred_at, NULL)",
        applied_at="if(stage IS NULL, NULL, applied_at)",
    ).drop("latest", "result")


def validate_corrections(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Parse the new values from each ``stage_edit`` and ``stage_delete`` request and add a ``verdict``.

    The verdict is ``ok``, ``invalid``, or ``not_found`` if the event does not exist or was already deleted.
    """
    parsed = with_columns_no_pushdown(
        requests,
        body=parse_payload("payload", fields("toStage occurredAt metadata outcome")),
    )
    occurred_at = as_whole_number("body.occurredAt")
    is_valid_edit = f"""body IS NOT NULL
        AND (body.toStage IS NULL OR {is_in("string(body.toStage)", STAGES)})
        AND (body.occurredAt IS NULL OR {occurred_at} IS NOT NULL)
        AND ({is_absent_or_null("body.metadata")} OR startswith(schema_of_variant(body.metadata), 'OBJECT'))
        AND ({is_absent_or_null("body.outcome")} OR {is_in("string(body.outcome)", OUTCOMES)})"""
    corrections = with_columns(
        parsed,
        is_valid=f"name = 'stage_delete' OR ({is_valid_edit})",
        to_stage="string(body.toStage)",
        occurred_at=occurred_at,
        metadata="string(body.metadata)",
        outcome="string(body.outcome)",
        # Changing an event to a non-terminal stage clears its outcome, unless the edit provides one.
        sets_outcome="body.outcome IS NOT NULL OR string(body.toStage) NOT IN ('offer', 'closed')",
    ).drop("body")
    deletions = (
        requests.filter("name = 'stage_delete'")
        .groupBy("target_id")
        .agg(*to_aliased_columns(deleted_seq="min(seq)"))
    )
    targets = select_columns(events, target_id="id", is_stored="true").join(
        deletions, "target_id", "left"
    )
    verdict = case_when(
        {
            "invalid": "NOT is_valid",
            "not_found": "is_stored IS NULL OR deleted_seq < seq",
        },
        "ok",
    )
    return with_columns(
        join_null_safe(corrections, targets, ["target_id"]), verdict=verdict
    ).drop("is_valid", "is_stored", "deleted_seq")


def apply_corrections(events: DataFrame, validated_corrections: DataFrame) -> DataFrame:
    """Apply accepted corrections and return only the affected events, with ``deleted`` and ``corrected_at`` added."""
    editable_columns = ("to_stage", "occurred_at", "metadata")
    edit_aggs = {
        **{
            f"new_{column}": f"max_by({column}, seq) FILTER (WHERE {column} IS NOT NULL)"
            for column in editable_columns
        },
        "new_outcome": "max_by(outcome, seq) FILTER (WHERE sets_outcome)",
        "sets_outcome": "bool_or(sets_outcome)",
    }
    net_changes = (
        validated_corrections.filter("verdict = 'ok'")
        .groupBy("target_id")
        .agg(
            *to_aliased_columns(
                deleted="bool_or(name = 'stage_delete')",
                corrected_at="max_by(logged_at, seq)",
                **edit_aggs,
            )
        )
    )
    return with_columns(
        events.join(net_changes.withColumnRenamed("target_id", "id"), "id"),
        **{column: f"coalesce(new_{column}, {column})" for column in editable_columns},
        outcome="if(sets_outcome, new_outcome, outcome)",
    ).drop(*edit_aggs)


def merge_corrections_into_log(
    events: DataFrame, corrected_events: DataFrame
) -> DataFrame:
    """Merge the updates and deletes from ``apply_corrections`` into the full event log."""
    updated_events = corrected_events.filter("NOT deleted").drop(
        "deleted", "corrected_at"
    )
    return events.join(corrected_events.select("id"), "id", "left_anti").unionByName(
        updated_events
    )


def recompute_corrected_jobs(
    jobs: DataFrame, event_log: DataFrame, corrected_events: DataFrame
) -> DataFrame:
    """Return the jobs affected by corrections, with their state recomputed from the corrected ``event_log``."""
    update_times = corrected_events.groupBy("application_id").agg(
        *to_aliased_columns(updated_at=format_iso_timestamp("max(corrected_at)"))
    )
    affected_jobs = jobs.drop("updated_at").join(
        update_times.withColumnRenamed("application_id", "id"), "id"
    )
    return recompute_state(affected_jobs, event_log)


def _with_missing_events(
    jobs: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``missing``, an array of events to backfill, and ``latest``, the latest stored or backfilled event."""
    event_summary = events.groupBy(F.col("application_id").alias("job_id")).agg(
        *to_aliased_columns(
            has_applied="bool_or(to_stage = 'applied')",
            has_closed="bool_or(to_stage = 'closed')",
            stored="max(struct(occurred_at, id, to_stage, outcome, title, string(NULL) AS from_stage))",
        )
    )

    def build_event(
        stage: str,
        occurred_at: str,
        outcome: str = "string(NULL)",
        from_stage: str = "string(NULL)",
    ) -> str:
        return struct_of(
            occurred_at=occurred_at,
            id=f"'backfill-{stage}-' || id",
            to_stage=f"'{stage}'",
            outcome=outcome,
            title=f"'{stage.title()}'",
            from_stage=from_stage,
        )

    closing_times = [
        "closed_at",
        "applied_seconds",
        parse_epoch_seconds("updated_at"),
        parse_epoch_seconds("discovered_at"),
    ]
    closed_at = f"coalesce({', '.join(closing_times)}, {int(as_of.timestamp())})"
    applied_event = build_event("applied", "applied_seconds")
    closed_event = build_event(
        "closed", closed_at, "outcome", "greatest(stored, applied).to_stage"
    )

    df = jobs.join(event_summary.withColumnRenamed("job_id", "id"), "id", "left")
    df = with_columns_no_pushdown(df, applied_seconds=parse_epoch_seconds("applied_at"))
    df = with_columns(
        df,
        applied=f"if(applied_seconds IS NOT NULL AND has_applied IS NOT TRUE, {applied_event}, NULL)",
    )
    df = with_columns(
        df,
        closed=f"if(outcome IS NOT NULL AND has_closed IS NOT TRUE, {closed_event}, NULL)",
    )
    df = with_columns(
        df,
        missing="array_compact(array(applied, closed))",
        latest="greatest(stored, applied, closed)",
    )
    return df.selectExpr(*jobs.columns, "missing", "latest")


def find_missing_events(
    jobs: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ``applied`` and ``closed`` events to backfill for jobs that predate the event log.

    ``as_of`` is the fallback closing time for jobs with no parseable timestamp.
    """
    return extract_backfill_events(_with_missing_events(jobs, events, as_of))


def extract_backfill_events(upgraded_jobs: DataFrame) -> DataFrame:
    """Explode the missing events found by ``upgrade_jobs`` into event log rows."""
    return upgraded_jobs.selectExpr("id AS application_id", "inline(missing)")


def upgrade_jobs(jobs: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Fill in defaults and reconcile all jobs with the log, assuming ``extract_backfill_events`` rows get appended."""
    is_closed = (
        f"{is_in('status', APPLICATION_STATUSES)} AND latest.to_stage = 'closed'"
    )
    has_progressed = f"status = 'applied' AND {is_in('latest.to_stage', [*RESPONSE_STAGES, 'closed'])}"
    return with_columns(
        _with_missing_events(jobs, events, as_of),
        # Legacy rows have no source because Gradcracker was the only source at the time.
        source=f"coalesce({non_empty('source')}, 'gradcracker')",
        status=f"if({has_progressed}, 'in_progress', status)",
        closed_at=f"if({is_closed}, latest.occurred_at, closed_at)",
        outcome=f"if({is_closed}, coalesce(latest.outcome, outcome), outcome)",
        latest_stage="latest.to_stage",
        events_added="bigint(size(missing))",
    ).drop("latest")


def build_timeline(events: DataFrame) -> DataFrame:
    """Build an ordered timeline per application, combining interview rounds that share a ``group_id`` into one entry."""
    has_group = "coalesce(group_id, '') != ''"
    event_entries = select_columns(
        events.filter(f"NOT ({has_group})"),
        job_id="application_id",
        kind="'event'",
        label="title",
        started_at="occurred_at",
        event_ids="array(id)",
        stages="array(to_stage)",
    )
    grouped_events = (
        events.filter(has_group)
        .groupBy("application_id", "group_id")
        .agg(
            *to_aliased_columns(
                members="sort_array(collect_list(struct(occurred_at, id, to_stage)))",
                metadata="min_by(metadata, struct(occurred_at, id))",
            )
        )
    )
    group_entries = select_columns(
        grouped_events,
        job_id="application_id",
        kind="'group'",
        label=f"coalesce({metadata_text('metadata', 'groupLabel')}, 'Grouped events')",
        started_at="members[0].occurred_at",
        event_ids="members.id",
        stages="members.to_stage",
    )
    is_skewed = has_large_group(events, ["application_id"])
    entries = with_row_number(
        event_entries.union(group_entries),
        ["job_id"],
        ["started_at", "kind", "event_ids[0]"],
        "entry_no",
        is_skewed,
    )
    return entries.selectExpr(
        "job_id", "int(entry_no) AS entry_no", "* EXCEPT (job_id, entry_no)"
    )


def build_board_lanes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each in-progress application to the board lane for its latest stage, ranked by most recent activity."""
    cards = select_columns(
        jobs.filter("status = 'in_progress'"),
        "title employer discovered_at",
        job_id="id",
    )
    cards_with_lane = select_columns(
        cards.join(get_latest_events(events), "job_id", "left"),
        "job_id title employer",
        lane="if(latest.to_stage != 'applied', latest.to_stage, 'recruiter_screen')",
        latest_event_at="latest.occurred_at",
        idle_since=f"if(latest IS NULL, {parse_timestamp('discovered_at')}, NULL)",
    )
    ranked = with_row_number(
        cards_with_lane, ["lane"], ["latest_event_at DESC", "idle_since DESC", "job_id"]
    )
    return select_columns(ranked, "job_id lane latest_event_at rank title employer")

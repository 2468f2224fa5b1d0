"""Pipelines that track job application stage transitions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.operators import stage_log, stage_moves
from hireloom.operators.app_log import requests
from hireloom.operators.grouping import join_null_safe
from hireloom.plans.ledger import ledger, get_unprocessed_requests
from hireloom.session import materialize, run_concurrently, ensure_parallelism
from hireloom.sources.partitions import read_pruned_by_keys, rewrite_matching_partitions
from hireloom.sources.store import Changes, Store
from hireloom.sources.tables import APP_LOG, JOBS, STAGE_EVENTS

STAGE_REQUESTS = ledger("stage_requests")
CORRECTION_REQUESTS = ledger("stage_correction_requests")

UPGRADE_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def commit_transitions(
    store: Store, transitions: DataFrame, append: Changes, upsert: Changes | None = None
) -> None:
    """Append one event per transition and upsert the affected jobs, in the same commit as the caller's changes."""
    lookups = [
        lambda: read_pruned_by_keys(
            store, STAGE_EVENTS, transitions, application_id="job_id"
        ),
        lambda: read_pruned_by_keys(store, JOBS, transitions, id="job_id"),
    ]
    history, jobs = run_concurrently(store.spark, lookups)
    events = stage_moves.build_stage_events(transitions, history)
    updated_jobs = stage_moves.apply_transitions(jobs, transitions)
    store.commit(
        append={STAGE_EVENTS: events, **append},
        upsert={JOBS: updated_jobs, **(upsert or {})},
    )


def new_stage_requests(store: Store, log: DataFrame) -> DataFrame:
    """Return the log's unprocessed ``stage_log`` requests with their validation verdicts."""
    pending = get_unprocessed_requests(
        store, STAGE_REQUESTS, ensure_parallelism(log, "seq"), "stage_log"
    )
    return materialize(
        stage_moves.validate_requests(
            pending, read_pruned_by_keys(store, JOBS, pending, id="target_id")
        )
    )


def track_stages(store: Store, log: DataFrame, log_events: bool = True) -> None:
    """Apply new ``stage_log`` requests. If ``log_events`` is false, update jobs without appending stage events."""
    validated = new_stage_requests(store, log)
    transitions = validated.filter("verdict = 'ok'").drop("payload")
    if log_events:
        commit_transitions(store, transitions, append={STAGE_REQUESTS: validated})
    else:
        updated_jobs = stage_moves.apply_transitions(
            read_pruned_by_keys(store, JOBS, transitions, id="job_id"), transitions
        )
        store.commit(upsert={JOBS: updated_jobs}, append={STAGE_REQUESTS: validated})


def get_tracked_applications(store: Store) -> DataFrame:
    """Return the state of each job with accepted stage requests, plus their count and latest ``seq``."""
    accepted = (
        store.read(STAGE_REQUESTS)
        .filter("verdict = 'ok'")
        .selectExpr("target_id AS job_id", "seq")
    )
    stats = accepted.groupBy("job_id").agg(
        *to_aliased_columns(requests="count(*)", last_seq="max(seq)")
    )
    return stats.join(
        select_columns(
            store.read(JOBS), "status outcome closed_at applied_at", job_id="id"
        ),
        "job_id",
    )


def correct_events(store: Store, log: DataFrame) -> DataFrame:
    """Apply the log's new edits and deletions of stage events, and recompute the state of the affected jobs.

    Only stage log partitions that contain a corrected event are rewritten. Returns the corrected events, including
    deleted ones.
    """
    pending = materialize(
        get_unprocessed_requests(
            store, CORRECTION_REQUESTS, log, "stage_edit", "stage_delete"
        )
    )
    target_events = store.read_matching(
        STAGE_EVENTS, select_columns(pending, id="target_id"), ["id"]
    )
    validated = materialize(stage_log.validate_corrections(pending, target_events))
    corrected = stage_corrections(store, target_events, validated)
    history = store.read_matching(STAGE_EVENTS, corrected, ["application_id"])
    affected_jobs = store.read_matching(
        JOBS, select_columns(corrected, id="application_id"), ["id"]
    )
    updated_jobs = stage_log.recompute_corrected_jobs(affected_jobs, history, corrected)
    store.commit(upsert={JOBS: updated_jobs}, append={CORRECTION_REQUESTS: validated})
    return corrected


def stage_corrections(
    store: Store, target_events: DataFrame, validated: DataFrame
) -> DataFrame:
    """Stage the ``validated`` corrections for the store's next commit and return the corrected ``target_events``."""

    def merge_corrections(events: DataFrame) -> DataFrame:
        return stage_log.merge_corrections_into_log(
            events, corrected.join(events, "id", "left_semi")
        )

    corrected = materialize(stage_log.apply_corrections(target_events, validated))
    rewrite_matching_partitions(
        store, STAGE_EVENTS, corrected.select("application_id", "id"), merge_corrections
    )
    return corrected


def upgrade_jobs_and_events(store: Store, as_of: datetime) -> DataFrame:
    """Migrate jobs and the stage log to the current schema, backfilling missing events and reconciling job state.

    Returns all jobs with their ``latest_stage`` and ``events_added`` count.
    """
    events = store.read(STAGE_EVENTS)
    upgraded = materialize(stage_log.upgrade_jobs(store.read(JOBS), events, as_of))
    backfill_events = STAGE_EVENTS.conform(stage_log.extract_backfill_events(upgraded))
    store.commit(
        replace={JOBS: upgraded, STAGE_EVENTS: events.unionByName(backfill_events)}
    )
    return upgraded


def stage_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stage request against its schema and the jobs table, and return the verdicts."""
    stage_requests = requests(
        ensure_parallelism(APP_LOG.read(spark, data_dir), "seq"), "stage_log"
    )
    return select_columns(
        stage_moves.validate_requests(stage_requests, JOBS.read(spark, data_dir)),
        "seq job_id verdict",
    )


def stage_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status, outcome, closing time and applied time after processing its stage requests."""
    store = Store.sandbox(spark, data_dir)
    track_stages(store, APP_LOG.read(spark, data_dir))
    return get_tracked_applications(store).drop("last_seq")


def stage_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event appended by each accepted stage request, with its previous stage resolved."""
    store = Store.sandbox(spark, data_dir)
    track_stages(store, store.read(APP_LOG))
    events = with_columns(
        store.read(STAGE_EVENTS), seq="request_seq", job_id="application_id"
    ).filter("seq IS NOT NULL")
    return select_columns(
        events, "seq job_id occurred_at from_stage to_stage title group_id outcome"
    )


def stage_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edited or deleted stage event, joined with its job's state after all corrections."""
    store = Store.sandbox(spark, data_dir)
    corrected = select_columns(
        correct_events(store, APP_LOG.read(spark, data_dir)),
        event_id="id",
        job_id="application_id",
        deleted="deleted",
        **{
            column: f"if(deleted, NULL, {column})"
            for column in ("to_stage", "occurred_at", "outcome")
        },
    )
    state_columns = {
        f"job_{column}": column for column in ("id", "status", "outcome", "closed_at")
    }
    job_states = select_columns(store.read(JOBS), **state_columns)
    return join_null_safe(corrected, job_states, ["job_id"], "inner")


def store_upgrade(
    spark: SparkSession, data_dir: str, as_of: datetime = UPGRADE_TIME
) -> DataFrame:
    """Return all jobs after upgrading a legacy store."""
    upgraded = with_columns(
        upgrade_jobs_and_events(Store.sandbox(spark, data_dir), as_of), job_id="id"
    )
    return select_columns(
        upgraded, "job_id source status outcome closed_at latest_stage events_added"
    )


def stage_state_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's state from its latest stage event."""
    states = stage_log.recompute_state(
        JOBS.read(spark, data_dir), STAGE_EVENTS.read(spark, data_dir)
    )
    tracked = with_columns(states.filter("event_id IS NOT NULL"), job_id="id")
    return select_columns(tracked, "job_id event_id stage status outcome closed_at")


def stage_backfill_events(
    spark: SparkSession, data_dir: str, as_of: datetime = UPGRADE_TIME
) -> DataFrame:
    """Return the applied and closed events to backfill for legacy applications."""
    missing = stage_log.find_missing_events(
        JOBS.read(spark, data_dir), STAGE_EVENTS.read(spark, data_dir), as_of
    )
    return select_columns(
        with_columns(missing, event_id="id", job_id="application_id"),
        "event_id job_id title from_stage to_stage occurred_at outcome",
    )


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each application's timeline of individual events and grouped interview rounds."""
    return stage_log.build_timeline(STAGE_EVENTS.read(spark, data_dir))


def board_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-progress applications as Kanban cards in stage lanes, most recently active first."""
    return stage_log.build_board_lanes(
        JOBS.read(spark, data_dir), STAGE_EVENTS.read(spark, data_dir)
    )

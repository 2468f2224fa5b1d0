"""Update a store by replaying all user requests in arrival order."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import to_aliased_columns, select_columns
from hireloom.operators import inbox, job_updates, replay, stage_log
from hireloom.plans.inbox import (
    REVIEW_REQUESTS,
    SYNC_RUNS,
    increment_run_counters,
    build_decided_messages,
    new_decisions,
)
from hireloom.plans.jobs import (
    ACTION_REQUESTS,
    PATCH_REQUESTS,
    new_actions,
    new_patches,
)
from hireloom.plans.ledger import get_unprocessed_requests
from hireloom.plans.stages import (
    CORRECTION_REQUESTS,
    STAGE_REQUESTS,
    new_stage_requests,
    stage_corrections,
)
from hireloom.session import materialize, run_concurrently
from hireloom.sources.partitions import read_pruned_by_keys
from hireloom.sources.store import Store
from hireloom.sources.tables import APP_LOG, INBOX_MESSAGES, JOBS, STAGE_EVENTS, Table


def replay_requests(
    store: Store, log: DataFrame, patch_all_fields: bool = False
) -> None:
    """Apply unprocessed patches, bulk actions, stage transitions, corrections and inbox decisions in ``seq`` order.

    Jobs, the stage log, the inbox and the request ledgers are updated in a single commit. The ledgers are shared
    with the plans that process a single request type, so no request is applied twice. Corrections apply only to
    original events, not to events appended by requests. With ``patch_all_fields``, a patch may also set the
    employer, description, deadline, outcome and tailored text fields. Only the jobs, events and messages affected
    by the new requests are read.
    """
    patchable = (
        job_updates.ALL_PATCH_FIELDS if patch_all_fields else job_updates.PATCH_FIELDS
    )
    validated = _validate_new_requests(store, log, patchable)

    decided_messages = build_decided_messages(store, validated[REVIEW_REQUESTS])
    approvals = inbox.approval_moves(decided_messages)
    transitions = (
        validated[STAGE_REQUESTS]
        .filter("verdict = 'ok'")
        .select(*approvals.columns)
        .union(approvals)
    )
    corrections = validated[CORRECTION_REQUESTS].filter("verdict = 'ok'")
    target_events = store.read_matching(
        STAGE_EVENTS, select_columns(corrections, id="target_id"), ["id"]
    )
    application_ids = _union_job_ids(
        transitions, select_columns(target_events, job_id="application_id")
    )
    events = read_pruned_by_keys(
        store, STAGE_EVENTS, application_ids, application_id="job_id"
    )
    timeline = materialize(
        replay.build_timeline(
            transitions, replay.latest_after_corrections(events, corrections), events
        )
    )
    effects = (
        replay.stage_effects(timeline),
        replay.patch_effects(validated[PATCH_REQUESTS], list(patchable)),
        replay.action_effects(validated[ACTION_REQUESTS]),
    )
    changed_jobs = replay.apply_effects(
        read_pruned_by_keys(store, JOBS, _union_job_ids(*effects), id="job_id"),
        *effects,
    )

    sync_runs = increment_run_counters(store, inbox.count_decisions(decided_messages))
    stage_corrections(store, target_events, corrections)
    store.commit(
        upsert={
            JOBS: changed_jobs,
            INBOX_MESSAGES: decided_messages,
            SYNC_RUNS: sync_runs,
        },
        append=validated | {STAGE_EVENTS: replay.appended_events(timeline)},
    )


def _validate_new_requests(
    store: Store, log: DataFrame, patchable: job_updates.PatchFields
) -> dict[Table, DataFrame]:
    """Return new requests with verdicts, keyed by ledger. Request types are independent and validated concurrently."""
    validators = {
        PATCH_REQUESTS: partial(new_patches, patchable=patchable),
        ACTION_REQUESTS: new_actions,
        STAGE_REQUESTS: new_stage_requests,
        CORRECTION_REQUESTS: _validate_new_corrections,
        REVIEW_REQUESTS: new_decisions,
    }
    return dict(
        zip(
            validators,
            run_concurrently(
                store.spark,
                [partial(validator, store, log) for validator in validators.values()],
            ),
        )
    )


def _validate_new_corrections(store: Store, log: DataFrame) -> DataFrame:
    pending = get_unprocessed_requests(
        store, CORRECTION_REQUESTS, log, "stage_edit", "stage_delete"
    )
    original_events = read_pruned_by_keys(
        store, STAGE_EVENTS, pending, id="target_id"
    ).filter("request_seq IS NULL")
    return materialize(stage_log.validate_corrections(pending, original_events))


def _union_job_ids(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select("job_id") for df in dfs])


def request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged requests in arrival order and return each job with its event count and latest stage."""
    store = Store.sandbox(spark, data_dir)
    replay_requests(store, store.read(APP_LOG))
    agg_exprs = to_aliased_columns(
        count="count(*)", latest="max(struct(occurred_at, request_seq, id, to_stage))"
    )
    event_stats = (
        store.read(STAGE_EVENTS)
        .withColumnRenamed("application_id", "job_id")
        .groupBy("job_id")
        .agg(*agg_exprs)
    )
    return select_columns(
        store.read(JOBS)
        .withColumnRenamed("id", "job_id")
        .join(event_stats, "job_id", "left"),
        "job_id title location salary suitability_score status outcome closed_at applied_at",
        events="coalesce(count, 0)",
        latest_stage="latest.to_stage",
    )

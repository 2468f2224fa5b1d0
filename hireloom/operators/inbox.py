"""Merge fetched emails into the inbox table and apply user decisions to messages pending review.

Fetches and decisions apply in arrival order. Only the first or last event for a message matters, so each
rule is a per-message aggregation, regardless of how often the message recurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hireloom.functions.numbers import nan_to_null
from hireloom.functions.payloads import fields, is_absent_or_null, parse_payload
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    literal,
    map_lookup,
    to_aliased_columns,
    is_in,
    only,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    non_blank,
    non_empty,
    deterministic_uuid,
    trim_whitespace,
)
from hireloom.functions.times import floor_div
from hireloom.operators.grouping import join_null_safe, top_per_group
from hireloom.operators.mail import outcome_for_target, stage_for_target
from hireloom.vocabulary import STAGE_TARGETS

ACCOUNT_KEY = ["provider", "account_key"]
MESSAGE_KEY = [*ACCOUNT_KEY, "external_message_id"]
RUN_KEY = [*ACCOUNT_KEY, "sync_run_id"]

# Inbox columns set by a fetch: the envelope comes from the email, the routing from the classifier response.
_ENVELOPE = {
    **{
        column: column
        for column in (
            "sync_run_id",
            "from_address",
            "sender_name",
            "subject",
            "received_at",
        )
    },
    "snippet": "coalesce(snippet, '')",
}
_ROUTING = {
    "matched_job_id": "matched_job_id",
    "match_confidence": "match_confidence",
    "message_type": "message_type",
    "classification_label": "stage_target",
    "relevance_llm_score": "double(match_confidence)",
    "stage_event_payload": "to_json(named_struct('suggestedStageTarget', stage_target))",
}


def as_arrivals(routed_fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Project fetches with headers and routing to the columns the inbox needs."""
    return select_columns(
        routed_fetches,
        *MESSAGE_KEY,
        "seq sync_run_id fetched_at processing_status router",
        *extra_columns,
        is_routed="router IS NOT NULL",
        envelope=struct_of(**_ENVELOPE),
        routing=struct_of(**_ROUTING),
    )


def _merge_with_stored(message_updates: DataFrame, inbox: DataFrame) -> DataFrame:
    """Left join the stored rows, generate ids for new messages and apply the latest fetched envelope."""
    return with_columns(
        message_updates.join(inbox, MESSAGE_KEY, "left"),
        is_new="id IS NULL",
        id=f"coalesce(id, {deterministic_uuid(*MESSAGE_KEY)})",
        **{column: f"envelope.{column}" for column in _ENVELOPE},
    ).drop("envelope")


def sync_messages(arrivals: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return the inbox rows inserted or updated by a sync. Each message is classified only once.

    A new message takes its routing, ``seq``, ``router``, ``logged_at`` and ``announced_at`` from its first
    fetch with a classifier response. New messages without any response are not stored.
    """
    insert_struct = "struct(seq, fetched_at, processing_status, routing, router, envelope.received_at)"
    message_updates = arrivals.groupBy(*MESSAGE_KEY).agg(
        *to_aliased_columns(
            first=f"min_by({insert_struct}, seq) FILTER (WHERE is_routed)",
            envelope="max_by(envelope, seq)",
        )
    )
    return with_columns(
        _merge_with_stored(message_updates, inbox).filter(
            "NOT is_new OR first IS NOT NULL"
        ),
        **{
            column: f"if(is_new, first.routing.{column}, {column})"
            for column in _ROUTING
        },
        processing_status="if(is_new, first.processing_status, processing_status)",
        seq="if(is_new, first.seq, NULL)",
        router="first.router",
        logged_at="first.fetched_at",
        announced_at="first.received_at",
    ).drop("first")


def auto_link_moves(synced_messages: DataFrame) -> DataFrame:
    """Return the stage transitions for messages that ``sync_messages`` inserted as auto-linked."""
    auto_linked = synced_messages.filter("is_new AND processing_status = 'auto_linked'")
    return _to_stage_moves(
        with_columns(
            auto_linked, stage_target="classification_label", received_at="announced_at"
        ),
        "auto_linked",
    )


def _to_stage_moves(linked_messages: DataFrame, link_type: str) -> DataFrame:
    """Convert linked messages to job stage transitions, timestamped when the email was received."""
    title = "if(stage_target = 'applied', 'Email received', 'Logged from email: ' || stage_target)"
    reason_code = f"coalesce({outcome_for_target('stage_target')}, 'post_application_{link_type}')"
    metadata = struct_of(
        actor="'system'",
        eventType="'status_update'",
        eventLabel=title,
        reasonCode=reason_code,
    )
    return select_columns(
        linked_messages.filter("stage_target != 'no_change'"),
        "seq logged_at",
        job_id="matched_job_id",
        event_id=deterministic_uuid("'mail'", "id"),
        occurred_at=floor_div("received_at", 1000),
        to_stage=stage_for_target("stage_target"),
        outcome=outcome_for_target("stage_target"),
        title=title,
        group_id="string(NULL)",
        metadata=f"to_json({metadata})",
        request_seq="bigint(NULL)",
        is_note="false",
    )


def compute_run_counters(arrivals: DataFrame, synced_messages: DataFrame) -> DataFrame:
    """Count ``is_relevant`` fetches per sync run: discovered, classified, relevant, matched and errored."""
    messages = select_columns(
        synced_messages,
        *MESSAGE_KEY,
        "is_new",
        inserted_seq="seq",
        is_kept="processing_status != 'ignored'",
        is_matched="matched_job_id IS NOT NULL",
    )
    fetches = select_columns(
        arrivals, *MESSAGE_KEY, "seq sync_run_id fetched_at is_relevant"
    )
    flagged_fetches = with_columns(
        join_null_safe(fetches, messages, MESSAGE_KEY),
        is_stored="(NOT is_new OR inserted_seq <= seq) IS TRUE",
    )
    return flagged_fetches.groupBy(*RUN_KEY).agg(
        *to_aliased_columns(
            started_at="min(fetched_at)",
            discovered="count_if(is_relevant)",
            classified="count_if(is_relevant AND is_stored)",
            relevant="count_if(is_relevant AND is_stored AND is_kept)",
            matched="count_if(is_relevant AND is_stored AND is_matched)",
            errored="count_if(is_relevant AND NOT is_stored)",
        )
    )


def reroute_messages(arrivals: DataFrame, inbox: DataFrame) -> DataFrame:
    """Upsert routed fetches, overwriting each message's routing, and return the affected inbox rows.

    The status is updated only while it is ``pending_user``; any other status is final. ``auto_link_seq``
    identifies the fetch that set it to ``auto_linked``, and ``upserts`` counts the fetches.
    """
    message_updates = arrivals.groupBy(*MESSAGE_KEY).agg(
        *to_aliased_columns(
            upserts="count(*)",
            decision="min(struct(seq, processing_status)) FILTER (WHERE processing_status != 'pending_user')",
            routing="max_by(routing, seq)",
            envelope="max_by(envelope, seq)",
        )
    )
    is_undecided = "(is_new OR processing_status = 'pending_user')"
    return with_columns(
        _merge_with_stored(message_updates, inbox),
        **{column: f"routing.{column}" for column in _ROUTING},
        processing_status=f"if({is_undecided}, coalesce(decision.processing_status, 'pending_user'), processing_status)",
        auto_link_seq=f"if({is_undecided} AND decision.processing_status = 'auto_linked', decision.seq, NULL)",
    ).drop("decision", "routing")


# Default stage target by message type, used when a message has no suggested target.
_TYPE_TARGETS = {
    "interview": "technical_interview",
    "offer": "offer",
    "rejection": "rejected",
    "update": "recruiter_screen",
}
_SUGGESTED_STAGE_TARGET = f"string({parse_payload('stage_event_payload', fields('suggestedStageTarget'))}.suggestedStageTarget)"
STAGE_TARGET = f"""coalesce({only(_SUGGESTED_STAGE_TARGET, STAGE_TARGETS)}, {only("classification_label", STAGE_TARGETS)},
    {map_lookup("message_type", _TYPE_TARGETS, "no_change")})"""
_IS_DECISION = "verdict IN ('approved', 'denied')"


def check_review_requests(
    requests: DataFrame, inbox: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` to each ``inbox_approve`` and ``inbox_deny`` request, ignoring earlier requests."""
    parsed_requests = with_columns_no_pushdown(
        requests, body=parse_payload("payload", fields("jobId stageTarget"))
    )
    validated_requests = with_columns(
        parsed_requests,
        is_valid=f"""body IS NOT NULL
            AND ({is_absent_or_null("body.stageTarget")} OR {is_in("string(body.stageTarget)", STAGE_TARGETS)})""",
        job_id="string(body.jobId)",
        stage_target="string(body.stageTarget)",
    ).drop("body")
    inbox_columns = "processing_status matched_job_id received_at stage_event_payload classification_label message_type"
    resolved_requests = with_columns(
        join_null_safe(
            validated_requests,
            select_columns(inbox, inbox_columns, target_id="id"),
            ["target_id"],
        ),
        job_id="coalesce(job_id, matched_job_id)",
        stage_target=f"coalesce(stage_target, {STAGE_TARGET})",
    )
    verdict_conditions = {
        "invalid": "NOT is_valid",
        "not_found": "processing_status IS NULL",
        "conflict": "processing_status != 'pending_user'",
        "denied": "name = 'inbox_deny'",
        "no_job": "job_id IS NULL",
        "job_not_found": "is_job IS NULL",
    }
    return select_columns(
        join_null_safe(
            resolved_requests,
            select_columns(jobs, job_id="id", is_job="true"),
            ["job_id"],
        ),
        "seq logged_at name target_id payload job_id stage_target received_at",
        verdict=case_when(verdict_conditions, "approved"),
    )


def get_referenced_job_ids(requests: DataFrame, inbox: DataFrame) -> DataFrame:
    """Return every ``job_id`` that ``check_review_requests`` may look up, from the requests or their messages."""
    requested_job_ids = select_columns(
        requests, job_id=f"string({parse_payload('payload', fields('jobId'))}.jobId)"
    )
    messages = join_null_safe(
        inbox, select_columns(requests, id="target_id").distinct(), ["id"], "left_semi"
    )
    return requested_job_ids.union(messages.select("matched_job_id")).dropna()


def resolve_conflicts(checked_requests: DataFrame) -> DataFrame:
    """Keep the first decision for each message and mark later valid requests as conflicts."""
    first_decisions = (
        checked_requests.filter(_IS_DECISION)
        .groupBy("target_id")
        .agg(*to_aliased_columns(decided_seq="min(seq)"))
    )
    verdict = "if(seq > decided_seq AND verdict != 'invalid', 'conflict', verdict)"
    return with_columns(
        join_null_safe(checked_requests, first_decisions, ["target_id"]),
        verdict=verdict,
    ).drop("decided_seq")


def approve_all(inbox: DataFrame, jobs: DataFrame, decided_at: str) -> DataFrame:
    """Return a decision for every pending message: approved if its suggested job exists, otherwise skipped.

    Decisions use the columns of ``check_review_requests``. They are sequenced by received time, so the
    latest email for a job takes precedence.
    """
    pending_messages = select_columns(
        inbox.filter("processing_status = 'pending_user'"),
        *ACCOUNT_KEY,
        "received_at",
        seq="struct(received_at, id)",
        logged_at=f"timestamp({literal(decided_at)})",
        target_id="id",
        job_id="matched_job_id",
        stage_target=STAGE_TARGET,
    )
    decisions = join_null_safe(
        pending_messages,
        select_columns(jobs, job_id="id", verdict="'approved'"),
        ["job_id"],
    )
    return decisions.fillna("skipped", ["verdict"])


def summarize_approvals(decisions: DataFrame) -> DataFrame:
    """Count ``approve_all`` results per account. Skipped means no suggested job; failed means it no longer exists."""
    return decisions.groupBy(*ACCOUNT_KEY).agg(
        *to_aliased_columns(
            decided_at="max(logged_at)",
            requested="count(*)",
            succeeded="count_if(verdict = 'approved')",
            failed="count_if(verdict != 'approved' AND job_id IS NOT NULL)",
            skipped="count_if(job_id IS NULL)",
        )
    )


def apply_decisions(inbox: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the updated inbox rows for approved and denied messages, with their decision columns."""
    effective_decisions = select_columns(
        decisions.filter(_IS_DECISION),
        "seq logged_at verdict job_id stage_target",
        id="target_id",
    )
    return with_columns(
        inbox.join(effective_decisions, "id"),
        processing_status="if(verdict = 'approved', 'manual_linked', 'ignored')",
        matched_job_id="if(verdict = 'approved', job_id, NULL)",
        decided_at="unix_millis(logged_at)",
    ).drop("job_id")


def approval_moves(decided_messages: DataFrame) -> DataFrame:
    """Return the stage transitions for the approved messages from ``apply_decisions``."""
    return _to_stage_moves(
        decided_messages.filter("verdict = 'approved'"), "manual_linked"
    )


def count_decisions(decided_messages: DataFrame) -> DataFrame:
    """Count approvals and denials per sync run."""
    counts = to_aliased_columns(
        approved="count_if(verdict = 'approved')", denied="count_if(verdict = 'denied')"
    )
    return (
        decided_messages.filter("sync_run_id IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(*counts)
    )


def get_latest_messages(
    messages: DataFrame, jobs: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest messages per account or sync run, labelled with their sender and suggested job."""
    latest_messages = top_per_group(
        messages, group_keys, ["received_at DESC", "id"], limit
    )
    job_lookup = select_columns(
        jobs, "employer title", matched_job_id="id", job_id="id"
    )
    display_name = f"substring_index({trim_whitespace('from_address')}, '<', 1)"
    sender_candidates = ", ".join(
        map(non_blank, ["sender_name", display_name, "from_address"])
    )
    job_label = non_empty(
        f"concat_ws(' - ', {non_blank('employer')}, {non_blank('title')})"
    )
    return select_columns(
        with_columns(
            join_null_safe(latest_messages, job_lookup, ["matched_job_id"]),
            message_id="id",
        ),
        "message_id",
        *group_keys,
        "rank received_at subject",
        sender_label=f"coalesce({sender_candidates}, 'Unknown sender')",
        job_id="job_id",
        job_label=f"coalesce({job_label}, job_id)",
    )


def backfill_labels(inbox: DataFrame) -> DataFrame:
    """Return the rows that predate routing, with confidence, type and status backfilled from legacy columns."""
    label = "lower(classification_label)"
    type_conditions = {
        "interview": f"contains({label}, 'interview')",
        "offer": f"contains({label}, 'offer')",
        "rejection": f"contains({label}, 'reject')",
        "other": f"{label} IN ('false positive', 'did not apply - inbound request')",
    }
    status_mapping = {
        "approved": "manual_linked",
        "pending_review": "pending_user",
        "no_reliable_match": "pending_user",
    }
    return with_columns(
        inbox.filter("review_status IS NOT NULL"),
        match_confidence=f"coalesce(match_confidence, try_cast(round({nan_to_null('relevance_llm_score')}) AS INT), 0)",
        message_type=case_when(type_conditions, "update"),
        processing_status=map_lookup("review_status", status_mapping, "ignored"),
    )

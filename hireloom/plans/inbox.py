"""Syncing mail into the inbox and linking it to applications."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.functions.times import floor_div
from hireloom.operators import inbox as ops
from hireloom.operators import mail
from hireloom.operators.grouping import has_large_group, with_row_number
from hireloom.operators.mail import Classifier, RelevanceFilter
from hireloom.operators.mail_layout import render_html_bodies
from hireloom.plans.ledger import ledger, get_unprocessed_requests
from hireloom.plans.stages import commit_transitions
from hireloom.session import materialize, ensure_parallelism
from hireloom.sources.layout import Layout
from hireloom.sources.partitions import read_pruned_by_keys
from hireloom.sources.store import Changes, Store
from hireloom.sources.tables import APP_LOG, INBOX_MESSAGES, JOBS, MAIL_FETCHES, Table

_RUN_COUNTERS = (
    "discovered",
    "classified",
    "relevant",
    "matched",
    "errored",
    "approved",
    "denied",
)

SYNC_RUNS = Table(
    "sync_runs",
    "provider STRING, account_key STRING, sync_run_id STRING, status STRING, started_at TIMESTAMP, "
    + ", ".join(f"{counter} BIGINT" for counter in _RUN_COUNTERS),
    key=tuple(ops.RUN_KEY),
    layout=Layout(("sync_run_id",)),
)
SYNCED_FETCHES = Table("synced_fetches", "seq BIGINT", layout=Layout(("seq",)))
REVIEW_REQUESTS = ledger("inbox_review_requests")
BULK_APPROVALS = Table(
    "inbox_bulk_approvals",
    """provider STRING, account_key STRING, decided_at TIMESTAMP, requested BIGINT, succeeded BIGINT,
    failed BIGINT, skipped BIGINT""",
)


def sync_inbox(
    store: Store,
    fetches: DataFrame,
    relevance: RelevanceFilter = RelevanceFilter(),
    classifier: Classifier | None = None,
) -> DataFrame:
    """Upsert new, relevant fetches into the inbox, apply stage transitions for confident matches, and record each run.

    If given, ``classifier`` overrides the classifier replies in the fetches. A fetch without a reply is counted but
    otherwise ignored. Only messages and jobs referenced by the fetches are read, except that a classifier needs all
    jobs as candidates. Returns the upserted messages.
    """
    new_fetches = fetches.join(
        store.read_matching(SYNCED_FETCHES, fetches, ["seq"]), "seq", "left_anti"
    )
    messages = with_columns(
        mail.with_headers(new_fetches), is_relevant=relevance.condition()
    )
    if classifier is None:
        jobs = read_pruned_by_keys(store, JOBS, new_fetches, id="router.job_id")
    else:
        jobs = store.read(JOBS)
        messages = mail.apply_classifier(
            classifier, messages, jobs, wanted="is_relevant"
        )
    incoming = materialize(
        ops.as_arrivals(mail.with_route(messages, jobs), "is_relevant")
    )
    relevant = incoming.filter("is_relevant")
    existing = read_pruned_by_keys(
        store, INBOX_MESSAGES, relevant, external_message_id="external_message_id"
    )
    synced = materialize(ops.sync_messages(relevant, existing))
    runs = increment_run_counters(store, ops.compute_run_counters(incoming, synced))
    commit_transitions(
        store,
        ops.auto_link_moves(synced),
        append={SYNCED_FETCHES: incoming},
        upsert={INBOX_MESSAGES: synced, SYNC_RUNS: runs},
    )
    return synced


def increment_run_counters(store: Store, increments: DataFrame) -> DataFrame:
    """Return a record for each run in ``increments``, with the increments added to its stored counters."""
    existing = with_columns(
        store.read_matching(SYNC_RUNS, increments, ["sync_run_id"]), is_stored="true"
    )
    sum_exprs = {counter: f"coalesce(sum({counter}), 0)" for counter in _RUN_COUNTERS}
    runs = existing.unionByName(increments, allowMissingColumns=True).groupBy(
        *ops.RUN_KEY
    )
    totals = runs.agg(
        *to_aliased_columns(
            is_touched="bool_or(is_stored IS NULL)",
            started_at="min(started_at)",
            **sum_exprs,
        )
    )
    return with_columns(totals.filter("is_touched"), status="'completed'")


def new_decisions(store: Store, log: DataFrame) -> DataFrame:
    """Return unprocessed approvals and denials with their verdicts, reading only the referenced messages and jobs."""
    requests = get_unprocessed_requests(
        store, REVIEW_REQUESTS, log, "inbox_approve", "inbox_deny"
    )
    messages = read_pruned_by_keys(store, INBOX_MESSAGES, requests, id="target_id")
    jobs = read_pruned_by_keys(
        store, JOBS, ops.get_referenced_job_ids(requests, messages), id="job_id"
    )
    return ops.resolve_conflicts(
        materialize(ops.check_review_requests(requests, messages, jobs))
    )


def build_decided_messages(store: Store, decisions: DataFrame) -> DataFrame:
    """Build the rows to upsert for the messages approved or denied in ``decisions``."""
    return materialize(
        ops.apply_decisions(
            read_pruned_by_keys(store, INBOX_MESSAGES, decisions, id="target_id"),
            decisions,
        )
    )


def _commit_decisions(store: Store, decisions: DataFrame, append: Changes) -> None:
    reviewed = build_decided_messages(store, decisions)
    runs = increment_run_counters(store, ops.count_decisions(reviewed))
    commit_transitions(
        store,
        ops.approval_moves(reviewed),
        append,
        upsert={INBOX_MESSAGES: reviewed, SYNC_RUNS: runs},
    )


def review_inbox(store: Store, log: DataFrame) -> DataFrame:
    """Apply the log's new approvals and denials of pending mail and return each with its verdict."""
    decisions = new_decisions(store, log)
    _commit_decisions(store, decisions, append={REVIEW_REQUESTS: decisions})
    return decisions


def approve_pending(store: Store, decided_at: datetime | None = None) -> DataFrame:
    """Approve all pending mail that has a suggested job, record a summary per account, and return the decisions."""
    decided_at_iso = (decided_at or datetime.now(UTC)).isoformat()
    decisions = materialize(
        ops.approve_all(store.read(INBOX_MESSAGES), store.read(JOBS), decided_at_iso)
    )
    _commit_decisions(
        store, decisions, append={BULK_APPROVALS: ops.summarize_approvals(decisions)}
    )
    return decisions


def backfill_inbox_labels(store: Store) -> DataFrame:
    """Backfill routing columns for legacy rows that predate routing, and return those rows.

    The backfill runs only once per store, because rerunning it would overwrite later user decisions.
    """
    if not store.mark("inbox is routed"):
        store.set_mark("inbox is routed", True)
        store.commit(
            upsert={INBOX_MESSAGES: ops.backfill_labels(store.read(INBOX_MESSAGES))}
        )
    return store.read(INBOX_MESSAGES).filter("review_status IS NOT NULL")


def mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sender, subject and received time of each fetched message."""
    parsed = mail.with_headers(MAIL_FETCHES.read(spark, data_dir))
    return select_columns(
        parsed, "seq sender_name from_address from_domain subject received_at"
    )


def mail_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's MIME tree to text, preferring plain-text alternatives and deduplicating chunks."""
    return select_columns(
        mail.with_body(ensure_parallelism(MAIL_FETCHES.read(spark, data_dir))),
        "seq body chunks",
    )


def mail_classifier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mail classifier's input (From, Subject, Date and body), truncated to its size limit."""
    return select_columns(
        mail.with_body(ensure_parallelism(MAIL_FETCHES.read(spark, data_dir))),
        "seq classifier_input",
    )


def mail_html_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render HTML mail as formatted plain text, wrapped at 130 columns, without images, scripts or link targets."""
    return render_html_bodies(ensure_parallelism(MAIL_FETCHES.read(spark, data_dir)))


def mail_relevance_filter(
    spark: SparkSession, data_dir: str, relevance: RelevanceFilter = RelevanceFilter()
) -> DataFrame:
    """Return recent messages whose subject or sender suggests recruitment mail."""
    relevant = mail.with_headers(MAIL_FETCHES.read(spark, data_dir)).filter(
        relevance.condition()
    )
    return select_columns(relevant, "seq from_address subject received_at")


def mail_route_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing decision for each classified message: auto-linked, pending review or ignored."""
    routed = mail.with_route(
        MAIL_FETCHES.read(spark, data_dir).filter("router IS NOT NULL"),
        JOBS.read(spark, data_dir),
    )
    return select_columns(
        routed,
        "seq match_confidence processing_status matched_job_id stage_target message_type to_stage outcome",
    )


def inbox_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the full inbox; ``event_stage`` is the stage logged for a newly auto-linked message."""
    store = Store.sandbox(spark, data_dir)
    inserted = select_columns(
        sync_inbox(store, MAIL_FETCHES.read(spark, data_dir)).filter("is_new"),
        "id is_new",
        event_stage=f"if(processing_status = 'auto_linked', {mail.stage_for_target('classification_label')}, NULL)",
    )
    return select_columns(
        store.read(INBOX_MESSAGES)
        .join(inserted, "id", "left")
        .fillna(False, ["is_new"]),
        *ops.MESSAGE_KEY,
        "sync_run_id from_address subject received_at processing_status matched_job_id match_confidence",
        "message_type is_new event_stage",
    )


def inbox_run_counters(
    spark: SparkSession, data_dir: str, relevance: RelevanceFilter = RelevanceFilter()
) -> DataFrame:
    """Compute the counters for each sync run; ``recency`` 1 is an account's latest run."""
    parsed = with_columns(
        mail.with_headers(MAIL_FETCHES.read(spark, data_dir)),
        is_relevant=relevance.condition(),
    )
    incoming = materialize(
        ops.as_arrivals(
            mail.with_route(parsed, JOBS.read(spark, data_dir)), "is_relevant"
        )
    )
    synced = ops.sync_messages(
        incoming.filter("is_relevant"), INBOX_MESSAGES.read(spark, data_dir)
    )
    is_skewed = has_large_group(incoming, ops.ACCOUNT_KEY)
    newest_first = ["started_at DESC", "sync_run_id"]
    runs = with_row_number(
        ops.compute_run_counters(incoming, synced),
        ops.ACCOUNT_KEY,
        newest_first,
        "recency",
        is_skewed,
    )
    return with_columns(runs, recency="int(recency)")


def inbox_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each approval or denial of pending mail, with any stage event logged on approval."""
    decisions = review_inbox(
        Store.sandbox(spark, data_dir), APP_LOG.read(spark, data_dir)
    )
    return select_columns(
        decisions,
        "seq",
        message_id="target_id",
        result="verdict",
        job_id="if(verdict = 'approved', job_id, NULL)",
        stage_target="if(verdict = 'approved', stage_target, NULL)",
        event_at=_if_event_logged(floor_div("received_at", 1000)),
    )


def inbox_bulk_approve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve all pending mail that has a suggested job, and return the decisions with their stage events."""
    return select_columns(
        approve_pending(Store.sandbox(spark, data_dir)),
        message_id="target_id",
        result="verdict",
        job_id="if(verdict = 'approved', job_id, NULL)",
        stage_target="stage_target",
        to_stage=_if_event_logged(mail.stage_for_target("stage_target")),
        outcome=_if_event_logged(mail.outcome_for_target("stage_target")),
        occurred_at=_if_event_logged(floor_div("received_at", 1000)),
    )


def _if_event_logged(expr: str) -> str:
    return f"if(verdict = 'approved' AND stage_target != 'no_change', {expr}, NULL)"


def inbox_pending_queue(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Return each account's latest messages pending review, with sender and suggested application."""
    pending = INBOX_MESSAGES.read(spark, data_dir).filter(
        "processing_status = 'pending_user'"
    )
    return ops.get_latest_messages(
        pending, JOBS.read(spark, data_dir), ops.ACCOUNT_KEY, size
    )


def inbox_run_messages(
    spark: SparkSession, data_dir: str, size: int = 300
) -> DataFrame:
    """Return the latest messages ingested by each sync run, with sender and linked application."""
    synced = INBOX_MESSAGES.read(spark, data_dir).filter("sync_run_id IS NOT NULL")
    return ops.get_latest_messages(
        synced, JOBS.read(spark, data_dir), ops.RUN_KEY, size
    )


def inbox_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy inbox rows backfilled with the confidence, message type and processing status needed for routing."""
    backfilled = with_columns(
        backfill_inbox_labels(Store.sandbox(spark, data_dir)), message_id="id"
    )
    return select_columns(
        backfilled, "message_id match_confidence message_type processing_status"
    )

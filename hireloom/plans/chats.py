"""Reading, answering and repairing branching assistant conversations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators import chat_replies
from hireloom.operators import chats as ops
from hireloom.operators.chat_replies import Model
from hireloom.session import repartition_for_compute, materialize
from hireloom.sources.store import Store
from hireloom.sources.tables import CHAT_MESSAGES, JOB_PROFILES, JOBS, PROFILES


def upgrade_conversations(store: Store) -> None:
    """Migrate linear conversations to trees by rewriting the message table. Runs only once per store."""
    if store.mark("conversations are trees"):
        return
    messages = store.read(CHAT_MESSAGES)
    links = ops.backfill_tree_links(messages).drop("thread_id")
    store.set_mark("conversations are trees", True)
    store.commit(
        replace={
            CHAT_MESSAGES: messages.drop("parent_message_id", "active_child_id").join(
                links, "id"
            )
        }
    )


def repair_model_runs(store: Store) -> DataFrame:
    """Mark all but the latest running model run per thread as failed, and return all previously running runs."""
    runs = materialize(ops.repair_runs(store.read(CHAT_MESSAGES)))
    store.commit(upsert={CHAT_MESSAGES: runs.filter("repaired")})
    return runs


def answer_conversations(
    store: Store, model: Model | None = None, answered_at: datetime | None = None
) -> DataFrame:
    """Build a request for each conversation awaiting a reply and, if ``model`` is given, upsert its replies.

    Each reply becomes its prompt's active child. A failed call is stored as a failed reply, which the next run retries
    as a new version. Reply ids are derived deterministically from the preceding message, which prevents duplicates.
    Returns the requests.
    """
    messages = store.read(CHAT_MESSAGES)
    requests = chat_replies.build_reply_requests(
        messages, *map(store.read, (JOBS, JOB_PROFILES, PROFILES))
    )
    if model is None:
        return requests
    requests = materialize(requests)
    pending = requests.filter("result = 'ready'").join(
        select_columns(messages, reply_id="id"), "reply_id", "left_anti"
    )
    responses = model(
        repartition_for_compute(chat_replies.with_model_messages(pending, messages))
    )
    now = format_iso_timestamp(
        f"timestamp({literal((answered_at or datetime.now(UTC)).isoformat())})"
    )
    replies = materialize(chat_replies.as_replies(responses, now))

    active_children = replies.groupBy("parent_message_id").agg(
        *to_aliased_columns(child="max(id)")
    )
    prompts = materialize(
        messages.join(
            select_columns(active_children, "child", id="parent_message_id"), "id"
        )
    )
    replies_with_title = replies.join(
        select_columns(prompts, "thread_title", parent_message_id="id"),
        "parent_message_id",
    )
    upserts = with_columns(prompts, active_child_id="child").unionByName(
        replies_with_title, allowMissingColumns=True
    )
    store.commit(upsert={CHAT_MESSAGES: upserts})
    return requests


def chat_reply_requests(
    spark: SparkSession, data_dir: str, with_messages: bool = False
) -> DataFrame:
    """Return the model request, or why it is not ready, for each conversation ending unanswered or in a failed reply.

    If ``with_messages`` is set, return only ready requests, each with the ordered ``messages`` to send to the model.
    """
    store = Store.view(spark, data_dir)
    requests = answer_conversations(store)
    columns = "thread_id job_id prompt_id result version history_ids description profile_summary skills language"
    if not with_messages:
        return select_columns(requests, columns)
    ready_requests = materialize(requests.filter("result = 'ready'"))
    return select_columns(
        chat_replies.with_model_messages(ready_requests, store.read(CHAT_MESSAGES)),
        columns,
        "messages",
    )


def chat_active_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible path through each conversation tree, flagging the messages sent as model context."""
    path = ops.with_context_flag(
        ops.get_visible_path(CHAT_MESSAGES.read(spark, data_dir))
    )
    return select_columns(
        with_columns(path, message_id="id"), "message_id thread_id step role in_context"
    )


def chat_transcript(
    spark: SparkSession, data_dir: str, page_size: int = 200
) -> DataFrame:
    """Return all messages of each conversation, paginated in chronological order."""
    return ops.paginate_transcript(CHAT_MESSAGES.read(spark, data_dir), page_size)


def chat_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its full chain of ancestors, root first."""
    return ops.get_ancestors(CHAT_MESSAGES.read(spark, data_dir))


def chat_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternative versions at each fork on a conversation's visible path."""
    messages = CHAT_MESSAGES.read(spark, data_dir)
    return ops.find_forks(messages, ops.get_visible_path(messages))


def chat_tree_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parent and active child ids after migrating legacy linear conversations to trees."""
    store = Store.sandbox(spark, data_dir)
    upgrade_conversations(store)
    return store.read(CHAT_MESSAGES).selectExpr(
        "id AS message_id", "thread_id", "parent_message_id", "active_child_id"
    )


def chat_prompt_of_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user message that prompted each assistant reply."""
    return ops.find_reply_prompts(CHAT_MESSAGES.read(spark, data_dir))


def chat_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's label, size, estimated token usage, latest reply and recency within its job."""
    return ops.summarize_threads(
        CHAT_MESSAGES.read(spark, data_dir), JOBS.read(spark, data_dir)
    )


def chat_run_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previously running model runs after a repair that leaves at most one running per thread."""
    runs = with_columns(
        repair_model_runs(Store.sandbox(spark, data_dir)), message_id="id"
    )
    return select_columns(
        runs, "message_id thread_id run_status run_error_code repaired"
    )

"""Branching assistant conversations.

Editing a prompt or retrying a reply adds a sibling, so a thread is a tree and the user sees one path
through it. Messages are ordered by ``(created_at, id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.sql import (
    with_columns,
    case_when,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import non_blank
from hireloom.operators.grouping import (
    join_null_safe,
    first_per_group,
    has_large_group,
    order_groups,
    with_row_number,
    top_per_group,
)
from hireloom.operators.trees import (
    with_nearest_marked_ancestors,
    compute_rooted_depths,
    with_ancestry,
)
from hireloom.session import materialize

_ORDER = ["created_at", "id"]
# Sorting by this key keeps replies close to their parents.
_THREAD_TIME_KEY = ["thread_id", "created_at"]
_PATH_COLUMNS = "id thread_id parent_message_id role status created_at"
_IS_USABLE = "role IN ('user', 'assistant') AND status != 'failed'"


def get_visible_path(messages: DataFrame) -> DataFrame:
    """Return the messages visible to the user, with their 1-based ``step`` in the thread.

    Each fork follows the active child, falling back to the latest; the root is selected the same way.
    A thread without a root returns all its messages in order.
    """
    active_children = materialize(_select_active_children(messages))
    # Scope IDs by thread so that cross-thread parent references do not resolve.
    edges = with_columns(active_children, message_id="id", id=_thread_scoped_key("id"))
    depths = compute_rooted_depths(
        edges, _thread_scoped_key("parent_message_id"), _THREAD_TIME_KEY
    )
    rooted_paths = select_columns(
        with_columns(depths, id="message_id"), _PATH_COLUMNS, step="int(depth)"
    )

    rooted_threads = active_children.filter("parent_message_id IS NULL").select(
        "thread_id"
    )
    rootless = join_null_safe(
        select_columns(messages, _PATH_COLUMNS),
        rooted_threads,
        ["thread_id"],
        "left_anti",
    )
    rootless_ranked = with_row_number(
        rootless, ["thread_id"], _ORDER, split=has_large_group(rootless, ["thread_id"])
    )
    return rooted_paths.union(
        select_columns(rootless_ranked, _PATH_COLUMNS, step="int(rank)")
    )


def _select_active_children(messages: DataFrame) -> DataFrame:
    sibling_keys = ["thread_id", "parent_message_id"]
    active_child_refs = select_columns(
        messages,
        "thread_id",
        parent_message_id="id",
        id="active_child_id",
        is_named="true",
    )
    priority_order = [
        "if(parent_message_id IS NULL, is_active_root, is_named) DESC",
        "created_at DESC",
        "id DESC",
    ]
    return select_columns(
        first_per_group(
            messages.join(active_child_refs, [*sibling_keys, "id"], "left"),
            sibling_keys,
            priority_order,
        ),
        _PATH_COLUMNS,
    )


def _thread_scoped_key(message_id: str) -> str:
    return f"concat(length(thread_id), ':', thread_id, {message_id})"


def with_context_flag(path: DataFrame, size: int = 40) -> DataFrame:
    """Add ``in_context``, flagging each thread's last ``size`` usable messages, which are sent to the model."""
    usable_messages = path.filter(_IS_USABLE)
    context_flags = select_columns(
        top_per_group(usable_messages, ["thread_id"], ["step DESC"], size),
        "id",
        in_context="true",
    )
    return path.join(context_flags, "id", "left").fillna(False, ["in_context"])


def find_forks(messages: DataFrame, path: DataFrame) -> DataFrame:
    """Return ``sibling_ids`` and ``active_index`` for each message from ``get_visible_path`` that has siblings."""
    sibling_keys = ["thread_id", "parent_message_id", "root_role"]
    root_role = "if(parent_message_id IS NULL, role, NULL)"
    visible_messages = with_columns(path, root_role=root_role)
    siblings = (
        join_null_safe(
            with_columns(messages, root_role=root_role),
            visible_messages.select(*sibling_keys),
            sibling_keys,
            "left_semi",
        )
        .groupBy(*sibling_keys)
        .agg(
            *to_aliased_columns(
                sibling_ids="sort_array(collect_list(struct(created_at, id))).id"
            )
        )
        .filter("size(sibling_ids) > 1")
    )
    parents = select_columns(messages, "active_child_id", parent_message_id="id")
    return select_columns(
        join_null_safe(
            join_null_safe(visible_messages, siblings, sibling_keys, "inner"),
            parents,
            ["parent_message_id"],
        ),
        message_id="id",
        thread_id="thread_id",
        sibling_ids="sibling_ids",
        active_index="int(greatest(array_position(sibling_ids, coalesce(active_child_id, id)) - 1, 0))",
    )


def paginate_transcript(messages: DataFrame, page_size: int) -> DataFrame:
    """Return the messages of all branches with their 1-based ``position`` and ``page`` in the thread."""
    turns = select_columns(messages, "id thread_id role status created_at")
    numbered = with_row_number(
        turns, ["thread_id"], _ORDER, "position", has_large_group(turns, ["thread_id"])
    )
    return with_columns(
        numbered, page=f"(position - 1) DIV {int(page_size)} + 1"
    ).withColumnRenamed("id", "message_id")


def get_ancestors(messages: DataFrame) -> DataFrame:
    """Return the path to each message from its topmost ancestor, following parent references across threads."""
    return select_columns(
        with_ancestry(
            select_columns(messages, "id thread_id created_at parent_message_id"),
            "parent_message_id",
            _THREAD_TIME_KEY,
        ),
        message_id="id",
        thread_id="thread_id",
        top_id="path[0]",
        depth="size(path)",
        is_rooted="is_rooted",
        path="path",
    )


def get_recent_context(
    messages: DataFrame, target_ids: DataFrame, size: int
) -> DataFrame:
    """For each ``id`` in ``target_ids``, return the last ``size`` usable messages on its ancestor path as ``history_ids``."""
    with_history = with_nearest_marked_ancestors(
        select_columns(messages, _PATH_COLUMNS),
        "parent_message_id",
        _THREAD_TIME_KEY,
        _IS_USABLE,
        size,
    )
    return select_columns(
        with_history.join(target_ids, "id", "left_semi"), "id", history_ids="marked"
    )


def backfill_tree_links(messages: DataFrame) -> DataFrame:
    """Backfill ``parent_message_id`` and ``active_child_id`` for every message of legacy linear conversations.

    A missing parent is set to the latest strictly earlier message in the thread, a retry becomes a
    sibling of the message it replaces, and each parent points to its latest child.
    """
    nodes = select_columns(
        messages,
        "id thread_id created_at replaces_message_id parent_message_id active_child_id",
    )
    # Messages with the same timestamp share the first one's predecessor.
    predecessor_expr = "if(previous.created_at < created_at, previous.id, NULL)"
    with_predecessors = (
        order_groups(
            nodes, ["thread_id"], _ORDER, has_large_group(nodes, ["thread_id"])
        )
        .last_before("previous", "struct(created_at, id)")
        .last_before("shared_predecessor", predecessor_expr)
        .rows
    )
    parent_expr = f"coalesce(parent_message_id, {predecessor_expr}, shared_predecessor)"
    with_parents = materialize(
        with_columns(with_predecessors, parent_message_id=parent_expr).drop(
            "previous", "shared_predecessor"
        )
    )
    inherited_parents = select_columns(
        with_parents, replaces_message_id="id", inherited="parent_message_id"
    )
    reparented = with_columns(
        join_null_safe(with_parents, inherited_parents, ["replaces_message_id"]),
        parent_message_id="if(replaces_message_id IS NULL, parent_message_id, inherited)",
    )
    latest_children = reparented.groupBy("parent_message_id").agg(
        *to_aliased_columns(newest_child="max(struct(created_at, id)).id")
    )
    return select_columns(
        reparented.join(
            select_columns(latest_children, "newest_child", id="parent_message_id"),
            "id",
            "left",
        ),
        "id thread_id parent_message_id",
        active_child_id="coalesce(newest_child, active_child_id)",
    )


def find_reply_prompts(
    messages: DataFrame, thread_ids: DataFrame | None = None
) -> DataFrame:
    """Find the user prompt for each assistant reply: its parent, or else the thread's nearest preceding user message.

    If given, ``thread_ids`` restricts the replies to those with a matching ``thread_id``.
    """
    turns = select_columns(
        messages.filter("role IN ('user', 'assistant')"),
        "id thread_id role created_at parent_message_id",
    )
    if thread_ids is not None:
        turns = join_null_safe(
            turns, thread_ids.select("thread_id"), ["thread_id"], "left_semi"
        )
    threads = order_groups(
        turns, ["thread_id"], _ORDER, has_large_group(turns, ["thread_id"])
    )
    with_previous_prompt = threads.last_before(
        "earlier_id", "if(role = 'user', id, NULL)"
    ).rows
    prompts = select_columns(
        messages.filter("role = 'user'"), parent_message_id="id", parent_id="id"
    )
    return select_columns(
        join_null_safe(
            with_previous_prompt.filter("role = 'assistant'"),
            prompts,
            ["parent_message_id"],
        ),
        message_id="id",
        thread_id="thread_id",
        prompt_id="coalesce(parent_id, earlier_id)",
        basis=case_when(
            {"parent": "parent_id IS NOT NULL", "earlier": "earlier_id IS NOT NULL"},
            "none",
        ),
    )


def summarize_threads(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each thread's label, message count, estimated tokens, latest reply and recency rank within its job.

    Duplicate labels within a job get a numeric suffix.
    """
    with_tokens = with_columns(messages, tokens="(length(content) + 3) DIV 4")
    threads = with_tokens.groupBy("thread_id").agg(
        *to_aliased_columns(
            job_id="min_by(job_id, struct(created_at, id))",
            thread_title="min_by(thread_title, struct(created_at, id))",
            messages="count(*)",
            user_tokens="sum(if(role = 'user', tokens, 0))",
            assistant_tokens="sum(if(role = 'assistant', tokens, 0))",
            last_message_at="max(created_at)",
            latest_assistant_id="max_by(id, struct(created_at, id)) FILTER (WHERE role = 'assistant')",
        )
    )
    threads_with_jobs = join_null_safe(
        threads,
        select_columns(jobs, job_id="id", job_label="title || ' @ ' || employer"),
        ["job_id"],
        "inner",
    )
    labelled = materialize(
        with_columns(
            threads_with_jobs, label=f"coalesce({non_blank('thread_title')}, job_label)"
        )
    )

    recency_order = ["last_message_at DESC", "thread_id"]
    split = has_large_group(labelled, ["job_id"])
    label_keys = ["job_id", "label"]
    ranked = with_row_number(
        with_row_number(labelled, ["job_id"], recency_order, "rank", split),
        label_keys,
        recency_order,
        "turn",
        split,
    )
    duplicate_labels = (
        labelled.groupBy(*label_keys)
        .agg(*to_aliased_columns(is_shared="count(*) > 1"))
        .filter("is_shared")
    )
    return select_columns(
        with_columns(
            join_null_safe(ranked, duplicate_labels, label_keys),
            label="if(is_shared, label || ' (' || turn || ')', label)",
        ),
        "thread_id job_id label messages user_tokens assistant_tokens last_message_at latest_assistant_id",
        rank="int(rank)",
    )


def repair_runs(messages: DataFrame) -> DataFrame:
    """Return messages with a model run in progress, marking all but the latest per thread as failed and ``repaired``."""
    running = messages.filter("run_status = 'running'")
    latest_runs = first_per_group(
        running, ["thread_id"], ["run_started_at DESC", "id DESC"]
    )
    latest_flags = select_columns(latest_runs, "id", is_newest="true")
    return with_columns(
        running.join(latest_flags, "id", "left"),
        repaired="is_newest IS NULL",
        run_status="if(is_newest, run_status, 'failed')",
        run_error_code="if(is_newest, run_error_code, coalesce(run_error_code, 'CONFLICT'))",
    ).drop("is_newest")

"""Build model requests for chat threads awaiting an assistant reply, and convert the responses to messages.

A *model* takes a DataFrame of requests with a ``messages`` column and adds ``answer``, which is null if the call failed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    to_aliased_columns,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    non_empty,
    deterministic_uuid,
    trim_whitespace,
    truncate_text,
)
from hireloom.operators import chats
from hireloom.operators.grouping import join_null_safe, first_per_group
from hireloom.operators.profiles import parse_profiles
from hireloom.session import materialize

Model = Callable[[DataFrame], DataFrame]

_SYSTEM_PROMPT = (
    "You help a candidate with one job application. Use only the job and the profile that follow, and never invent "
    "experience. Write in %s unless the candidate asks for another language."
)
# Size limits for each kind of context included in a request.
_HISTORY_MESSAGES = 40
_DESCRIPTION_LENGTH = 4000
_SUMMARY_LENGTH = 1200
_SKILL_GROUPS = 18
_KEYWORDS = 8


def find_pending_threads(messages: DataFrame) -> DataFrame:
    """Return threads whose visible path ends in a user message or failed reply, identified by ``last_id``.

    Each row includes the ``prompt_id`` to answer, the ``version`` of the new reply, and the message it ``replaces``.
    """
    path_ends = first_per_group(
        chats.get_visible_path(messages), ["thread_id"], ["step DESC"]
    )
    pending = path_ends.filter(
        "role = 'user' OR (role = 'assistant' AND status = 'failed')"
    )
    last_messages = materialize(
        select_columns(messages, "id thread_id job_id role version").join(
            pending, "id", "left_semi"
        )
    )
    prompts = select_columns(
        chats.find_reply_prompts(messages, last_messages.filter("role = 'assistant'")),
        "prompt_id",
        id="message_id",
    )
    return select_columns(
        last_messages.join(prompts, "id", "left"),
        "thread_id job_id",
        last_id="id",
        prompt_id="if(role = 'user', id, prompt_id)",
        version="if(role = 'user', 1, version + 1)",
        replaces="if(role = 'user', NULL, id)",
    )


def build_reply_requests(
    messages: DataFrame, jobs: DataFrame, job_profiles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the threads from ``find_pending_threads`` with a ``result`` status and, if ready, the model context.

    A thread is not ready if its job is missing, its failed reply has no prompt, or it has a model run in progress.
    """
    busy_threads = with_columns(
        messages.filter("run_status = 'running'").select("thread_id").distinct(),
        is_busy="true",
    )
    job_context = select_columns(
        jobs,
        "title employer",
        job_id="id",
        description=_trim_and_truncate("job_description", _DESCRIPTION_LENGTH),
    )
    skip_conditions = {
        "no_job": "description IS NULL",
        "no_prompt": "prompt_id IS NULL",
        "busy": "is_busy",
    }
    result = case_when(skip_conditions, "ready")
    threads = join_null_safe(
        find_pending_threads(messages).join(busy_threads, "thread_id", "left"),
        job_context,
        ["job_id"],
    )
    classified_threads = materialize(with_columns(threads, result=result))

    ready_threads = classified_threads.filter("result = 'ready'")
    histories = chats.get_recent_context(
        messages, select_columns(ready_threads, id="prompt_id"), _HISTORY_MESSAGES
    )
    with_history = join_null_safe(
        ready_threads,
        select_columns(histories, "history_ids", prompt_id="id"),
        ["prompt_id"],
    )
    with_profile_id = join_null_safe(with_history, job_profiles, ["job_id"])
    ready_requests = with_columns(
        join_null_safe(
            with_profile_id, _build_profile_context(profiles), ["profile_id"]
        ),
        profile_summary="coalesce(profile_summary, '')",
        skills="coalesce(skills, array())",
        language="coalesce(language, 'english')",
        reply_id=deterministic_uuid("'reply'", "last_id"),
    )
    skipped_threads = select_columns(
        classified_threads.filter("result != 'ready'"),
        "thread_id job_id prompt_id result",
    )
    return ready_requests.drop("is_busy", "profile_id").unionByName(
        skipped_threads, allowMissingColumns=True
    )


def with_model_messages(ready_requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``messages(role, content)`` in the order they are sent: system prompt, job, profile, then chat history."""
    history_ids = ready_requests.selectExpr(
        "thread_id", "posexplode(history_ids) AS (place, id)"
    )
    history_messages = join_null_safe(
        history_ids, select_columns(messages, "id role content"), ["id"], "inner"
    )
    histories = history_messages.groupBy("thread_id").agg(
        *to_aliased_columns(
            history="sort_array(collect_list(struct(place, role, content)))"
        )
    )
    context = [
        f"format_string({literal(_SYSTEM_PROMPT)}, initcap(language))",
        "'Job: ' || to_json(struct(title, employer, description))",
        "'Profile: ' || to_json(struct(profile_summary AS summary, skills))",
    ]
    system_messages = ", ".join(
        struct_of(role="'system'", content=content) for content in context
    )
    turns = f"transform(history, turn -> {struct_of(role='turn.role', content='turn.content')})"
    model_messages = f"concat(array({system_messages}), coalesce({turns}, array()))"
    return with_columns(
        ready_requests.join(histories, "thread_id", "left"), messages=model_messages
    ).drop("history")


def model_from_callable(generate: Callable[[list[dict]], str]) -> Model:
    """Build a model that calls ``generate(messages) -> text`` on executors. An exception fails only that request."""

    def try_generate(thread_id: str, messages: list[dict]) -> str | None:
        try:
            return generate(messages).strip()
        except Exception:
            logging.getLogger(__name__).exception(
                "the model failed on thread %s", thread_id
            )
            return None

    return lambda df: df.withColumn(
        "answer",
        apply_row_udf(try_generate, "STRING", "thread_id", "messages", is_pure=False),
    )


def as_replies(responses: DataFrame, created_at: str) -> DataFrame:
    """Convert model responses to message table rows. ``created_at`` is a SQL expression for a timestamp string."""
    return select_columns(
        responses,
        "thread_id job_id version",
        id="reply_id",
        role="'assistant'",
        content="coalesce(answer, '')",
        status="if(answer IS NULL, 'failed', 'complete')",
        replaces_message_id="replaces",
        parent_message_id="prompt_id",
        is_active_root="false",
        created_at=created_at,
        run_status="if(answer IS NULL, 'failed', 'completed')",
        run_error_code="if(answer IS NULL, 'UPSTREAM_ERROR', NULL)",
    )


def _build_profile_context(profiles: DataFrame) -> DataFrame:
    summaries = [
        non_empty(_trim_and_truncate(f"summaries[{index}]", _SUMMARY_LENGTH))
        for index in (0, 1)
    ]
    skill_group = struct_of(
        name="item.name", keywords=f"slice(item.keywords, 1, {_KEYWORDS})"
    )
    return select_columns(
        parse_profiles(profiles).filter("is_usable"),
        "profile_id language",
        profile_summary=f"coalesce({', '.join(summaries)})",
        skills=f"transform(slice(skill_groups, 1, {_SKILL_GROUPS}), item -> {skill_group})",
    )


def _trim_and_truncate(text: str, max_length: int) -> str:
    return truncate_text(trim_whitespace(f"coalesce({text}, '')"), max_length)

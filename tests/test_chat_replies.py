"""Tests for chat reply generation. All conversations, jobs and profiles are synthetic."""

import json
import random

from hireloom.operators import chats as ops
from hireloom.operators.chat_replies import model_from_callable
from hireloom.plans.chats import answer_conversations, chat_reply_requests
from hireloom.sources.tables import CHAT_MESSAGES
from tests.support import CLUSTER_LIKE_CONF, make_df, job, settings, turn, values


def thread(name: str, *turns: tuple[str, str], **columns) -> list[dict]:
    """Build a linear conversation from one ``(role, status)`` pair per turn."""
    return [
        turn(
            f"{name}{n}",
            f"{name}{n - 1}" if n else None,
            n,
            role,
            thread_id=name,
            status=status,
        )
        | {"content": f"{name} {n}"}
        | columns
        for n, (role, status) in enumerate(turns)
    ]


ASKED = ("user", "complete")
ANSWERED = ("assistant", "complete")
FAILED = ("assistant", "failed")


def test_reply_requests_join_history_job_and_profile_or_report_skip_reason(
    spark, tables
):
    skill_groups = [
        {"name": 5, "keywords": [*"abcdefghi", 7]},
        "no group",
        *[{"name": "More"}] * 20,
    ]
    sections = {"summary": {"content": " "}, "skills": {"items": skill_groups}}
    profile = {"basics": {"summary": "ä" * 1_201}, "sections": sections}
    data_dir = tables(
        chat_messages=[
            *thread("done", ASKED, ANSWERED),
            *thread("gone", ASKED, job_id="purged"),
            *thread("alone", FAILED),
            *thread("busy", ASKED, run_status="running"),
            *thread("retry", ("system", "complete"), ASKED, FAILED, version=2),
            *thread("long", *[ASKED, ANSWERED] * 30, ASKED, job_id="b"),
        ],
        jobs=[job("a", job_description=f" {'x' * 4_001} "), job("b")],
        profiles=[{"profile_id": 1, "document": json.dumps(profile)}],
        job_profiles=[{"job_id": "a", "profile_id": 1}],
    )
    skills = [("", [*"abcdefgh"]), *[("More", [])] * 17]
    null_fields = (None,) * 6
    assert sorted(map(tuple, chat_reply_requests(spark, data_dir).collect())) == [
        ("alone", "a", None, "no_prompt", *null_fields),
        ("busy", "a", "busy0", "busy", *null_fields),
        ("gone", "purged", "gone0", "no_job", *null_fields),
        (
            "long",
            "b",
            "long60",
            "ready",
            1,
            [f"long{n}" for n in range(21, 61)],
            "",
            "",
            [],
            "english",
        ),
        (
            "retry",
            "a",
            "retry1",
            "ready",
            3,
            ["retry1"],
            "x" * 4_000 + "...",
            "ä" * 1_200 + "...",
            skills,
            "german",
        ),
    ]


def test_replies_are_stored_once_and_failed_calls_retry_as_next_version(store_of):
    def partially_failing_model(messages: list[dict]) -> str:
        assert "English" in messages[0]["content"] and "Cook" in messages[1]["content"]
        return {"easy 2": "|".join(message["role"][0] for message in messages)}[
            messages[-1]["content"]
        ]

    store = store_of(
        chat_messages=[*thread("easy", ASKED, ANSWERED, ASKED), *thread("hard", ASKED)],
        jobs=[job("a")],
    )
    answer_conversations(store, model_from_callable(partially_failing_model))
    answer_conversations(store, model_from_callable(lambda messages: "At last"))
    stored = {row.id: row for row in store.read(CHAT_MESSAGES).collect()}
    reply, retried_reply = (
        stored[stored[prompt_id].active_child_id] for prompt_id in ("easy2", "hard0")
    )
    assert (len(stored), reply.content, reply.version, reply.replaces_message_id) == (
        7,
        "s|s|s|u|a|u",
        1,
        None,
    )
    assert (
        retried_reply.content,
        retried_reply.version,
        retried_reply.parent_message_id,
    ) == ("At last", 2, "hard0")
    assert stored[retried_reply.replaces_message_id].status == "failed"


def test_recent_context_matches_ancestor_traversal_with_long_chains_and_cycles(spark):
    rng, n_messages = random.Random(3), 120
    parents = {
        str(n): str((n + 1) % 50 if n < 50 else n - rng.randint(1, 3))
        for n in range(n_messages)
    }
    parents |= {"90": None, "100": "missing", "110": "110"}
    roles = {
        id: "user" if rng.random() < (0.06 if int(id) < 50 else 0.6) else "tool"
        for id in parents
    }
    expected = []
    for start_id in parents:
        path = [start_id]
        while parents[path[-1]] in parents.keys() - set(path):
            path.append(parents[path[-1]])
        expected.append(
            (start_id, [id for id in reversed(path) if roles[id] == "user"][-6:])
        )
    turns = [
        turn(id, parent_id, rng.randrange(1_000), roles[id])
        for id, parent_id in parents.items()
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        messages = make_df(spark, CHAT_MESSAGES, turns)
        assert values(
            ops.get_recent_context(messages, messages.select("id"), 6), "id history_ids"
        ) == sorted(expected)

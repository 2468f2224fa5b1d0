"""Tests that batch replay of all request types matches applying them sequentially. All requests are synthetic."""

import json
import random

import pytest

from hireloom.operators import grouping
from hireloom.plans.jobs import PATCH_REQUESTS, merge_patches
from hireloom.plans.replay import replay_requests, request_replay
from hireloom.sources.tables import APP_LOG, INBOX_MESSAGES, JOBS
from tests.support import (
    CLUSTER_LIKE_CONF,
    event,
    job,
    message,
    request,
    settings,
    values,
)

STAGES = ["applied", "onsite", "offer", "closed"]
COLUMNS = "job_id title status outcome closed_at applied_at events latest_stage"


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with many timestamp ties and one skewed job that gets a third of all activity."""
    rng = random.Random(seed)
    choice = rng.choice
    jobs = [
        job(
            f"j{i}",
            status=choice(["discovered", "ready", "applied"]),
            applied_at=choice([None, "", "then"]),
            outcome=choice([None, "ghosted"]),
        )
        for i in range(150)
    ]

    def sample_job_id() -> str:
        return "j0" if rng.random() < 1 / 3 else choice(jobs)["id"]

    def sample_fields(**fields) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.5}

    def sample_event_details() -> dict:
        metadata = choice([None, {"reasonCode": "x"}, {"eventType": "note"}])
        return sample_fields(
            outcome=choice([None, None, "withdrawn"]), metadata=metadata
        )

    events = [
        event(
            f"e{i}",
            sample_job_id(),
            choice(STAGES),
            choice(range(5)),
            sample_event_details().get("metadata"),
        )
        for i in range(300)
    ]
    messages = [
        message(
            f"m{i}", matched_job_id=sample_job_id(), received_at=choice(range(5000))
        )
        for i in range(60)
    ]
    request_factories = {
        "job_patch": lambda: (
            sample_job_id(),
            sample_fields(
                title=choice("abc"), status=choice(["discovered", "ready", "applied"])
            ),
        ),
        "job_action": lambda: (
            None,
            {
                "action": choice(["skip", "move_to_ready", "rescore"]),
                "jobIds": [sample_job_id(), sample_job_id()],
            },
        ),
        "stage_log": lambda: (
            sample_job_id(),
            {
                "toStage": choice([*STAGES, *2 * ["no_change"]]),
                "occurredAt": choice(range(5)),
            }
            | sample_event_details(),
        ),
        "stage_edit": lambda: (
            choice(events)["id"],
            sample_fields(toStage=choice(STAGES), occurredAt=choice(range(6)))
            | sample_event_details(),
        ),
        "stage_delete": lambda: (choice(events)["id"], {}),
        "inbox_approve": lambda: (
            choice(messages)["id"],
            {"stageTarget": choice([*STAGES, "rejected", "no_change"])},
        ),
        "inbox_deny": lambda: (choice(messages)["id"], {}),
    }
    request_names = rng.choices(
        list(request_factories), [3, 3, 5, 7, 4, 1, 0.3], k=1_100
    )
    requests = [
        request(seq, name, *request_factories[name]())
        for seq, name in enumerate(request_names)
    ]
    return {
        "jobs": jobs,
        "stage_events": events,
        "inbox_messages": messages,
        "app_log": requests,
    }


def reference_replay(jobs, stage_events, inbox_messages, app_log) -> list[tuple]:
    jobs = {row["id"]: {"closed_at": None} | row for row in jobs}
    events = {
        row["id"]: row
        | {"seq": -1, "outcome": None, "metadata": json.loads(row["metadata"] or "{}")}
        for row in stage_events
    }
    pending_messages = {row["id"]: row for row in inbox_messages}

    def get_event_history(job_id):
        job_events = [row for row in events.values() if row["application_id"] == job_id]
        return sorted(
            job_events, key=lambda row: (row["occurred_at"], row["seq"], row["id"])
        )

    def apply_transition(state, stage, occurred_at, outcome, metadata):
        if stage != "no_change" and metadata.get("eventType") != "note":
            state["status"] = "applied" if stage == "applied" else "in_progress"
            state["closed_at"] = (
                occurred_at if stage == "closed" else state["closed_at"]
            )
            state["applied_at"] = (
                logged_at
                if stage == "applied" and not state["applied_at"]
                else state["applied_at"]
            )
        if outcome:
            state.update(outcome=outcome, closed_at=occurred_at)
        if stage == "no_change":
            stage = [{"to_stage": "applied"}, *get_event_history(state["id"])][-1][
                "to_stage"
            ]
        events[seq] = event("", state["id"], stage, occurred_at) | {
            "seq": seq,
            "outcome": outcome,
            "metadata": metadata,
        }

    def recompute_job_state(state):
        if not get_event_history(state["id"]):
            return state.update(
                status="discovered", outcome=None, closed_at=None, applied_at=None
            )
        latest_event = get_event_history(state["id"])[-1]
        stage = latest_event["to_stage"]
        has_reason = "reasonCode" in latest_event["metadata"]
        derived_outcome = latest_event["outcome"] or {
            "offer": "offer_accepted",
            "closed": "rejected" if has_reason else None,
        }.get(stage)
        state["status"] = "applied" if stage == "applied" else "in_progress"
        state["outcome"] = derived_outcome or (
            state["outcome"] if stage == "closed" else None
        )
        state["closed_at"] = (
            latest_event["occurred_at"]
            if derived_outcome or stage == "closed"
            else None
        )

    for row in app_log:
        seq, name, target_id, payload = (
            row["seq"],
            row["name"],
            row["target_id"],
            json.loads(row["payload"]),
        )
        logged_at = f"{row['logged_at']:%Y-%m-%dT%H:%M:%S}.000Z"
        if name == "job_patch":
            jobs[target_id] |= payload | (
                {"applied_at": logged_at} if payload.get("status") == "applied" else {}
            )
        elif name == "job_action":
            transitions = {
                "skip": {"discovered": "skipped", "ready": "skipped"},
                "move_to_ready": {"discovered": "ready"},
            }
            for state in map(jobs.get, payload["jobIds"]):
                state["status"] = transitions.get(payload["action"], {}).get(
                    state["status"], state["status"]
                )
        elif name == "stage_log":
            apply_transition(
                jobs[target_id],
                payload["toStage"],
                payload["occurredAt"],
                payload.get("outcome"),
                payload.get("metadata") or {},
            )
        elif name == "stage_delete" and target_id in events:
            recompute_job_state(jobs[events.pop(target_id)["application_id"]])
        elif name == "stage_edit" and (edited_event := events.get(target_id)):
            keeps_outcome = payload.get("toStage", "offer") in ("offer", "closed")
            edited_event["outcome"] = payload.get(
                "outcome", edited_event["outcome"] if keeps_outcome else None
            )
            for column, key in {
                "to_stage": "toStage",
                "occurred_at": "occurredAt",
                "metadata": "metadata",
            }.items():
                edited_event[column] = (
                    edited_event[column] if payload.get(key) is None else payload[key]
                )
            if get_event_history(edited_event["application_id"])[-1] is edited_event:
                recompute_job_state(jobs[edited_event["application_id"]])
        elif (mail := pending_messages.pop(target_id, None)) and payload.get(
            "stageTarget", "no_change"
        ) != "no_change":
            stage, outcome = (
                ("closed", "rejected")
                if payload["stageTarget"] == "rejected"
                else (payload["stageTarget"], None)
            )
            apply_transition(
                jobs[mail["matched_job_id"]],
                stage,
                mail["received_at"] // 1000,
                outcome,
                {"reasonCode": "mail"},
            )

    stages_by_job = {
        job_id: [None, *(row["to_stage"] for row in get_event_history(job_id))]
        for job_id in jobs
    }
    return sorted(
        (
            job_id,
            *map(state.get, COLUMNS.split()[1:6]),
            len(stages_by_job[job_id]) - 1,
            stages_by_job[job_id][-1],
        )
        for job_id, state in jobs.items()
    )


def test_replay_matches_reference_when_skewed_job_is_split_across_tasks(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(grouping, "LARGEST_WHOLE_GROUP", 20)
    rows_by_table = generate_random_tables(1)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert values(
            request_replay(spark, tables(**rows_by_table)), COLUMNS
        ) == reference_replay(**rows_by_table)


def test_replay_of_overlapping_batches_matches_reference(spark, store_of):
    rows_by_table = generate_random_tables(2)
    store = store_of(**rows_by_table)
    replay_requests(store, store.read(APP_LOG).filter("seq < 500"))
    assert "manual_linked" in values(store.read(INBOX_MESSAGES), "processing_status")
    assert values(request_replay(spark, store.root), COLUMNS) == reference_replay(
        **rows_by_table
    )


@pytest.mark.parametrize("patch_all_fields", [True, False])
def test_extra_fields_are_patched_only_when_enabled_and_invalid_patches_are_recorded(
    store_of, patch_all_fields
):
    patches = [
        {"employer": " New ", "outcome": "ghosted", "tailoredSkills": "[]"},
        {"outcome": "bored"},
        {"title": ""},
    ]
    store = store_of(
        jobs=[job("a")],
        app_log=[
            request(seq, "job_patch", "a", patch) for seq, patch in enumerate(patches)
        ],
    )
    if patch_all_fields:
        replay_requests(store, store.read(APP_LOG), patch_all_fields)
    merge_patches(store, store.read(APP_LOG))
    expected = ("New", "ghosted", "[]") if patch_all_fields else ("Acme", None, None)
    assert values(store.read(JOBS), "employer outcome tailored_skills") == [expected]
    assert values(store.read(PATCH_REQUESTS).filter("verdict = 'invalid'"), "seq") == (
        [1, 2] if patch_all_fields else [2]
    )

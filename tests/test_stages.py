from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from hireloom.plans import stages
from hireloom.plans.dashboard import Dashboard
from hireloom.sources.tables import APP_LOG, JOBS, STAGE_EVENTS
from tests.support import NOON, NOON_SECONDS, NOON_TEXT, event, job, request, values


def test_requests_append_events_and_set_state_in_arrival_order(store_of):
    payloads = [
        {"toStage": "no_change", "occurredAt": 50, "metadata": {"eventLabel": "Note"}},
        {"toStage": "closed", "occurredAt": 90, "outcome": "ghosted"},
        {"toStage": "applied", "occurredAt": 10},
        {"toStage": "no_change", "occurredAt": 95},
        {"toStage": "Offer"},
    ]
    store = store_of(
        jobs=[job("a")],
        app_log=[
            request(seq, "stage_log", "a", payload)
            for seq, payload in enumerate(payloads)
        ],
    )
    stages.track_stages(store, store.read(APP_LOG).filter("seq < 2"))
    stages.track_stages(store, store.read(APP_LOG))

    assert values(
        store.read(STAGE_EVENTS), "occurred_at from_stage to_stage title"
    ) == [
        (10, "closed", "applied", "applied"),
        (50, None, "applied", "Note"),
        (90, "applied", "closed", "closed"),
        (95, "closed", "closed", "closed"),
    ]
    assert store.read(STAGE_EVENTS).select("id").distinct().count() == 4
    state = values(store.read(JOBS), "status outcome closed_at applied_at")
    assert state == [("applied", "ghosted", 90, "2025-03-04T12:00:02.000Z")]
    assert values(
        store.read(stages.STAGE_REQUESTS).filter("verdict != 'ok'"), "seq verdict"
    ) == [(4, "bad_stage")]


def test_corrections_update_both_stage_events_and_jobs(store_of):
    rejected_job_fields = {
        "status": "in_progress",
        "outcome": "rejected",
        "closed_at": 2,
        "applied_at": NOON_TEXT,
    }
    store = store_of(
        jobs=[
            job("edited", **rejected_job_fields),
            job("emptied", **rejected_job_fields),
        ],
        stage_events=[
            event("1", "edited", "closed", 2, outcome="rejected"),
            event("2", "emptied", "closed", 2),
        ],
        app_log=[
            request(1, "stage_edit", "1", {"toStage": "onsite"}),
            request(2, "stage_edit", "1", {"toStage": "offer", "occurredAt": 7}),
            request(3, "stage_edit", "1", {"occurredAt": None}),
            request(4, "stage_delete", "2"),
            request(5, "stage_edit", "2", {}),
        ],
    )
    for _ in range(2):
        stages.correct_events(store, store.read(APP_LOG))
    assert values(store.read(STAGE_EVENTS), "id to_stage occurred_at outcome") == [
        ("1", "offer", 7, None)
    ]
    assert values(store.read(JOBS), "id status outcome closed_at applied_at") == [
        ("edited", "in_progress", "offer_accepted", 7, NOON_TEXT),
        ("emptied", "discovered", None, None, None),
    ]
    rejected_requests_df = store.read(stages.CORRECTION_REQUESTS).filter(
        "verdict != 'ok'"
    )
    assert values(rejected_requests_df, "seq verdict") == [
        (3, "invalid"),
        (5, "not_found"),
    ]


def test_upgrade_reads_legacy_schema_and_is_idempotent(store_of):
    store = store_of()
    legacy_row = {
        "id": "a",
        "status": "applied",
        "outcome": "ghosted",
        "applied_at": NOON_TEXT,
        "updated_at": "unknown",
    }
    pq.write_table(pa.Table.from_pylist([legacy_row]), JOBS.path(store.data_dir))
    assert [
        values(stages.upgrade_jobs_and_events(store, NOON), "events_added")
        for _ in range(2)
    ] == [[2], [0]]
    assert values(store.read(JOBS), "source status closed_at") == [
        ("gradcracker", "in_progress", NOON_SECONDS)
    ]
    assert values(store.read(STAGE_EVENTS), "id from_stage outcome") == [
        ("backfill-applied-a", None, None),
        ("backfill-closed-a", "applied", "ghosted"),
    ]


def test_dashboard_aggregates_by_day_in_configured_time_zone(spark, tables):
    applied_at_by_job = {
        "late": "2025-03-03 23:30:00",
        "early": "2025-03-01T10:00:00.000Z",
        "undated": "last week",
        "never": "",
    }
    data_dir = tables(
        jobs=[
            job(job_id, status="applied", applied_at=applied_at)
            for job_id, applied_at in applied_at_by_job.items()
        ],
        stage_events=[
            event("1", "late", "offer", 1),
            event("2", "undated", "applied", 1, {"reasonCode": "rejected"}),
        ],
    )
    seoul_dashboard = Dashboard.over(spark, data_dir, date(2025, 3, 4), "Asia/Seoul")
    assert [
        row[1:]
        for row in values(seoul_dashboard.daily(4), "day applications conversion_rate")
    ] == [
        (1, 0),
        (0, 0),
        (0, 0),
        (1, 50),
    ]
    assert values(
        seoul_dashboard.overview([1, 4, 5]), "window_days applications in_window trend"
    ) == [
        (1, 3, 1, "up"),
        (4, 3, 2, "neutral"),
        (5, 3, 2, "down"),
    ]
    assert dict(seoul_dashboard.funnel().collect()) == {
        "applied": 3,
        "screening": 0,
        "interview": 0,
        "offer": 1,
        "rejected": 1,
    }
    assert values(
        Dashboard.over(spark, data_dir, date(2025, 3, 4)).daily(1), "applications"
    ) == [0]

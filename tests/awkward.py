"""Generate a copy of the sample tables with synthetic corruption for testing.

The copy has nulls in nullable columns, hot keys holding a third of the rows, whitespace-padded text, NaNs,
JSON fields of the wrong type, duplicate log rows, and cyclic references between chat messages.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from hireloom.sources.tables import INPUT_TABLES
from tests.support import write_tables

NON_NULL_COLUMNS = {
    "jobs": "id source title employer job_url status discovered_at updated_at",
    "stage_events": "id application_id title to_stage occurred_at",
    "feed_records": "seq run_id feed fetched_at",
    "crawl_pages": "page_id source kind url fetched_at",
    "sponsor_lines": "line_id provider_id country_key downloaded_at line_no line",
    "resumes": "resume_id job_id rendered_at",
    "tracer_links": "id token job_id source_path source_label destination_url is_active created_at updated_at",
    "link_hits": "token clicked_at",
    "inbox_messages": """id provider account_key external_message_id from_address subject snippet received_at
        message_type processing_status""",
    "mail_fetches": "seq sync_run_id provider account_key external_message_id fetched_at",
    "chat_messages": "id thread_id job_id role content status version is_active_root created_at",
    "app_log": "seq logged_at kind",
    "profiles": "profile_id updated_at",
    "job_profiles": "job_id profile_id",
}
JSON_COLUMNS = {
    "jobs": "tailored_skills",
    "stage_events": "metadata",
    "feed_records": "payload",
    "resumes": "document",
    "profiles": "document",
    "inbox_messages": "stage_event_payload",
    "app_log": "payload",
}
PADDED_COLUMNS = "title employer location salary skills sender_name thread_title user_agent ip applied_at discovered_at".split()
EDGE_CASE_VALUES = [
    None,
    "",
    " \xa0",
    0,
    7,
    -2.5,
    True,
    [],
    ["x", 1, None],
    {"k": 1},
    "[x] é",
    "\u3000 12 ",
]


def _corrupt_value(value, rng: random.Random):
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(member, rng)
            for key, member in value.items()
            if rng.random() > 0.02
        }
    return (
        [_corrupt_value(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_row(table: str, row: dict, rng: random.Random) -> None:
    for column, value in row.items():
        if column not in NON_NULL_COLUMNS[table].split() and rng.random() < 0.05:
            row[column] = None
        elif isinstance(value, float) and rng.random() < 0.05:
            row[column] = float("nan")
        elif column in PADDED_COLUMNS and value is not None and rng.random() < 0.1:
            row[column] = rng.choice(["", "\t\u3000", f"\xa0{value}\n", value.upper()])
        elif column == JSON_COLUMNS.get(table) and value:
            try:
                row[column] = json.dumps(
                    _corrupt_value(json.loads(value), rng)
                ) + rng.choice([""] * 40 + ["}", " x"])
            except ValueError:
                continue


def write_corrupted_tables(source_dir: Path, output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = {
        table.name: pq.read_table(table.path(source_dir)).to_pylist()
        for table in INPUT_TABLES
    }
    rows["app_log"] = list({row["seq"]: row for row in rows["app_log"]}.values())
    rows["sponsor_lines"] = [
        row
        for row in rows["sponsor_lines"]
        if row["line_no"] == 1 or rng.random() < 0.4
    ]

    def sample_rows(table: str, **filters) -> list[dict]:
        return [
            row
            for row in rows[table]
            if filters.items() <= row.items() and rng.random() < 1 / 3
        ]

    def find_first(table: str, **filters) -> dict:
        return next(row for row in rows[table] if filters.items() <= row.items())

    hot_job_id = find_first("jobs", status="in_progress")["id"]
    pending_message_id = find_first("inbox_messages", processing_status="pending_user")[
        "id"
    ]
    hot_mail_key = {
        key: find_first("mail_fetches")[key]
        for key in ("provider", "account_key", "external_message_id")
    }
    hot_keys = [
        (sample_rows("stage_events"), {"application_id": hot_job_id}),
        (
            sample_rows("resumes")
            + sample_rows("tracer_links")
            + sample_rows("chat_messages"),
            {"job_id": hot_job_id},
        ),
        (sample_rows("inbox_messages"), {"matched_job_id": hot_job_id}),
        (
            sample_rows("link_hits"),
            {"token": find_first("tracer_links", is_active=True)["token"]},
        ),
        (sample_rows("mail_fetches"), hot_mail_key),
        (
            sample_rows("app_log", name="stage_log")
            + sample_rows("app_log", name="job_patch"),
            {"target_id": hot_job_id},
        ),
        (
            sample_rows("app_log", name="stage_edit"),
            {"target_id": find_first("stage_events")["id"]},
        ),
        (
            sample_rows("app_log", name="inbox_approve"),
            {"target_id": pending_message_id},
        ),
        (
            sample_rows("app_log", kind="product"),
            {"actor": "busy", "name": "scrolled", "payload": "{}"},
        ),
    ]
    for sampled_rows, key in hot_keys:
        for row in sampled_rows:
            row.update(key)

    messages = sorted(
        rows["chat_messages"], key=lambda row: (row["thread_id"], row["created_at"])
    )
    for index, row in enumerate(messages):
        if rng.random() < 0.1:
            reference_column = rng.choice(
                ["parent_message_id", "active_child_id", "replaces_message_id"]
            )
            row[reference_column] = messages[
                (index + rng.randrange(4)) % len(messages)
            ]["id"]

    for table, table_rows in rows.items():
        for row in table_rows:
            _corrupt_row(table, row, rng)
    rows["app_log"] += sample_rows("app_log")
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return write_tables(output_dir, rows)

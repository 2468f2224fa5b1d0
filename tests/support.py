"""Builders for small input tables. All people, companies, addresses and messages in the tests are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.sources.tables import INPUT_TABLES, Table

NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)
NOON_TEXT = "2025-03-04T12:00:00.000Z"
NOON_SECONDS = int(NOON.timestamp())

# Without these Spark would run inputs this small in a single partition and broadcast every join.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@cache
def arrow_schema(table: Table) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(table.ddl))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema(table)))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        pq.write_table(
            pa.Table.from_pylist(
                rows_by_table.get(table.name, []), arrow_schema(table)
            ),
            table.path(data_dir),
        )
    return str(data_dir)


def values(df: DataFrame, columns: str) -> list:
    """Collect the space-separated ``columns`` as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns.split()).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if " " in columns else [value for (value,) in rows]


def _text(payload: object) -> str | None:
    return (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )


def job(id: str, **columns) -> dict:
    return {
        "id": id,
        "source": "indeed",
        "title": "Cook",
        "employer": "Acme",
        "job_url": f"https://board.example/{id}",
        "status": "discovered",
        "discovered_at": NOON_TEXT,
        "updated_at": NOON_TEXT,
    } | columns


def event(
    id: str,
    job_id: str,
    to_stage: str,
    occurred_at: int,
    metadata: object = None,
    **columns,
) -> dict:
    stage_fields = {
        "title": to_stage,
        "to_stage": to_stage,
        "occurred_at": occurred_at,
        "metadata": _text(metadata),
    }
    return {"id": id, "application_id": job_id} | stage_fields | columns


def record(
    seq: int, feed: str, payload: object, run_id: str = "run", **columns
) -> dict:
    return {
        "seq": seq,
        "run_id": run_id,
        "feed": feed,
        "fetched_at": NOON,
        "payload": _text(payload),
    } | columns


def logged(
    seq: int,
    kind: str,
    name: str | None,
    target_id: str | None,
    payload: object,
    **columns,
) -> dict:
    logged_at = NOON + timedelta(seconds=columns.pop("after", seq))
    entry = {"seq": seq, "logged_at": logged_at, "kind": kind, "name": name}
    return entry | {"target_id": target_id, "payload": _text(payload)} | columns


def request(seq: int, name: str, target_id: str | None, payload: object = None) -> dict:
    return logged(seq, "request", name, target_id, payload)


def page(
    page_id: int,
    source: str,
    kind: str,
    url: str,
    html: str | None,
    http_status: int = 200,
) -> dict:
    fetch_fields = {
        "url": url,
        "fetched_at": NOON,
        "http_status": http_status,
        "html": html,
    }
    return {"page_id": page_id, "source": source, "kind": kind} | fetch_fields


def register(
    provider_id: str, lines: list[str], first_line_id: int = 1, **columns
) -> list[dict]:
    download_fields = {
        "provider_id": provider_id,
        "country_key": "united kingdom",
        "downloaded_at": NOON,
    } | columns
    return [
        download_fields
        | {"line_id": first_line_id + index, "line_no": index + 1, "line": line}
        for index, line in enumerate(["\ufeffName,Town,County,Rating,Route", *lines])
    ]


def resume(resume_id: int, job_id: str, document: object) -> dict:
    return {
        "resume_id": resume_id,
        "job_id": job_id,
        "rendered_at": NOON,
        "document": _text(document),
    }


def link(token: str, job_id: str, **columns) -> dict:
    return {
        "id": f"link-{token}",
        "token": token,
        "job_id": job_id,
        "source_path": "basics.url.href",
        "source_label": "Portfolio",
        "destination_url": f"https://site.example/{token}",
        "is_active": True,
        "created_at": NOON_TEXT,
        "updated_at": NOON_TEXT,
    } | columns


def make_click(token: str, clicked_at: int = NOON_SECONDS, **columns) -> dict:
    return {"token": token, "clicked_at": clicked_at} | columns


def message(id: str, **columns) -> dict:
    return {
        "id": id,
        "provider": "imap",
        "account_key": "me",
        "external_message_id": id,
        "sync_run_id": "earlier",
        "from_address": "jobs@acme.example",
        "subject": "Your application",
        "snippet": "",
        "received_at": NOON_SECONDS * 1000,
        "message_type": "other",
        "processing_status": "pending_user",
    } | columns


def make_mail_fetch(
    seq: int,
    message_id: str,
    router: tuple | None = None,
    headers: dict | None = None,
    **columns,
) -> dict:
    """Build a mail fetch row. ``router`` is a ``(job_id, confidence, stage_target)`` tuple."""
    mail_headers = (
        {"From": "Acme <jobs@acme.example>", "Subject": "Your application"}
        if headers is None
        else headers
    )
    return {
        "seq": seq,
        "sync_run_id": "sync",
        "provider": "imap",
        "account_key": "me",
        "external_message_id": message_id,
        "fetched_at": NOON,
        "headers": [
            {"name": name, "value": value} for name, value in mail_headers.items()
        ],
        "router": router
        and dict(zip(("job_id", "confidence", "stage_target"), router)),
    } | columns


def part(mime_type: str, text: str | None = None, *children: dict | None) -> dict:
    data = text and base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    return {"mime_type": mime_type, "data": data, "children": list(children)}


def turn(
    id: str, parent_id: str | None, offset_seconds: int, role: str = "user", **columns
) -> dict:
    return {
        "id": id,
        "thread_id": "thread",
        "job_id": "a",
        "role": role,
        "content": "",
        "status": "complete",
        "version": 1,
        "parent_message_id": parent_id,
        "is_active_root": False,
        "created_at": f"{NOON + timedelta(seconds=offset_seconds):%Y-%m-%dT%H:%M:%S}.000Z",
    } | columns

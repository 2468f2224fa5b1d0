"""Deduplicate redelivered application log entries and sanitize them for sharing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.documents import dump_json, load
from hireloom.functions.json_members import decode_json_string, extract_scalar_members
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    literal,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.text import matches, non_empty
from hireloom.functions.times import floor_div
from hireloom.operators.grouping import (
    join_null_safe,
    first_per_group,
    has_large_group,
    order_groups,
)


def entries(log: DataFrame, kind: str, names: Sequence[str] = ()) -> DataFrame:
    """Return log entries of the given kind, optionally filtered by name, deduplicated by ``seq``."""
    rows = log.filter(f"kind = {literal(kind)}")
    return first_per_group(
        rows.filter(is_in("name", names)) if names else rows, ["seq"], ["logged_at"]
    )


def requests(log: DataFrame, *names: str) -> DataFrame:
    """Return deduplicated user requests with the given names."""
    return entries(log, "request", names)


# Keys containing any of these substrings must not reach product analytics.
_SENSITIVE_KEY_PATTERN = "query|url|token|secret|password|authorization|cookie|code"

EVENT_DEDUP_KEY = ["actor", "name", "clean_payload"]
_EVENT_COLUMNS = "seq logged_at actor name clean_payload"


def clean_payload(payload: str) -> str:
    """Build SQL for the payload's non-sensitive scalar members as compact, key-sorted JSON; null if there are none."""
    safe_members = f"filter({extract_scalar_members(payload)}, member -> NOT {matches('lower(member.name)', _SENSITIVE_KEY_PATTERN)})"
    return (
        f"""'{{' || {non_empty(f"array_join({safe_members}.compact, ',')")} || '}}'"""
    )


def as_product_events(rows: DataFrame) -> DataFrame:
    """Convert batch or streaming log rows to events with sanitized, canonical payloads, so duplicates compare equal."""
    return select_columns(
        with_columns_no_pushdown(rows, clean_payload=clean_payload("payload")),
        _EVENT_COLUMNS,
    )


def extract_product_events(log: DataFrame) -> DataFrame:
    """Return the log's deduplicated product events with sanitized payloads."""
    return as_product_events(entries(log, "product"))


def debounce_events(events: DataFrame, debounce_seconds: int = 3) -> DataFrame:
    """Drop events that follow an identical event by less than ``debounce_seconds`` in event time.

    Events are bucketed into tumbling windows of that length. Only a window's first event can be kept, and only the
    previous window's last event can suppress it, so a single aggregation is enough and no per-user sort is needed.
    """
    debounce_micros = int(debounce_seconds) * 1_000_000
    window_id = floor_div("unix_micros(logged_at)", debounce_micros)
    windowed_events = events.selectExpr(
        "*", f"stack(2, {window_id}, true, {window_id} + 1, false) AS (slot, is_inside)"
    )
    windows = windowed_events.groupBy(*EVENT_DEDUP_KEY, "slot").agg(
        *to_aliased_columns(
            first="min(struct(logged_at, seq)) FILTER (WHERE is_inside)",
            previous="max(logged_at) FILTER (WHERE NOT is_inside)",
        )
    )
    is_repeat = (
        f"unix_micros(first.logged_at) - unix_micros(previous) < {debounce_micros}"
    )
    debounced = windows.filter(f"first IS NOT NULL AND ({is_repeat}) IS NOT TRUE")
    return debounced.selectExpr("first.seq", "first.logged_at", *EVENT_DEDUP_KEY)


# Bucket labels and their inclusive lower bounds. Exact counts could identify a user.
COUNT_BUCKETS = {"101_plus": 101, "21_100": 21, "6_20": 6, "2_5": 2, "1": 1}
QUERY_LENGTH_BUCKETS = {
    "101_plus": 101,
    "31_100": 31,
    "11_30": 11,
    "4_10": 4,
    "1_3": 1,
    "0": 0,
}


def usage_by_bucket(events: DataFrame) -> DataFrame:
    """Count users and events by event name and per-user frequency bucket. Null actors count as a single user."""
    per_user = events.groupBy("name", "actor").agg(
        *to_aliased_columns(events="count(*)")
    )
    bucket = case_when(
        {
            label: f"events >= {lower_bound}"
            for label, lower_bound in COUNT_BUCKETS.items()
        }
    )
    return (
        with_columns(per_user, bucket=bucket)
        .groupBy("name", "bucket")
        .agg(*to_aliased_columns(users="count(*)", events="sum(events)"))
    )


def searches_by_length(rows: DataFrame) -> DataFrame:
    """Count users and searches by event name and ``query`` length bucket. The query text is not retained."""
    query_members = f"""filter({extract_scalar_members("payload")}, member -> member.name = 'query' AND member.value LIKE '"%')"""
    with_length = with_columns_no_pushdown(
        rows,
        length=let(
            "query",
            f"get({query_members}, 0).value",
            f"length({decode_json_string('query')})",
        ),
    )
    bucket = case_when(
        {
            label: f"length >= {lower_bound}"
            for label, lower_bound in QUERY_LENGTH_BUCKETS.items()
        }
    )
    per_user = (
        with_columns(with_length.filter("length IS NOT NULL"), bucket=bucket)
        .groupBy("name", "bucket", "actor")
        .count()
    )
    return per_user.groupBy("name", "bucket").agg(
        *to_aliased_columns(users="count(*)", events="sum(count)")
    )


def flag_repeats_by_arrival(
    events: DataFrame, last_seen: DataFrame, key: str, debounce_seconds: int = 3
) -> DataFrame:
    """Set ``is_repeat`` on events logged less than ``debounce_seconds`` from the previous arrival for their ``key``.

    ``last_seen`` holds the ``seq`` and ``logged_at`` of the last processed event for each key. Out-of-order events at
    or before that ``seq`` can no longer be evaluated; their ``overtaken_by`` is set to that ``seq``.
    """
    with_last_seen = join_null_safe(
        events,
        select_columns(last_seen, key, seen_seq="seq", seen_at="logged_at"),
        [key],
    )
    flagged = with_columns(
        with_last_seen, overtaken_by="if(seq <= seen_seq, seen_seq, NULL)"
    )
    ordered = order_groups(flagged, [key], ["seq"], has_large_group(events, [key]))
    with_previous = ordered.last_before(
        "previous", "if(overtaken_by IS NULL, logged_at, NULL)"
    ).rows
    gap_micros = (
        "abs(unix_micros(logged_at) - unix_micros(coalesce(previous, seen_at)))"
    )
    is_repeat = f"({gap_micros} < {int(debounce_seconds) * 1_000_000}) IS TRUE"
    return select_columns(
        with_previous, _EVENT_COLUMNS, "overtaken_by", is_repeat=is_repeat
    )


# Keys whose values must be redacted, and truncation limits for all other values.
_SECRET_KEY = re.compile(
    "authorization|cookie|pass|secret|token|credential|api.?key",
    re.IGNORECASE | re.DOTALL,
)
_MAX_STRING_LENGTH = 800
_MAX_COLLECTION_SIZE = 30
_MAX_DEPTH = 5


def _redact_value(value: Any, depth: int) -> Any:
    if isinstance(value, str) and (excess := len(value) - _MAX_STRING_LENGTH) > 0:
        return f"{value[:_MAX_STRING_LENGTH]}…(truncated {excess} chars)"
    if not isinstance(value, (dict, list)):
        return value
    if depth >= _MAX_DEPTH:
        return "[TRUNCATED_DEPTH]"
    excess = len(value) - _MAX_COLLECTION_SIZE
    if isinstance(value, list):
        elements = [
            _redact_value(element, depth + 1)
            for element in value[:_MAX_COLLECTION_SIZE]
        ]
        return [*elements, f"[TRUNCATED_ITEMS {excess}]"] if excess > 0 else elements
    members = {
        key: (
            "[REDACTED]"
            if _SECRET_KEY.search(key)
            else _redact_value(member, depth + 1)
        )
        for key, member in islice(value.items(), _MAX_COLLECTION_SIZE)
    }
    return members | {"__truncatedKeys": excess} if excess > 0 else members


def redact(payload: str | None) -> str | None:
    """Return the payload as compact JSON with secrets redacted and large values truncated, or None for invalid JSON."""
    sentinel = object()
    value = load(payload, default=sentinel)
    return None if value is sentinel else dump_json(_redact_value(value, 0))


def extract_redacted_errors(log: DataFrame) -> DataFrame:
    """Return deduplicated error entries with ``redact`` applied to their payloads."""
    return entries(log, "error").select(
        "seq", apply_row_udf(redact, "STRING", "payload").alias("redacted")
    )

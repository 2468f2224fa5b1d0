"""Streaming jobs over the application log: usage event deduplication and crawl progress aggregation."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)

from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.payloads import ANY, as_whole_number, parse_payload
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    to_aliased_columns,
    select_columns,
)
from hireloom.operators import app_log
from hireloom.operators.grouping import first_per_group
from hireloom.session import materialize, use_disk_state
from hireloom.sources.layout import Layout
from hireloom.sources.store import Store
from hireloom.sources.tables import APP_LOG, Table
from hireloom.streaming.runner import create_store_writer, replay

_EVENT_SCHEMA = (
    "seq BIGINT, logged_at TIMESTAMP, actor STRING, name STRING, clean_payload STRING"
)
USAGE_EVENTS = Table("usage_events", _EVENT_SCHEMA)
PROCESSED_EVENTS = Table("usage_events_judged", "seq BIGINT", layout=Layout(("seq",)))
OUT_OF_ORDER_EVENTS = Table(
    "usage_events_misordered", f"{_EVENT_SCHEMA}, overtaken_by BIGINT"
)
_OCCURRENCE_SCHEMA = "identity STRING, seq BIGINT, micros BIGINT"

# Counters reported by crawlers, as a mapping from column name to payload key.
_COUNTERS = {
    re.sub("[A-Z]", r"_\g<0>", key).lower(): key
    for key in """termsProcessed termsTotal listPagesProcessed listPagesTotal jobCardsFound jobPagesEnqueued
    jobPagesSkipped jobPagesProcessed""".split()
}
_COUNTER_COLUMNS = ", ".join(f"{counter} BIGINT" for counter in _COUNTERS)
_COUNTER_SEQ_COLUMNS = ", ".join(f"{counter}_seq BIGINT" for counter in _COUNTERS)
SOURCE_PROGRESS = Table(
    "crawl_source_progress",
    f"run_id STRING, source STRING, {_COUNTER_COLUMNS}, {_COUNTER_SEQ_COLUMNS}",
    key=("run_id", "source"),
    layout=Layout(("run_id",)),
)
RUN_PROGRESS = Table(
    "crawl_progress", f"run_id STRING, sources BIGINT, {_COUNTER_COLUMNS}", ("run_id",)
)


class OutOfOrderError(RuntimeError):
    """A new event arrived after a matching event with a higher ``seq``, which should have been deduplicated against it."""


class _LastSeenProcessor(StatefulProcessor):
    """Track the latest occurrence of each event key and emit the one stored before the current micro-batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._last = handle.getValueState("last", "seq BIGINT, micros BIGINT")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        latest = max(rows, key=lambda row: row.seq)
        previous = self._last.get()
        if previous is None or latest.seq > previous[0]:
            self._last.update((latest.seq, latest.micros))
        if previous is not None:
            yield Row(identity=key[0], seq=previous[0], micros=previous[1])


def _latest_per_arrow_batch(sightings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ordered = sightings.sort_by([("seq", "descending")])
    yield ordered.take(pc.index_in(ordered["identity"].unique(), ordered["identity"]))


def usage_event_writer(
    store: Store,
    log: DataFrame,
    quiet_seconds: int = 3,
    set_aside_misordered: bool = False,
) -> DataStreamWriter:
    """Append cleaned usage events, dropping duplicates within ``quiet_seconds``; each occurrence resets the window.

    Each event's last occurrence is kept in keyed state with no TTL, so a micro-batch accesses only its own keys.
    Only per-Arrow-batch summaries reach the stateful operator; the events themselves bypass it, so all copies of an
    event are never shuffled to a single task. Redeliveries are dropped. An out-of-order event fails the stream with
    ``OutOfOrderError``, including on every restart, unless ``set_aside_misordered`` is set, which quarantines such
    events in ``OUT_OF_ORDER_EVENTS``.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        batch = materialize(batch)
        incoming = first_per_group(
            batch.filter("NOT is_earlier"), ["seq"], ["logged_at"]
        )
        events = incoming.join(
            batch_store.read_matching(PROCESSED_EVENTS, incoming, ["seq"]),
            "seq",
            "left_anti",
        )
        flagged = materialize(
            app_log.flag_repeats_by_arrival(
                events, batch.filter("is_earlier"), "identity", quiet_seconds
            )
        )
        appends = {
            USAGE_EVENTS: flagged.filter("overtaken_by IS NULL AND NOT is_repeat"),
            PROCESSED_EVENTS: flagged,
        }
        if late_event := (
            out_of_order := flagged.filter("overtaken_by IS NOT NULL")
        ).first():
            if not set_aside_misordered:
                raise OutOfOrderError(
                    f"event {late_event.seq} arrived out of order, after event {late_event.overtaken_by}"
                )
            appends[OUT_OF_ORDER_EVENTS] = out_of_order
        batch_store.commit(append=appends)

    use_disk_state(store.spark)
    dedup_hash = f"sha2(to_json(array({', '.join(app_log.EVENT_DEDUP_KEY)})), 224)"
    events = with_columns(
        app_log.as_product_events(log.filter("kind = 'product' AND seq IS NOT NULL")),
        identity=dedup_hash,
    )
    occurrences = select_columns(
        events, "identity seq", micros="unix_micros(logged_at)"
    )
    summaries = map_arrow_batches(
        occurrences, _latest_per_arrow_batch, _OCCURRENCE_SCHEMA
    )
    previous = summaries.groupBy("identity").transformWithState(
        _LastSeenProcessor(), _OCCURRENCE_SCHEMA, "Append", "None"
    )
    previous = select_columns(
        previous,
        "identity seq",
        logged_at="timestamp_micros(micros)",
        is_earlier="true",
    )
    combined = with_columns(events, is_earlier="false").unionByName(
        previous, allowMissingColumns=True
    )
    return create_store_writer(store, "usage-events", combined, process_batch)


def parse_progress_reports(log: DataFrame) -> DataFrame:
    """Parse each report's run, source and counters, recording the report's ``seq`` for every non-null counter."""
    progress_logs = log.filter(
        "kind = 'progress' AND name IS NOT NULL AND target_id IS NOT NULL"
    )
    parsed = with_columns_no_pushdown(
        progress_logs,
        body=parse_payload("payload", dict.fromkeys(_COUNTERS.values(), ANY)),
    )
    counter_exprs = {
        counter: as_whole_number(f"body.{key}") for counter, key in _COUNTERS.items()
    }
    reports = select_columns(
        parsed.filter("body IS NOT NULL"),
        "seq",
        run_id="target_id",
        source="name",
        **counter_exprs,
    )
    return with_columns(
        reports,
        **{
            f"{counter}_seq": f"if({counter} IS NULL, NULL, seq)"
            for counter in counter_exprs
        },
    ).drop("seq")


def get_latest_counters(reports: DataFrame) -> DataFrame:
    """Return the latest reported value of each counter per run and source, with the same schema as ``reports``."""
    counter_exprs = {
        counter: f"coalesce(max_by({counter}, {counter}_seq), max({counter}), 0)"
        for counter in _COUNTERS
    }
    seq_exprs = {f"{counter}_seq": f"max({counter}_seq)" for counter in _COUNTERS}
    return reports.groupBy("run_id", "source").agg(
        *to_aliased_columns(**counter_exprs, **seq_exprs)
    )


def progress_writer(store: Store, log: DataFrame) -> DataStreamWriter:
    """Upsert progress totals across all sources for each run that appears in a micro-batch.

    Reports are merged by ``seq`` with the stored rows for their run, no matter how late they arrive. The stream
    itself is therefore stateless, and completed runs add no overhead.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        incoming = materialize(get_latest_counters(parse_progress_reports(batch)))
        existing = batch_store.read_matching(SOURCE_PROGRESS, incoming, ["run_id"])
        source_progress = get_latest_counters(incoming.unionByName(existing))
        aggregations = to_aliased_columns(
            sources="count(*)",
            **{counter: f"try_sum({counter})" for counter in _COUNTERS},
        )
        batch_store.commit(
            upsert={
                SOURCE_PROGRESS: source_progress,
                RUN_PROGRESS: source_progress.groupBy("run_id").agg(*aggregations),
            }
        )

    return create_store_writer(
        store, "crawl-progress", log.filter("kind = 'progress'"), process_batch
    )


def stream_repeat_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return usage events, each deduplicated on arrival against its previous occurrence."""
    return replay(
        APP_LOG, usage_event_writer, spark, data_dir, [USAGE_EVENTS, PROCESSED_EVENTS]
    ).read(USAGE_EVENTS)


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all partial progress reports and return the totals for each crawl run."""
    return replay(APP_LOG, progress_writer, spark, data_dir).read(RUN_PROGRESS)

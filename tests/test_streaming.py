"""Test that streaming results are independent of micro-batch boundaries, restarts and batch replays."""

import json
import os
import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom.plans.clicks import CLICKS, click_ingest
from hireloom.plans.jobs import merge_patches, purge_jobs
from hireloom.plans.stages import get_tracked_applications
from hireloom.sources.store import Store
from hireloom.sources.tables import (
    APP_LOG,
    FEED_RECORDS,
    JOBS,
    LINK_HITS,
    MAIL_FETCHES,
    STAGE_EVENTS,
)
from hireloom.streaming import clicks, inbox, listings, logs, revisions, stages
from hireloom.streaming.runner import run_available_now, read_stream
from tests.support import (
    arrow_schema,
    make_mail_fetch,
    make_df,
    make_click,
    job,
    link,
    logged,
    message,
    record,
    request,
    values,
)


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    """Run a stream over the given batches, simulating a crash and restart right after the first commit."""

    def run(store: Store, table, make_writer, *batches: list[dict]) -> Store:
        source_dir = Path(table.path(tmp_path))
        source_dir.mkdir()

        def write_batch(index: int) -> None:
            pq.write_table(
                pa.Table.from_pylist(batches[index], arrow_schema(table)),
                source_dir / f"{index}.parquet",
            )
            os.utime(source_dir / f"{index}.parquet", (index + 1, index + 1))

        def run_query() -> None:
            run_available_now(
                make_writer(
                    store.reopened(),
                    read_stream(spark, table, str(tmp_path), files_per_batch=1),
                )
            )

        def commit_and_crash(self, original_commit=Store.commit, **changes) -> None:
            original_commit(self, **changes)
            raise RuntimeError("power cut")

        write_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Store, "commit", commit_and_crash)
            run_query()
        for index in range(1, len(batches)):
            write_batch(index)
        run_query()
        return store.reopened()

    return run


def test_clicks_are_appended_exactly_once(store_of, stream):
    store = store_of(tracer_links=[link("a", "job")])
    store = stream(
        store,
        LINK_HITS,
        clicks.click_writer,
        [make_click("a", 9), make_click("a", 9), make_click("b", 9)],
        [make_click("a", 1)],
    )
    assert values(store.read(CLICKS), "clicked_at") == [1, 9, 9]


def test_late_clicks_are_aggregated_by_event_date(store_of, stream):
    first_batch = [
        make_click("a", 1, ip="192.0.2.1"),
        make_click("a", 40 * 86400, user_agent="wget"),
    ]
    late_batch = [
        make_click("a", 2, ip="192.0.2.9"),
        make_click("a", 3, ip="198.51.100.1"),
        make_click("a", 4),
    ]
    store = stream(
        store_of(tracer_links=[link("a", "job")]),
        LINK_HITS,
        clicks.daily_clicks_writer,
        first_batch,
        late_batch,
    )
    assert values(
        store.read(clicks.DAILY_CLICKS), "click_count bot_clicks unique_opens"
    ) == [(1, 1, 1), (4, 0, 2)]


def test_deduplicates_listings_within_a_run_across_batches(store_of, stream):
    def make_listing(seq, listing_id, url, run_id="run"):
        return record(seq, "adzuna", {"id": listing_id, "redirect_url": url}, run_id)

    second_batch = [
        make_listing(3, 1, "same id"),
        make_listing(4, 7, "first"),
        make_listing(5, 1, "next run", "next"),
    ]
    store = store_of(jobs=[job("a", job_url="stored")])
    first_batch = [make_listing(1, 1, "first"), make_listing(2, 2, "stored")]
    store = stream(
        store, FEED_RECORDS, listings.listing_writer, first_batch, second_batch
    )
    assert values(store.read(JOBS), "job_url") == ["first", "next run", "stored"]


def test_redelivered_stage_request_is_applied_once(store_of, stream):
    close_request = request(
        1, "stage_log", "a", {"toStage": "closed", "occurredAt": 50}
    )
    second_batch = [
        request(2, "stage_log", "a", {"toStage": "applied", "occurredAt": 5}),
        request(3, "stage_log", "a", "{"),
        close_request,
    ]
    store = stream(
        store_of(jobs=[job("a")]),
        APP_LOG,
        stages.stage_writer,
        [close_request],
        second_batch,
    )
    assert values(
        get_tracked_applications(store), "requests last_seq status closed_at"
    ) == [(2, 2, "applied", 50)]
    assert values(store.read(STAGE_EVENTS), "occurred_at") == [5, 50]


def test_emits_revision_changes_only_for_affected_status_filters(
    spark, tmp_path, stream
):
    ready_job = job("a", status="ready", updated_at="2")
    skipped_job = job("b", status="skipped", updated_at="10")
    store = Store(spark, str(tmp_path / "store"), str(tmp_path))
    store = stream(store, JOBS, revisions.revision_writer, [ready_job], [skipped_job])
    current_revisions = [
        "2:1:processing,ready",
        "2:2:all",
        "none:0:applied,in_progress",
    ]
    assert values(store.read(revisions.REVISIONS), "revision") == current_revisions
    assert values(store.read(revisions.REVISION_CHANGES), "revision") == [
        "2:1:all",
        *current_revisions,
    ]


def test_mail_upserts_preserve_terminal_status_and_emit_auto_links_once(
    store_of, stream
):
    strong_match = ("a", 99.0, "offer")
    weak_match = ("a", 60.0, "onsite")
    store = store_of(
        jobs=[job("a", status="applied")],
        inbox_messages=[message("manual", processing_status="manual_linked")],
    )
    first_batch = [
        make_mail_fetch(1, "early", strong_match),
        make_mail_fetch(2, "late", weak_match),
    ]
    second_batch = [
        make_mail_fetch(3, "early", weak_match),
        make_mail_fetch(4, "late", strong_match),
        make_mail_fetch(5, "late", strong_match),
        make_mail_fetch(6, "manual", strong_match),
    ]
    store = stream(store, MAIL_FETCHES, inbox.inbox_writer, first_batch, second_batch)
    columns = "external_message_id processing_status match_confidence upserts is_new auto_link_seq"
    assert values(inbox.get_upserted_messages(store), columns) == [
        ("early", "auto_linked", 60, 2, True, 1),
        ("late", "auto_linked", 99, 3, True, 4),
        ("manual", "manual_linked", 99, 1, False, None),
    ]


def test_deduplicates_usage_events_in_arrival_order_across_batches(store_of, stream):
    def make_event(seq, time_offset):
        return logged(seq, "product", "click", None, None, after=time_offset)

    batches = [make_event(1, 10), make_event(2, 12)], [
        make_event(3, 14),
        make_event(1, 10),
        make_event(4, 11),
        make_event(5, 9),
    ]
    store = stream(store_of(), APP_LOG, logs.usage_event_writer, *batches)
    assert values(store.read(logs.USAGE_EVENTS), "seq") == [1, 4]


def test_progress_uses_latest_reported_value_per_counter(store_of, stream):
    def make_report(seq, source, **counters):
        return logged(seq, "progress", source, "run", counters)

    first_batch = [
        make_report(5, "indeed", termsTotal=9, jobCardsFound=4),
        make_report(2, "adzuna", termsTotal=1),
    ]
    second_batch = [
        make_report(1, "indeed", termsTotal=70, termsProcessed=2),
        make_report(6, "indeed", termsTotal="8", jobCardsFound=3),
    ]
    store = stream(store_of(), APP_LOG, logs.progress_writer, first_batch, second_batch)
    assert values(
        store.read(logs.RUN_PROGRESS),
        "sources terms_total terms_processed job_cards_found",
    ) == [(2, 10, 2, 3)]


def test_out_of_order_event_fails_stream_unless_quarantine_is_enabled(
    spark, store_of, stream, tmp_path
):
    store = store_of()
    batches = [
        [logged(seq, "product", "click", None, None) for seq in batch_seqs]
        for batch_seqs in ([20], [10, 22])
    ]
    with pytest.raises(StreamingQueryException, match="event 10 arrived out of order"):
        stream(store, APP_LOG, logs.usage_event_writer, *batches)
    run_available_now(
        logs.usage_event_writer(
            store, read_stream(spark, APP_LOG, str(tmp_path)), set_aside_misordered=True
        )
    )
    assert values(
        store.reopened().read(logs.OUT_OF_ORDER_EVENTS), "seq overtaken_by"
    ) == [(10, 20)]
    assert values(store.reopened().read(logs.USAGE_EVENTS), "seq") == [20]


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new source file, process all available data, and return the last micro-batch's progress."""

    def run(store: Store, table, make_writer, rows: list[dict]) -> dict:
        (source_dir := Path(table.path(tmp_path))).mkdir(exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(table)),
            source_dir / f"{len(os.listdir(source_dir))}.parquet",
        )
        writer = make_writer(store.reopened(), read_stream(spark, table, str(tmp_path)))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return json.loads(query.lastProgress.json)

    return run


def test_hot_key_batch_updates_only_one_state_row(store_of, deliver):
    store = store_of()
    make_event = partial(
        logged, kind="product", name="click", target_id=None, payload=None, after=0
    )
    deliver(
        store,
        APP_LOG,
        logs.usage_event_writer,
        [make_event(seq, actor=str(seq)) for seq in range(1_000)],
    )
    progress = deliver(
        store,
        APP_LOG,
        logs.usage_event_writer,
        [make_event(seq, actor="7") for seq in range(1_000, 3_000)],
    )
    (state,) = progress["stateOperators"]
    assert (state["numRowsTotal"], state["numRowsUpdated"]) == (1_000, 1)
    assert store.reopened().read(logs.USAGE_EVENTS).count() == 1_000


def test_crawl_progress_stream_has_no_stateful_operators(store_of, deliver):
    reports = [
        logged(seq, "progress", "indeed", f"run {seq}", {"termsTotal": 1})
        for seq in range(100)
    ]
    assert (
        deliver(store_of(), APP_LOG, logs.progress_writer, reports)["stateOperators"]
        == []
    )


def test_listing_deduplication_state_includes_urls_from_other_writers(
    spark, store_of, deliver
):
    def ingest_urls(first_seq: int, *urls: str) -> dict:
        records = [
            record(seq, "gradcracker", {"url": url, "title": str(seq)})
            for seq, url in enumerate(urls, first_seq)
        ]
        return deliver(store, FEED_RECORDS, listings.listing_writer, records[::-1])

    store = store_of(jobs=[job("a", job_url="seeded"), job("b", job_url="also seeded")])
    ingest_urls(1, "new", "seeded", "new")
    store.reopened().commit(
        append={
            JOBS: make_df(
                spark, JOBS, [job("c", job_url="by hand"), job("d", job_url="too")]
            )
        }
    )
    # Corrupt the table that seeded the state so that any attempt to read it again fails.
    seed_path = Path(JOBS.path(store.data_dir))
    original_bytes = seed_path.read_bytes()
    seed_path.write_text("made unreadable for the test")
    ingest_urls(4, "by hand", "also seeded", "newer", "new")
    progress = ingest_urls(8, "too", "newer", "newest")
    seed_path.write_bytes(original_bytes)

    inserted_jobs = values(
        store.reopened().read(JOBS).filter("title != 'Cook'"), "job_url title"
    )
    assert inserted_jobs == [("new", "1"), ("newer", "6"), ("newest", "10")]
    assert all(
        "rocksdbGetCount" in state["customMetrics"]
        for state in progress["stateOperators"]
    )
    assert len(os.listdir(f"{store.root}/streams/listings-urls")) == 2


def test_purged_url_is_imported_unless_restored_or_previously_inserted_by_stream(
    spark, store_of, deliver
):
    urls = ["purged", "back by hand", "kept", "streamed"]

    def make_feed_records(run_id: int) -> list[dict]:
        payloads = [{"url": url, "title": "New"} for url in urls]
        return [
            record(seq, "gradcracker", payload, str(run_id))
            for seq, payload in enumerate(payloads, 10 * run_id)
        ]

    jobs_to_purge = [job(url, job_url=url) for url in urls[:2]]
    store = store_of(
        jobs=[*jobs_to_purge, job("kept", job_url="kept", status="applied")],
        feed_records=make_feed_records(0),
    )
    deliver(store, FEED_RECORDS, listings.listing_writer, make_feed_records(0))
    purge_jobs(store.reopened(), "discovered", None)
    store.reopened().commit(
        append={JOBS: make_df(spark, JOBS, [job("again", job_url="back by hand")])}
    )
    for run_id in (1, 2):
        deliver(store, FEED_RECORDS, listings.listing_writer, make_feed_records(run_id))

    expected = [("back by hand", "Cook"), ("kept", "Cook"), ("purged", "New")]
    assert values(store.reopened().read(JOBS), "job_url title") == expected
    assert values(listings.stream_listing_import(spark, store.root), "job_url seq") == [
        ("purged", 10)
    ]


def test_revision_tokens_update_without_table_scan_and_match_full_recompute(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr("hireloom.operators.revisions.KEPT_TIMES", 2)
    rng = random.Random(1)
    statuses = ["ready", "processing", "applied", "expired"]
    jobs = {
        str(n): job(str(n), status=rng.choice(statuses), updated_at=f"5{n % 7}")
        for n in range(40)
    }
    store = store_of(jobs=list(jobs.values()))
    seed_path = Path(JOBS.path(store.data_dir))
    original_bytes = seed_path.read_bytes()

    def commit_and_verify(**changes: list[dict]) -> None:
        jobs.update((row["id"], row) for rows in changes.values() for row in rows)
        store.reopened().commit(
            **{
                mode: {JOBS: make_df(spark, JOBS, rows)}
                for mode, rows in changes.items()
            }
        )
        run_available_now(
            revisions.revision_writer(store, read_stream(spark, JOBS, store.data_dir))
        )
        status_filters = {
            "all": statuses,
            "applied,in_progress": ["applied"],
            "processing,ready": statuses[:2],
        }
        rows = jobs.values()
        times_by_filter = {
            name: [row["updated_at"] for row in rows if row["status"] in included]
            for name, included in status_filters.items()
        }
        expected = [
            f"{max(times, default='none')}:{len(times)}:{name}"
            for name, times in times_by_filter.items()
        ]
        assert values(store.reopened().read(revisions.REVISIONS), "revision") == sorted(
            expected
        )

    commit_and_verify()
    seed_path.write_text("made unreadable for the test")
    commit_and_verify(upsert=[job("3", status="applied", updated_at="9")])
    commit_and_verify(append=[job("late", status="ready", updated_at="8")])
    commit_and_verify(
        upsert=[
            row | {"status": "expired", "updated_at": "1"}
            for row in jobs.values()
            if row["updated_at"] > "52"
        ]
    )
    seed_path.write_bytes(original_bytes)
    purge_jobs(store.reopened(), "expired", None)
    jobs = {job_id: row for job_id, row in jobs.items() if row["status"] != "expired"}
    commit_and_verify()


def test_dry_runs_on_populated_store_do_not_double_count_clicks(spark, store_of):
    store = store_of(
        tracer_links=[link("a", "job")], link_hits=[make_click("a"), make_click("a")]
    )
    for make_writer in (clicks.click_writer, clicks.daily_clicks_writer):
        run_available_now(
            make_writer(store, read_stream(spark, LINK_HITS, store.data_dir))
        )
    assert (
        click_ingest(spark, store.root).count()
        == clicks.stream_click_ingest(spark, store.root).count()
        == 2
    )
    assert values(clicks.stream_daily_clicks(spark, store.root), "click_count") == [2]


def test_stream_from_store_table_resumes_after_appends_and_compaction(spark, store_of):
    store = store_of(tracer_links=[link("a", "job")], link_hits=[make_click("a", 1)])
    for new_clicks in ([make_click("a", 2)], [make_click("a", 2), make_click("a", 3)]):
        store.reopened().commit(
            append={LINK_HITS: make_df(spark, LINK_HITS, new_clicks)}
        )
        run_available_now(
            clicks.click_writer(store, read_stream(spark, LINK_HITS, store.root))
        )
        store.reopened().compact(LINK_HITS)
    assert values(store.reopened().read(CLICKS), "clicked_at") == [1, 2, 2, 3]


def test_patch_changes_revision_token_once(spark, store_of):
    store = store_of(
        jobs=[job("a")], app_log=[request(1, "job_patch", "a", {"status": "ready"})]
    )

    def refresh_ready_tokens() -> list[str]:
        run_available_now(
            revisions.revision_writer(
                store.reopened(), read_stream(spark, JOBS, store.data_dir)
            )
        )
        changes_df = store.reopened().read(revisions.REVISION_CHANGES)
        return values(changes_df.filter("status_filter LIKE '%ready'"), "revision")

    assert refresh_ready_tokens() == ["none:0:processing,ready"]
    merge_patches(store, store.read(APP_LOG))
    patched_token = "2025-03-04T12:00:01.000Z:1:processing,ready"
    assert (
        refresh_ready_tokens()
        == refresh_ready_tokens()
        == [patched_token, "none:0:processing,ready"]
    )
    assert patched_token in values(
        revisions.stream_jobs_revision(spark, store.root), "revision"
    )
    assert stages.stream_stage_tracking(spark, store.root).isEmpty()

"""Tests that operations on a few keys or days read and rewrite only the matching partitions and buckets."""

import random
import re
from collections import defaultdict
from pathlib import Path

import pytest

from hireloom.operators.clicks import ClickFilter
from hireloom.plans import clicks, inbox, ingest, jobs, replay, stages
from hireloom.sources import layout, partitions
from hireloom.sources.tables import (
    APP_LOG,
    FEED_RECORDS,
    INBOX_MESSAGES,
    JOBS,
    LINK_HITS,
    MAIL_FETCHES,
    STAGE_EVENTS,
)
from hireloom.streaming.inbox import inbox_writer
from hireloom.streaming.logs import PROCESSED_EVENTS
from hireloom.streaming.runner import run_available_now, read_stream
from hireloom.streaming.stages import stage_writer
from tests.support import (
    event,
    make_mail_fetch,
    make_df,
    make_click,
    job,
    link,
    message,
    record,
    request,
    settings,
    values,
)

SECONDS_PER_DAY = 86_400


def collect_scan_metrics(spark, query, table) -> dict[str, int]:
    """Run a query and sum its scan metrics for a table: files, partitions and rows read after pruning."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (df := query()).collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    totals = defaultdict(int)
    for scan in map(leaves.apply, range(leaves.size())):
        if (
            scan.nodeName().startswith("Scan parquet")
            and f"/{table.name}" in scan.relation().location().toString()
        ):
            for name in filter(
                scan.metrics().contains, ("numFiles", "numPartitions", "numOutputRows")
            ):
                totals[name] += scan.metrics().apply(name).value()
    return totals


@pytest.fixture
def bucketed(store_of):
    """Return a factory for a store of 40 applications, each with two stage events and one message.

    Tables passed to the factory are compacted into four buckets.
    """

    def make_store(*tables, **rows):
        ids = list(map(str, range(40)))
        store = store_of(
            jobs=[job(job_id, status="applied") for job_id in ids],
            stage_events=[
                event(f"{job_id}-{ts}", job_id, ("applied", "onsite")[ts], ts)
                for job_id in ids
                for ts in (0, 1)
            ],
            inbox_messages=list(map(message, ids)),
            **rows,
        )
        for table in tables:
            store.compact(table, n_buckets=4)
        return store

    return make_store


def corrupt_other_buckets(store, table, condition: str) -> None:
    """Corrupt every bucket except the one matching `condition`, so that scanning any of them fails."""
    bucket_dirs = store.location(table)["folders"]
    unmatched_dirs = [
        bucket_dir
        for bucket_dir in bucket_dirs
        if store.spark.read.parquet(bucket_dir).filter(condition).isEmpty()
    ]
    assert len(unmatched_dirs) == 3
    for file in (
        file
        for bucket_dir in unmatched_dirs
        for file in Path(bucket_dir).glob("*.parquet")
    ):
        file.write_text("made unreadable for the test")


def test_single_key_micro_batch_reads_one_bucket_per_table(spark, bucketed):
    store = bucketed(
        *(JOBS, STAGE_EVENTS, INBOX_MESSAGES),
        app_log=[request(1, "stage_log", "7", {"toStage": "offer"})],
        mail_fetches=[make_mail_fetch(1, "9", ("7", 99.0, "offer"))],
    )
    lookup_keys = {
        JOBS: ("id", "7"),
        STAGE_EVENTS: ("application_id", "7"),
        INBOX_MESSAGES: ("external_message_id", "9"),
    }

    def read_by_key(table):
        column, key = lookup_keys[table]
        return store.reopened().read_matching(
            table, make_df(spark, table, [{column: key}]), [column]
        )

    for table, (column, key) in lookup_keys.items():
        assert (
            collect_scan_metrics(spark, lambda: read_by_key(table), table)[
                "numPartitions"
            ]
            == 1
        )
        corrupt_other_buckets(store, table, f"{column} = '{key}'")
    run_available_now(stage_writer(store, read_stream(spark, APP_LOG, store.data_dir)))
    run_available_now(
        inbox_writer(store, read_stream(spark, MAIL_FETCHES, store.data_dir))
    )
    assert values(read_by_key(JOBS), "status") == ["in_progress"]
    assert values(read_by_key(STAGE_EVENTS), "from_stage") == [None, None, "onsite"]
    assert values(read_by_key(INBOX_MESSAGES), "id processing_status") == [
        ("9", "auto_linked")
    ]


def read_job_by_id(store, job_id: str):
    return store.read_matching(JOBS, make_df(store.spark, JOBS, [job(job_id)]), ["id"])


def test_patch_and_bulk_action_read_only_target_job_bucket(spark, bucketed):
    store = bucketed(JOBS)
    processed_request = request(1, "job_patch", "8", {"title": "Baker"})
    jobs.merge_patches(store, make_df(spark, APP_LOG, [processed_request]))
    corrupt_other_buckets(store, JOBS, "id = '7'")
    patch = request(2, "job_patch", "7", {"title": "Chef", "status": "ready"})
    log_df = make_df(
        spark,
        APP_LOG,
        [
            processed_request,
            patch,
            request(3, "job_action", None, {"action": "skip", "jobIds": ["7"]}),
        ],
    )
    jobs.merge_patches(store, log_df)
    assert values(
        jobs.run_bulk_actions(store, log_df), "job_id status_before result"
    ) == [("7", "ready", "ok")]
    assert values(read_job_by_id(store, "7"), "title status") == [("Chef", "skipped")]


def test_inbox_sync_and_review_read_only_target_job_buckets(spark, bucketed):
    store = bucketed(JOBS, STAGE_EVENTS, INBOX_MESSAGES)
    corrupt_other_buckets(store, JOBS, "id = '7'")
    corrupt_other_buckets(store, STAGE_EVENTS, "application_id = '7'")
    synced_df = inbox.sync_inbox(
        store,
        make_df(
            spark, MAIL_FETCHES, [make_mail_fetch(1, "new", ("7", 70.0, "offer", True))]
        ),
    )
    suggested_job_approval = request(1, "inbox_approve", synced_df.first().id, {})
    explicit_job_approval = request(2, "inbox_approve", "9", {"jobId": "7"})
    decisions_df = inbox.review_inbox(
        store, make_df(spark, APP_LOG, [suggested_job_approval, explicit_job_approval])
    )
    assert values(decisions_df, "job_id verdict") == [("7", "approved")] * 2
    assert values(read_job_by_id(store, "7"), "status") == ["in_progress"]
    assert values(store.read(inbox.SYNC_RUNS), "sync_run_id discovered approved") == [
        ("earlier", 0, 1),
        ("sync", 1, 1),
    ]


def test_replay_reads_only_target_job_buckets(spark, bucketed):
    store = bucketed(JOBS, STAGE_EVENTS)
    corrupt_other_buckets(store, JOBS, "id = '7'")
    corrupt_other_buckets(store, STAGE_EVENTS, "application_id = '7'")
    requests = [
        request(1, "job_patch", "7", {"title": "Chef"}),
        request(2, "stage_log", "7", {"toStage": "offer"}),
    ]
    replay.replay_requests(store, make_df(spark, APP_LOG, requests))
    assert values(read_job_by_id(store, "7"), "title status") == [
        ("Chef", "in_progress")
    ]
    assert values(
        spark.read.parquet(*store.last_change(STAGE_EVENTS)), "from_stage to_stage"
    ) == [("onsite", "offer")]


def test_manual_import_finds_existing_urls_in_bucketed_and_appended_jobs(
    spark, bucketed
):
    store = bucketed(JOBS)
    listing = {"title": "Baker", "employer": "Acme", "jobDescription": "Bread"}
    store.commit(append={JOBS: make_df(spark, JOBS, [job("40")])})
    records = [
        record(n, "manual", {"job": listing | {"jobUrl": f"https://board.example/{n}"}})
        for n in (7, 40, 41)
    ]
    results_df = ingest.import_manual_listings(
        store, make_df(spark, FEED_RECORDS, records)
    )
    assert values(results_df, "seq result") == [
        (7, "existing"),
        (40, "existing"),
        (41, "created"),
    ]


def test_key_pruning_is_skipped_only_for_small_unchanged_input(
    spark, bucketed, monkeypatch
):
    store, keys_df = bucketed(), spark.range(7, 8)
    assert (
        partitions.read_pruned_by_keys(
            store, JOBS, keys_df, id="string(raise_error('looked at'))"
        ).count()
        == 40
    )
    monkeypatch.setattr(partitions, "SMALL_INPUT_BYTES", 0)
    assert values(
        partitions.read_pruned_by_keys(store, JOBS, keys_df, id="string(id)"), "id"
    ) == ["7"]


@pytest.mark.parametrize(
    "apply_requests", [stages.correct_events, replay.replay_requests]
)
def test_event_edits_rewrite_only_affected_partitions(spark, bucketed, apply_requests):
    store = bucketed(STAGE_EVENTS)

    def count_rewritten_partitions(*requests) -> int:
        dirs_before = set(store.location(STAGE_EVENTS)["folders"])
        apply_requests(store, make_df(spark, APP_LOG, list(requests)))
        return len(dirs_before - set(store.location(STAGE_EVENTS)["folders"]))

    assert count_rewritten_partitions(request(1, "stage_delete", "unknown")) == 0
    assert (
        count_rewritten_partitions(
            request(2, "stage_edit", "7-0", {"toStage": "offer"}),
            request(3, "stage_delete", "7-1"),
        )
        == 1
    )
    assert values(
        store.read(STAGE_EVENTS).groupBy("to_stage").count(), "to_stage count"
    ) == [
        ("applied", 39),
        ("offer", 1),
        ("onsite", 39),
    ]
    assert values(store.read(JOBS).filter("status != 'applied'"), "id outcome") == [
        ("7", "offer_accepted")
    ]


def test_first_edit_buckets_large_log_and_appended_events_are_rewritten_separately(
    spark, bucketed, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 1_000)
    store = bucketed()
    store.commit(
        append={
            STAGE_EVENTS: make_df(
                spark, STAGE_EVENTS, [event("recent", "7", "offer", 9)]
            )
        }
    )
    stages.correct_events(
        store, make_df(spark, APP_LOG, [request(1, "stage_delete", "3-1")])
    )
    appended_dir, *bucket_dirs = store.location(STAGE_EVENTS)["folders"]
    assert len(bucket_dirs) == layout.bucket_count(bucket_dirs) > 1
    stages.correct_events(
        store, make_df(spark, APP_LOG, [request(2, "stage_delete", "recent")])
    )
    assert store.location(STAGE_EVENTS)["folders"][:-1] == bucket_dirs
    assert store.read(STAGE_EVENTS).count() == 80 + 1 - 2


def test_lookup_scans_one_row_group_regardless_of_table_size(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_GROUP", 500)
    for size in (2_000, 20_000):
        store = store_of()
        jobs_df = spark.range(0, size, 1, 1).selectExpr(
            "md5(string(id)) AS id", "string(id) AS job_url"
        )
        store.commit(replace={JOBS: jobs_df})
        ids_df = spark.range(7, 8).selectExpr("md5(string(id))")
        for lookup_keys in (
            {"ids": ids_df, "urls": []},
            {"ids": [], "urls": ["7", *(f"{i}x" for i in range(50))]},
        ):
            assert collect_scan_metrics(
                spark,
                lambda: jobs.job_lookup(spark, store.root, statuses=[], **lookup_keys),
                JOBS,
            ) == {
                "numFiles": 1,
                "numOutputRows": 500,
            }


@pytest.mark.parametrize("most_named", [0, 1_000])
def test_key_list_and_range_filters_match_same_rows_in_buckets_and_upserts(
    spark, bucketed, monkeypatch, most_named
):
    monkeypatch.setattr(layout, "MOST_NAMED_KEYS", most_named)
    store = bucketed(JOBS)
    # The last id is deliberately invalid UTF-8.
    edge_case_df = spark.sql(
        "SELECT explode(array('7', NULL, \"it's\", string(X'FF'))) AS id, 'Chef' AS title"
    )
    store.commit(upsert={JOBS: edge_case_df})
    for keys_sql, expected_count in (
        ("'7', '8', '8', 'x'", 2),
        ('NULL, "it\'s"', 2),
        ("'1', string(X'FF')", 2),
        ("'x'", 0),
    ):
        keys_df = spark.sql(f"SELECT explode(array({keys_sql})) AS id")
        assert store.read_matching(JOBS, keys_df, ["id"]).count() == expected_count
    assert store.read_matching(JOBS, keys_df.limit(0), ["id"]).isEmpty()


def test_single_day_report_reads_only_matching_partition_files(spark, store_of):
    store = store_of(tracer_links=[link("a", "job")])
    for batch_index in range(2):
        clicks.ingest_clicks(
            store,
            make_df(
                spark,
                LINK_HITS,
                [
                    make_click("a", day * SECONDS_PER_DAY + batch_index)
                    for day in range(10, 15)
                ],
            ),
        )

    def build_report():
        return clicks.click_link_stats(
            spark,
            store.root,
            ClickFilter(12 * SECONDS_PER_DAY, 13 * SECONDS_PER_DAY - 1),
        )

    assert re.search(
        r"PartitionFilters: \[[^\]]*day",
        build_report()._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        collect_scan_metrics(spark, build_report, clicks.CLICKS)["numFiles"]
        == build_report().first().click_count
        == 2
    )

    clicks.ingest_clicks(
        store, make_df(spark, LINK_HITS, [make_click("a", -5), make_click("a", 2**40)])
    )
    for period in (ClickFilter(end=0), ClickFilter(start=2**39)):
        assert (
            clicks.click_link_stats(spark, store.root, period).first().click_count == 1
        )


def listed_partitions(df, table) -> set[str]:
    """Return the table partitions in Spark's file listing for a query, whether or not they are scanned."""
    return {
        Path(file).parent.name for file in df.inputFiles() if f"/{table.name}/" in file
    }


def test_report_lists_only_partitions_in_time_range(spark, store_of):
    store = store_of(tracer_links=[link("a", "job")])
    null_partition = "day=__HIVE_DEFAULT_PARTITION__"
    timestamps = [
        -5,
        0,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY - 1,
        2 * SECONDS_PER_DAY,
        2**40,
    ]
    for batch in (timestamps[::2], timestamps[1::2]):
        clicks.ingest_clicks(
            store, make_df(spark, LINK_HITS, [make_click("a", ts) for ts in batch])
        )
    expected_by_period = {
        (SECONDS_PER_DAY, 2 * SECONDS_PER_DAY - 1): ({"day=1970-01-02"}, 2),
        (SECONDS_PER_DAY - 1, SECONDS_PER_DAY): (
            {"day=1970-01-01", "day=1970-01-02"},
            2,
        ),
        (None, 0): ({null_partition, "day=1970-01-01"}, 2),
        (2 * SECONDS_PER_DAY, None): ({"day=1970-01-03", null_partition}, 2),
        (9 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY): (set(), 0),
    }
    for period, expected in expected_by_period.items():
        report_df = clicks.click_link_stats(spark, store.root, ClickFilter(*period))
        assert (
            listed_partitions(report_df, clicks.CLICKS),
            report_df.first().click_count,
        ) == expected


def test_lookup_lists_only_buckets_matching_keys(spark, bucketed):
    store = bucketed(JOBS)
    by_id_df = store.read_matching(JOBS, make_df(spark, JOBS, [job("7")]), ["id"])
    by_url_df = store.read_matching(JOBS, make_df(spark, JOBS, [job("7")]), ["job_url"])
    assert [len(listed_partitions(df, JOBS)) for df in (by_id_df, by_url_df)] == [1, 4]
    assert values(by_id_df, "id") == values(by_url_df, "id") == ["7"]


@pytest.mark.parametrize(
    "ledger", [PROCESSED_EVENTS, stages.STAGE_REQUESTS], ids=lambda table: table.name
)
def test_redelivered_old_event_does_not_trigger_full_ledger_scan(
    spark, store_of, ledger
):
    scanned_row_counts = []
    for size in (20_000, 200_000):
        store = store_of()
        store.commit(
            append={
                ledger: spark.range(0, size, 1, 1).selectExpr(
                    f"id * 7919 % {size} AS seq"
                )
            }
        )
        batch_df = spark.sql(
            f"SELECT explode(array(3L, {size - 1}, {size}, {size + 1})) AS seq"
        )
        assert values(store.read_matching(ledger, batch_df, ["seq"]), "seq") == [
            3,
            size - 1,
        ]
        scanned_row_counts.append(
            collect_scan_metrics(
                spark, lambda: store.read_matching(ledger, batch_df, ["seq"]), ledger
            )["numOutputRows"]
        )
    assert scanned_row_counts == [2 * layout.ROWS_PER_PAGE] * 2


def test_lookup_finds_sparse_numeric_keys_across_int64_range(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr(layout, "MOST_CELLS", 50)
    rng, store = random.Random(3), store_of()
    random_keys = list(
        {
            rng.choice((-1, 1)) * rng.getrandbits(rng.randrange(1, 64))
            for _ in range(400)
        }
    )
    edge_case_keys = [None, -(2**63), 2**63 - 1]
    stored_keys = [*edge_case_keys, *random_keys[100:]]
    store.commit(
        append={
            PROCESSED_EVENTS: make_df(
                spark, PROCESSED_EVENTS, [{"seq": seq} for seq in stored_keys]
            )
        }
    )
    for lookup_keys in ([*edge_case_keys, *random_keys[:250]], [None], []):
        batch_df = make_df(
            spark, PROCESSED_EVENTS, [{"seq": seq} for seq in lookup_keys]
        )
        assert set(
            values(store.read_matching(PROCESSED_EVENTS, batch_df, ["seq"]), "seq")
        ) == set(lookup_keys) & set(stored_keys)

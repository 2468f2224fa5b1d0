import json

import pytest

from hireloom.functions.payloads import fields, loose_text
from hireloom.operators import listings
from hireloom.operators.listings import TargetLocation
from hireloom.plans import discovery, ingest
from hireloom.plans.discovery import DISCOVERY_RUNS, DiscoverySettings, run_discovery
from hireloom.sources import files
from hireloom.sources.feeds import BOARD_FEEDS, Feed, parse_single_record, map_columns
from hireloom.sources.store import ConcurrentModificationError
from hireloom.sources.tables import FEED_RECORDS, JOBS
from hireloom.vocabulary import country_label
from tests.support import NOON_TEXT, make_df, job, record, register, values

DEFAULT_SETTINGS = DiscoverySettings(TargetLocation("uk"))


def general(seq: int, url: str, run_id: str = "run", **overrides) -> dict:
    return record(
        seq,
        "general",
        {"site": "Indeed", "job_url": f"https://board.example/{url}"} | overrides,
        run_id,
    )


def make_custom_feed(name: str, **columns: str) -> Feed:
    return Feed(
        name,
        parse_single_record(fields("link")),
        {"source": f"'{name}'", **map_columns(loose_text, job_url="link"), **columns},
    )


def test_normalize_formats_salary_per_job_board(spark):
    hiringcafe_item = {
        "apply_url": "u",
        "v5_processed_job_data": {"yearly_min_compensation": "50000"},
    }
    records = [
        general(
            1,
            "a",
            min_amount=" 30000.5",
            max_amount=40000,
            currency="GBP",
            interval="yearly",
        ),
        general(2, "b", min_amount="45,000", currency="GBP"),
        record(3, "adzuna", {"redirect_url": "u", "salary_max": 1234.4}),
        record(4, "hiringcafe", {"results": [7, hiringcafe_item]}),
        record(
            5,
            "ukvisa",
            {
                "job_link": "u",
                "min_salary": 0,
                "max_salary": "40000.250",
                "salary_interval": "year",
            },
        ),
    ]
    assert values(
        listings.normalize(make_df(spark, FEED_RECORDS, records)), "seq pos salary"
    ) == [
        (1, 1, "GBP 30001-40000 / yearly"),
        (2, 1, None),
        (3, 1, "1234"),
        (4, 2, "50000+ / Yearly"),
        (5, 1, "£40,000.25 / year"),
    ]


def test_malformed_records_and_invalid_items_are_counted(spark):
    records = [
        general(1, "a"),
        general(2, "b", site="elsewhere"),
        record(3, "general", '{"cut'),
        record(4, "general", None),
    ]
    health_df = listings.compute_feed_health(make_df(spark, FEED_RECORDS, records))
    assert values(health_df, "records unreadable_records items unusable_items") == [
        (4, 2, 2, 1)
    ]

    normalized_df = listings.normalize(make_df(spark, FEED_RECORDS, records))
    assert len(normalized_df.collect()) == 1
    metrics = (
        normalized_df._jdf.queryExecution().observedMetrics().apply("feed_records")
    )
    assert json.loads(metrics.json()) == {"records": 4, "unreadable_records": 2}


def test_custom_feeds_are_supported_and_failures_are_isolated(spark):
    feeds = [
        make_custom_feed("good"),
        make_custom_feed("typo", title="item.missing"),
        make_custom_feed("crash", title="raise_error('boom')"),
    ]
    records = [
        record(seq, feed.name, {"link": f"u{seq}"}) for seq, feed in enumerate(feeds)
    ] + [record(9, "good", "?")]
    collection = ingest.collect_listings(make_df(spark, FEED_RECORDS, records), feeds)
    assert values(collection.listings, "source job_url title") == [
        ("good", "u0", "Unknown Title")
    ]
    assert (collection.unreadable, sorted(collection.failures)) == (
        {"good": 1},
        ["crash", "typo"],
    )


def test_import_deduplicates_by_url_and_is_idempotent(store_of):
    records = [
        general(1, "a"),
        general(2, "new", title="First", skills=["Go"]),
        general(3, "new", "later", title="Second"),
    ]
    store = store_of(jobs=[job("a")], feed_records=records)
    listings_df = ingest.collect_listings(store.read(FEED_RECORDS)).listings
    first_run, rerun = (ingest.import_listings(store, listings_df) for _ in range(2))
    assert (first_run.created, first_run.skipped, rerun.created, rerun.skipped) == (
        1,
        2,
        0,
        3,
    )
    assert values(store.read(JOBS), "title skills discovered_at") == [
        ("Cook", None, NOON_TEXT),
        ("First", '["Go"]', NOON_TEXT),
    ]


def test_manual_import_stores_valid_listings_and_quarantines_invalid_ones(store_of):
    valid = {
        "title": " Baker ",
        "employer": "Acme",
        "jobDescription": "Bread",
        "location": " ",
    }
    entries = [
        valid,
        valid,
        valid | {"jobUrl": "https://board.example/a"},
        valid | {"salary": None},
        "text",
    ]
    records = [
        record(seq, "manual", {"job": entry}) for seq, entry in enumerate(entries)
    ]
    store = store_of(jobs=[job("a")], feed_records=records)
    results_df = ingest.import_manual_listings(store, store.read(FEED_RECORDS))
    assert [result for _, result in values(results_df, "seq result")] == [
        "created"
    ] * 2 + ["existing"] + ["invalid"] * 2

    ingest.import_manual_listings(store, store.read(FEED_RECORDS))
    stored_df = store.read(JOBS).filter("startswith(job_url, 'manual://')")
    assert (
        values(stored_df.dropDuplicates(["job_url"]), "source title location")
        == [("manual", "Baker", None)] * 2
    )
    assert values(store.read(ingest.REJECTED_LISTINGS), "seq error") == [
        (3, "salary"),
        (4, "payload"),
    ]


@pytest.mark.parametrize(
    ("target", "verdicts"),
    [
        (
            TargetLocation(" UK ", ["chester "], [" STAFF"]),
            ["wrong_city", "blocked_employer", "source_not_allowed"],
        ),
        (
            TargetLocation("uk", ["United Kingdom"]),
            ["kept", "kept", "source_not_allowed"],
        ),
        (
            TargetLocation("South Korea", [], ["", "o'neil"]),
            ["source_not_allowed", "source_not_allowed", "kept"],
        ),
        (
            TargetLocation("poland", ["서울"]),
            ["source_not_allowed", "wrong_city", "source_not_allowed"],
        ),
    ],
)
def test_target_location_classifies_by_source_city_and_employer(
    spark, target, verdicts
):
    jobs = [
        job("1", source="glassdoor", location="Manchester"),
        job(
            "2", source="adzuna", location="Chester-le-Street", employer="Acme Staffing"
        ),
        job("3", source="wanted"),
    ]
    assert [
        row[0]
        for row in make_df(spark, JOBS, jobs).selectExpr(target.verdict()).collect()
    ] == verdicts


def test_term_quota_applies_after_age_and_remote_filters(spark):
    records = [
        general(1, "stale", date_posted="2025-02-28", is_remote=True),
        general(2, "office", date_posted="2025-03-01"),
        *(
            general(seq, "remote", date_posted="2025-02-30", is_remote="yes")
            for seq in (3, 4, 5)
        ),
    ]
    records_df = make_df(spark, FEED_RECORDS, records)
    assert values(
        listings.apply_term_quotas(records_df, {"general": 2}, 72), "seq"
    ) == [2, 3]
    assert values(
        listings.apply_term_quotas(records_df, {"general": 2}, 72, remote_only=True),
        "seq",
    ) == [3, 4]


def test_csv_and_json_exports_round_trip_text(spark, tables):
    texts = [
        'a,"b"',
        '""',
        "back\\slash\\",
        '\\"',
        "one\r\ntwo\rthree\nfour",
        "#null",
        "null",
        "한글 😀",
        "x" * 50_000,
        None,
    ]
    data_dir = tables(
        feed_records=[
            general(seq, "a", title=text, min_amount=0.1 + seq)
            for seq, text in enumerate(texts)
        ]
    )
    expected = [
        (file_format, seq, text, 0.1 + seq)
        for file_format in ("csv", "json")
        for seq, text in enumerate(texts)
    ]
    assert (
        values(ingest.feed_export(spark, data_dir), "file_format seq title min_amount")
        == expected
    )


def test_dataset_readers_skip_summary_and_corrupt_files(spark, tmp_path):
    for name, content in {
        "2.json": {"url": "b"},
        "1.json": {"url": "a"},
        "jobs.json": {"url": "summary"},
    }.items():
        (tmp_path / name).write_text(json.dumps(content))
    (tmp_path / "3.json").write_text('{"url": "cut')
    assert values(
        files.read_json_dataset(spark, str(tmp_path), "url STRING", skip_damaged=True),
        "url",
    ) == ["a", "b"]
    records_df = files.read_record_files(spark, str(tmp_path), "gradcracker", "run")
    assert values(listings.normalize(records_df), "seq job_url") == [(1, "a"), (2, "b")]


def test_discovery_persists_results_and_rerun_skips_processed_jobs(store_of):
    store = store_of(
        jobs=[job("a", title="Senior Manager")],
        feed_records=[
            general(
                1,
                "new",
                title="Python Developer",
                company="ACME Ltd.",
                max_amount=50000,
            )
        ],
        sponsor_lines=register("uk", ["Acme Limited,,,,"]),
    )
    assert values(run_discovery(store, DEFAULT_SETTINGS), "is_new pick") == [
        (False, None),
        (True, 1),
    ]
    assert run_discovery(store, DEFAULT_SETTINGS).isEmpty()
    assert values(
        store.read(JOBS), "status suitability_score sponsor_match_score sponsor_names"
    ) == [
        ("discovered", 60, 100, ["Acme Limited"]),
        ("skipped", 20, 100, ["Acme Limited"]),
    ]
    runs = (
        discovery.get_recent_runs(store)
        .select("status", "discovered", "scored", "selected")
        .collect()
    )
    assert runs == [("completed", 0, 0, 0), ("completed", 1, 2, 1)]


def test_discovery_fails_only_if_sources_fail_and_no_listings_remain(store_of):
    store = store_of(feed_records=[general(1, "a"), record(2, "typo", {})])
    feeds = [BOARD_FEEDS[0], make_custom_feed("typo", title="item.missing")]
    with pytest.raises(discovery.NoListingsCollectedError):
        run_discovery(
            store,
            DiscoverySettings(TargetLocation("uk"), sources=["linkedin"], feeds=feeds),
        )
    assert (
        run_discovery(
            store.reopened(), DiscoverySettings(TargetLocation("uk"), feeds=feeds)
        ).count()
        == 1
    )
    runs_df = (
        store.reopened()
        .read(DISCOVERY_RUNS)
        .selectExpr("status", "left(coalesce(error, source_errors[0]), 5) AS blamed")
    )
    assert values(runs_df, "status blamed") == [
        ("completed", "typo:"),
        ("failed", "typo:"),
    ]


def test_concurrent_run_is_rejected_unless_take_over_is_set(store_of):
    store = store_of(feed_records=[general(1, "a")])

    def score_with_concurrent_run(jobs_df):
        with pytest.raises(discovery.AlreadyRunningError):
            run_discovery(store.reopened(), DEFAULT_SETTINGS)
        run_discovery(store.reopened(), DEFAULT_SETTINGS, take_over=True)
        return jobs_df.selectExpr("*", "99D AS model_score", "'' AS model_reason")

    with pytest.raises(ConcurrentModificationError):
        run_discovery(
            store,
            DiscoverySettings(TargetLocation("uk"), scorer=score_with_concurrent_run),
        )
    assert values(store.reopened().read(JOBS), "suitability_score") == [40]
    assert values(store.reopened().read(DISCOVERY_RUNS), "status") == [
        "cancelled",
        "completed",
    ]


def test_discovery_reads_only_compatible_feeds(store_of):
    korea_settings = DiscoverySettings(
        TargetLocation("south korea"), sources=["wanted", "adzuna"]
    )
    assert [feed.name for feed in korea_settings.useful_feeds()] == ["korean", "wanted"]
    store = store_of()
    with pytest.raises(
        ValueError, match="No compatible sources for selected country: United Kingdom"
    ):
        run_discovery(
            store, DiscoverySettings(TargetLocation("uk"), sources=["wanted"])
        )
    assert values(store.reopened().read(DISCOVERY_RUNS), "status") == ["failed"]


def test_cancelled_run_keeps_imported_jobs_and_next_run_scores_them(store_of):
    store = store_of(feed_records=[general(1, "a"), general(2, "b")])
    callback_results = []

    def cancel_twice(step: str) -> None:
        if step == "importing":
            callback_results.append(
                values(
                    discovery.get_recent_runs(store.reopened()), "status finished_at"
                )
            )
            callback_results.extend(discovery.cancel_discovery(store) for _ in range(2))

    with pytest.raises(discovery.Cancelled):
        run_discovery(store, DEFAULT_SETTINGS, on_step=cancel_twice)
    assert callback_results == [[("running", None)], True, False]
    with pytest.raises(discovery.NoActiveRunError):
        discovery.cancel_discovery(store)

    run_discovery(store.reopened(), DEFAULT_SETTINGS)
    runs_df = discovery.get_recent_runs(store.reopened())
    assert values(
        runs_df, "run_no recency status error discovered scored unscored"
    ) == [
        (1, 2, "cancelled", "Cancelled by user request", 2, 0, 2),
        (2, 1, "completed", None, 0, 2, 0),
    ]
    assert values(discovery.get_recent_runs(store.reopened(), 1), "run_no") == [2]


def test_country_label_returns_display_name():
    names = [" UK ", "usa/ca", "türkiye", "south  korea", ""]
    assert list(map(country_label, names)) == [
        "United Kingdom",
        "USA/CA",
        "Turkey",
        "South Korea",
        "",
    ]

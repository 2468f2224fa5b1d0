import pytest

from hireloom.__main__ import main
from hireloom.plans.clicks import CLICKS
from hireloom.plans.jobs import job_counts, job_purge
from hireloom.sources.tables import JOBS
from tests.support import NOON_SECONDS, make_click, job, link, values


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "job_counts: The number of jobs per status and per list tab.\n"
        in capsys.readouterr().out
    )


def test_query_command_writes_parquet_output(spark, tables, tmp_path):
    main(
        [
            "query",
            "job_sources",
            "--data",
            tables(jobs=[job("a")]),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "label job_count") == [
        ("Indeed", 1)
    ]


def test_batch_and_streaming_jobs_share_a_store(store_of):
    store = store_of(
        jobs=[job("a"), job("b", status="expired")],
        tracer_links=[link("t", "a")],
        link_hits=[make_click("t")],
    )
    path_args = ["--data", store.data_dir, "--store", store.root]
    main(["job", "purge", "--status", "expired", *path_args])
    for _ in range(2):
        main(["stream", "clicks", *path_args])
    assert values(store.reopened().read(JOBS), "id") == ["a"]
    assert values(store.reopened().read(CLICKS), "job_id") == ["a"]


def test_named_queries_read_latest_store_state_without_modifying_it(spark, store_of):
    store = store_of(
        jobs=[job("a", title="Senior Manager"), job("b", title="Web Developer")]
    )
    main(["job", "score", "--data", store.data_dir, "--store", store.root])
    assert values(
        job_counts(spark, store.root).filter("bucket = 'skipped'"), "job_count"
    ) == [1]
    main(["compact", "jobs", "--store", store.root])
    assert values(
        job_purge(spark, store.root).filter("table_name = 'jobs'"), "rows_deleted"
    ) == [1]
    assert values(JOBS.read(spark, store.root), "id") == ["a", "b"]


def test_click_ingestion_is_idempotent_and_uses_point_in_time_link_state(store_of):
    hits = [make_click("off", NOON_SECONDS - 1), make_click("off", NOON_SECONDS + 1)]
    for command in (["job", "load-clicks"], ["stream", "clicks"]):
        store = store_of(
            tracer_links=[link("off", "a", is_active=False)], link_hits=hits
        )
        for _ in range(2):
            main(
                [
                    *command,
                    "--as-links-stood",
                    "--data",
                    store.data_dir,
                    "--store",
                    store.root,
                ]
            )
        assert values(store.reopened().read(CLICKS), "clicked_at") == [NOON_SECONDS - 1]


def test_runs_command_prints_run_history(store_of, capsys):
    store = store_of()
    with pytest.raises(ValueError):
        main(
            [
                "job",
                "discover",
                "--source",
                "saramin",
                "--data",
                store.data_dir,
                "--store",
                store.root,
            ]
        )
    main(["runs", "--store", store.root])
    assert (
        "No compatible sources for selected country: United Kingdom"
        in capsys.readouterr().out
    )

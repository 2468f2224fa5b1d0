import pytest

from hireloom.operators import job_lists, job_text, scoring
from hireloom.operators.job_lists import ListView
from hireloom.operators.scoring import ScoringRules
from hireloom.plans import clicks, jobs
from hireloom.sources.tables import (
    APP_LOG,
    INBOX_MESSAGES,
    JOBS,
    LINK_HITS,
    STAGE_EVENTS,
)
from tests.support import (
    NOON_TEXT,
    event,
    make_df,
    make_click,
    job,
    link,
    logged,
    message,
    request,
    turn,
    values,
)

LISTED_JOBS = [
    job(
        "a",
        title="éclair",
        salary_min_amount=70000.0,
        sponsor_match_score=99,
        suitability_score=float("nan"),
    ),
    job(
        "b",
        title="Fig",
        salary="GBP 65k",
        sponsor_match_score=82,
        suitability_score=10.0,
        status="processing",
    ),
    job(
        "c",
        title="Date",
        salary="55,000",
        source="linkedin",
        discovered_at="2025-03-04 12:00:01",
        status="ready",
    ),
    job(
        "d",
        title="Eclair",
        suitability_score=80.0,
        discovered_at="never",
        location="Leeds",
    ),
    job("closed", closed_at=1),
]


@pytest.mark.parametrize(
    ("view", "order"),
    [
        (ListView(), "cabd"),
        (ListView(ids=["a", "d", "closed"], urls=["https://board.example/d"]), "d"),
        (ListView(ids=["closed", "unknown"]), ["closed"]),
        (ListView(ids=[]), ""),
        (ListView(tab=None, statuses=["discovered"]), ["a", "closed", "d"]),
        (ListView(sort="title", descending=False), "cadb"),
        (ListView(sort="score", descending=False), "bdac"),
        (ListView(sort="salary", descending=False), "cbad"),
        (ListView(sort="salary", salary=("between", 60000, 80000)), "ab"),
        (ListView(salary=("at_most", 99000, 60000)), "c"),
        (ListView(salary=("at_least", -1, 1)), "cabd"),
        (ListView(tab="ready", sponsor_category="potential"), "b"),
        (ListView(statuses=["discovered"], source="indeed", text=" ACME LEE"), "d"),
    ],
)
def test_list_views_filter_and_sort_jobs(spark, view, order):
    assert values(
        job_lists.list_jobs(make_df(spark, JOBS, LISTED_JOBS), view), "rank job_id"
    ) == list(enumerate(order, 1))


def test_search_scores_decrease_from_exact_to_fuzzy_match(spark):
    titles = [
        "Backend",
        "A backend b",
        "Backender",
        "A backender",
        "Xbackend",
        "Back End",
        "Backeend",
        "Back at the end",
    ]
    matches_df = job_lists.search(
        make_df(spark, JOBS, [job(title, title=title) for title in titles]),
        [" BACKEND", "c++ [", " "],
    )
    assert values(matches_df, "rank score") == list(
        enumerate([1008, 928, 888, 828, 768, 708], 1)
    )


def test_research_queries_quote_employer_and_first_skills(spark):
    queries_df = job_text.build_research_queries(
        make_df(spark, JOBS, [job("a", skills="acme| C#,c#\nGo,Rust")])
    )
    assert values(queries_df, "purpose query") == [
        ("code", 'site:github.com "Acme" "C#" "Go"'),
        ("people", 'site:linkedin.com/in "Acme" "C#" "Go"'),
        ("web", '"Acme" "Cook" "C#"'),
    ]
    assert values(queries_df.filter("purpose = 'web'"), "encoded") == [
        "%22Acme%22%20%22Cook%22%20%22C%23%22"
    ]


def test_reasons_are_recovered_from_malformed_replies(spark):
    # Synthetic model replies, most of them intentionally malformed.
    cases = {
        '```json\n{"score": 140, "reason": "a } b"}\n```': ("json", 100, "a } b"),
        '{"score": "7", "reason": 1}': ("json", None, None),
        "{'score': 7.5, 'reason': 'it\\'s fine',}": ("repaired", 8, "it's fine"),
        '{"score": 3, "reason": "cut o': ("repaired", 3, "cut o"),
        "SCORE = 4\nreason = plain words": ("repaired", 4, "plain words"),
        "No idea.": ("failed", None, None),
    }
    log_df = make_df(
        spark,
        APP_LOG,
        [logged(seq, "score", None, "a", reply) for seq, reply in enumerate(cases)],
    )
    assert [
        row[1:]
        for row in values(scoring.repair_replies(log_df), "seq method score reason")
    ] == list(cases.values())


def test_scorer_failure_falls_back_to_keywords_and_rerun_is_noop(store_of):
    store = store_of(
        jobs=[
            job("a", salary="1"),
            job("b", title="Web developer"),
            job("c", suitability_score=1.0),
        ]
    )
    scorer = scoring.make_function_scorer(
        lambda listing: {"a": (44.5, "Close")}[listing["id"]]
    )
    jobs.score_unscored_jobs(
        store, scorer, ScoringRules(missing_salary_penalty=5, skip_below=50)
    )
    assert values(
        store.read(JOBS), "id suitability_score status suitability_reason"
    ) == [
        ("a", 45, "skipped", "Close"),
        (
            "b",
            55,
            "discovered",
            "Keyword match: 2 wanted and 0 unwanted terms. 5 points off because no salary is stated.",
        ),
        ("c", 1, "discovered", None),
    ]
    assert jobs.score_unscored_jobs(store).isEmpty()


def test_patches_merge_in_order_idempotently_and_rejections_are_recorded(store_of):
    patches = [
        request(1, "job_patch", "a", {"title": " Baker ", "status": "applied"}),
        request(2, "job_patch", "a", {"location": None, "status": "ready"}),
        request(3, "job_patch", "a", {"title": " ", "salary": "ignored"}),
        request(4, "job_patch", "nobody", {}),
    ]
    store = store_of(
        jobs=[job("a", location="Leeds", skills="Go"), job("b")],
        app_log=patches + patches[:1],
    )
    assert values(jobs.merge_patches(store, store.read(APP_LOG)), "patches") == [2]
    assert jobs.merge_patches(store, store.read(APP_LOG)).isEmpty()
    assert values(
        store.read(JOBS), "id title location skills status applied_at updated_at"
    ) == [
        (
            "a",
            "Baker",
            None,
            "Go",
            "ready",
            "2025-03-04T12:00:01.000Z",
            "2025-03-04T12:00:02.000Z",
        ),
        ("b", "Cook", None, None, "discovered", None, NOON_TEXT),
    ]
    assert values(store.read(jobs.PATCH_REQUESTS), "seq verdict") == [
        (1, "ok"),
        (2, "ok"),
        (3, "invalid"),
        (4, "not_found"),
    ]


def test_bulk_action_continues_after_partial_failure(store_of):
    actions = [
        ("move_to_ready", ["a", "a", "nobody"]),
        ("skip", ["a", "b"]),
        ("skip", ["a"]),
        ("skip", ["c"] * 101),
    ]
    log_records = [
        request(seq, "job_action", None, {"action": action, "jobIds": ids})
        for seq, (action, ids) in enumerate(actions)
    ]
    store = store_of(
        jobs=[job("a"), job("b", status="applied"), job("c")], app_log=log_records
    )
    for _ in range(2):
        jobs.run_bulk_actions(store, store.read(APP_LOG))
    assert values(store.read(JOBS), "id status") == [
        ("a", "skipped"),
        ("b", "applied"),
        ("c", "discovered"),
    ]
    summaries = values(
        store.read(jobs.ACTION_SUMMARIES), "seq requested succeeded failed"
    )
    assert summaries == [(0, 2, 1, 1), (1, 2, 1, 1), (2, 1, 0, 1)]


def test_purge_cascades_and_preserves_applied_jobs_and_orphan_rows(store_of):
    store = store_of(
        jobs=[
            job("weak", suitability_score=9.0),
            job("sent", suitability_score=9.0, status="applied"),
            job("unscored"),
        ],
        stage_events=[
            event("1", "weak", "applied", 1),
            event("2", "nobody", "applied", 1),
        ],
        tracer_links=[link("w", "weak"), link("s", "sent")],
        link_hits=[
            make_click("w"),
            make_click("w"),
            make_click("s"),
            make_click("unknown"),
        ],
        chat_messages=[turn("m", None, 0, job_id="weak")],
        inbox_messages=[
            message("1", matched_job_id="weak"),
            message("2", matched_job_id="nobody"),
        ],
    )
    clicks.ingest_clicks(store, store.read(LINK_HITS))
    jobs.purge_jobs(store, status=None, below_score=10)
    assert values(store.read(JOBS), "id") == ["sent", "unscored"]
    assert values(store.read(STAGE_EVENTS), "id") == ["2"]
    assert values(store.read(LINK_HITS), "token") == ["s", "unknown"]
    assert values(store.read(clicks.CLICKS), "job_id") == ["sent"]
    assert values(store.read(INBOX_MESSAGES), "matched_job_id") == [None, "nobody"]
    assert set(
        values(jobs.purge_jobs(store, None, 10), "rows_deleted rows_unlinked")
    ) == {(0, 0)}

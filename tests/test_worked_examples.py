"""Check named queries against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

from datetime import UTC, datetime, timedelta

import pytest

from hireloom.plans import (
    chats,
    clicks,
    dashboard,
    inbox,
    ingest,
    jobs,
    logs,
    resumes,
    sponsors,
    stages,
)
from tests.support import (
    NOON,
    NOON_SECONDS,
    NOON_TEXT,
    event,
    make_mail_fetch,
    make_click,
    job,
    link,
    logged,
    message,
    page,
    record,
    register,
    resume,
    turn,
    values,
)

ANN = {"ip": "192.0.2.1"}
BEN = {"ip": "198.51.100.1"}
ROBOT = {"user_agent": "curl/8"}


def applied(id: str, **columns) -> dict:
    return job(id, **{"status": "applied", "applied_at": NOON_TEXT} | columns)


def test_feed_startup_listings(spark, tables):
    payloads = [
        {
            "jobUrl": "a",
            "title": " Cook ",
            "location": "Fully REMOTE",
            "disciplines": "Food | | Part time ",
        },
        {"jobUrl": "a", "title": "Repeat"},
        {
            "jobUrl": "b",
            "title": "",
            "employer": 7,
            "disciplines": "Food |",
            "applicationLink": "apply",
        },
        {"jobUrl": "c", "location": "Leeds"},
        {"title": "No link"},
    ]
    data_dir = tables(
        feed_records=[
            record(seq, "startup", payload) for seq, payload in enumerate(payloads)
        ]
    )
    assert values(
        ingest.feed_startup_listings(spark, data_dir),
        "seq title employer job_type application_link is_remote",
    ) == [
        (0, " Cook ", "Unknown Employer", "Part time", "a", True),
        (2, "Unknown Title", "Unknown Employer", None, "apply", None),
        (3, "Unknown Title", "Unknown Employer", None, "c", False),
    ]


def test_feed_korean_listings(spark, tables):
    payloads = [
        {
            "site": " klik ",
            "job_url": "a",
            "id": 12,
            "title": " 개발자 ",
            "is_remote": "true",
            "skills": ["x"],
        },
        {"site": "wanted", "job_url": "a"},
        {"site": "Klik", "job_url": "b"},
        {
            "site": "kowork",
            "job_url": "c",
            "company": True,
            "is_remote": False,
            "skills": "SQL",
        },
        {"site": "kowork", "job_url": " "},
    ]
    data_dir = tables(
        feed_records=[
            record(seq, "korean", payload) for seq, payload in enumerate(payloads)
        ]
    )
    assert values(
        ingest.feed_korean_listings(spark, data_dir),
        "seq source source_job_id title employer skills is_remote",
    ) == [
        (0, "klik", "12", "개발자", "Unknown Company", None, None),
        (3, "kowork", None, "Unknown Title", "true", "SQL", False),
    ]


def test_feed_korean_api_listings(spark, tables):
    tech_stacks = [{"title": "Go"}, {"title": ""}, None, {"title": " C "}]
    records = [
        record(
            1,
            "wanted",
            {
                "id": 5,
                "position": " A\n B",
                "address": {"location": "", "country": "KR"},
            },
        ),
        record(2, "wanted", {"id": "5", "position": "Repeat"}),
        record(
            3,
            "wanted",
            {
                "id": 6,
                "address": {"location": " ", "country": "KR"},
                "due_time": "soon",
            },
        ),
        record(
            4,
            "jumpit",
            {
                "id": 5,
                "alwaysOpen": True,
                "dueDate": "x",
                "locations": ["a", "", "b"],
                "techStacks": tech_stacks,
            },
        ),
        record(5, "jumpit", {"title": "No id"}),
    ]
    assert values(
        ingest.feed_korean_api_listings(spark, tables(feed_records=records)),
        "seq job_url title location deadline skills",
    ) == [
        (1, "https://wanted.example/wd/5", "A B", "KR", None, None),
        (3, "https://wanted.example/wd/6", "Unknown Title", None, "soon", None),
        (
            4,
            "https://jumpit.example/position/5",
            "Unknown Title",
            "a, b",
            "상시채용",
            "Go,  C ",
        ),
    ]


def test_feed_saramin_listings(spark, tables):
    base_payload = {
        "position": {"title": " A  B ", "job-type": {"name": 3}},
        "company": {"detail": {"name": "회사"}},
    }
    timestamps_by_url = {"a": 86399, "b": "86400", "c": 0, "d": 1.5}
    payloads = [
        base_payload | {"url": url, "posting-timestamp": timestamp}
        for url, timestamp in timestamps_by_url.items()
    ] + [{"url": "a"}, {"url": "e"}]
    data_dir = tables(
        feed_records=[
            record(seq, "saramin", payload) for seq, payload in enumerate(payloads)
        ]
    )
    assert values(
        ingest.feed_saramin_listings(spark, data_dir),
        "job_url title employer job_type date_posted",
    ) == [
        ("a", "A B", "회사", None, "1970-01-01"),
        ("b", "A B", "회사", None, "1970-01-02"),
        ("c", "A B", "회사", None, None),
        ("d", "A B", "회사", None, None),
        ("e", "Unknown Title", "Unknown Company", None, None),
    ]


def test_import_counts_by_run(spark, tables):
    listings = [("new", "b"), ("new", "b"), ("stored", "b"), ("new", "a"), ("New", "a")]
    records = [
        record(seq, "startup", {"jobUrl": url}, run_id)
        for seq, (url, run_id) in enumerate(listings)
    ]
    records.append(
        record(9, "startup", None, "c", fetched_at=NOON + timedelta(seconds=1))
    )
    counts_df = ingest.import_counts_by_run(
        spark, tables(feed_records=records, jobs=[job("j", job_url="stored")])
    )
    assert values(counts_df, "recency run_id records offered created skipped") == [
        (1, "c", 1, 0, 0, 0),
        (2, "a", 2, 2, 1, 1),
        (3, "b", 3, 2, 1, 1),
    ]


def test_job_work_queues(spark, tables):
    job_rows = [job(f"s{i:02}", suitability_score=50.0) for i in range(10)]
    job_rows += [
        job("best", suitability_score=99.0, job_description=""),
        job(
            "weak",
            suitability_score=49.9,
            job_description="x",
            discovered_at="2025-03-04 12:00:01",
        ),
        job("junk", discovered_at="yesterday"),
        job("new"),
        job("ready", status="ready", job_description="x"),
    ]
    assert values(
        jobs.job_work_queues(spark, tables(jobs=job_rows)), "queue rank job_id"
    ) == [
        ("shortlist", 1, "best"),
        *(("shortlist", i + 2, f"s{i:02}") for i in range(9)),
        ("to_process", 1, "weak"),
        ("to_process", 2, "best"),
        ("unscored", 1, "new"),
        ("unscored", 2, "junk"),
    ]


def test_job_list_by_text(spark, tables):
    job_rows = [
        job(
            "a",
            source="linkedin",
            title="ENGINEER",
            employer="Zed",
            discovered_at="junk",
        ),
        job(
            "b",
            source="linkedin",
            title="engineer",
            employer="Éa",
            suitability_score=0.0,
        ),
        job(
            "c",
            source="linkedin",
            employer="eb",
            job_function="Engineering",
            discovered_at="2025-03-04 12:00:01",
        ),
        job("closed", source="linkedin", title="Engineer", closed_at=0),
        job("elsewhere", title="Engineer"),
        job("cook", source="linkedin"),
    ]
    assert values(
        jobs.job_list_by_text(spark, tables(jobs=job_rows)),
        "job_id title_rank employer_rank score_rank recent_rank",
    ) == [
        ("a", 2, 3, 2, 3),
        ("b", 3, 1, 1, 2),
        ("c", 1, 2, 3, 1),
    ]


def test_job_lookup(spark, tables):
    data_dir = tables(
        jobs=[
            job("a", status="applied", closed_at=1),
            job("b", status="applied"),
            job("c", status="applied", discovered_at="junk"),
        ],
        inbox_messages=[
            message(str(i), matched_job_id=id)
            for i, id in enumerate(["a", "a", "A", None])
        ],
        crawl_pages=[
            page(1, "x", "detail", "https://board.example/b", None, 404),
            page(2, "x", "list", "list", None),
        ],
    )
    assert values(
        jobs.job_lookup(spark, data_dir),
        "lookup_by lookup_key rank found job_id closed_at",
    ) == [
        ("id", "A", 1, False, None, None),
        ("id", "a", 1, True, "a", 1),
        ("status", "applied", 1, True, "c", None),
        ("status", "applied", 2, True, "a", 1),
        ("status", "applied", 3, True, "b", None),
        ("status", "in_progress", 1, False, None, None),
        ("url", "https://board.example/b", 1, True, "b", None),
    ]
    assert jobs.job_lookup(spark, data_dir, ids=[], urls=[], statuses=[]).isEmpty()


def test_open_tasks(spark, tables):
    task_specs = [
        ("late", 9, False),
        ("tie 1", 5, False),
        ("done", 1, True),
        ("unsure", 1, None),
        ("any", None, False),
        ("tie 0", 5, False),
    ]
    tasks = [
        None,
        *(
            {"id": id, "due_date": due_date, "is_completed": done}
            for id, due_date, done in task_specs
        ),
    ]
    data_dir = tables(
        jobs=[job("a", status="expired", tasks=tasks), job("b", tasks=[]), job("c")]
    )
    assert values(jobs.open_tasks(spark, data_dir), "rank task_id") == [
        (1, "any"),
        (2, "tie 1"),
        (3, "tie 0"),
        (4, "late"),
    ]


def test_job_skill_groups(spark, tables):
    skills_json = """[" Go ", {"name": " Web ", "keywords": "a, ,a"}, {"name": 1}, 5,
        {"keywords": [" b", 2]}, {"name": "N"}, ""]"""
    data_dir = tables(
        jobs=[
            job("a", tailored_skills=skills_json),
            job("b", tailored_skills='{"name": "x"}'),
            job("c"),
        ]
    )
    assert values(
        jobs.job_skill_groups(spark, data_dir), "group_no group_name keywords"
    ) == [
        (1, "Web", ["a", "a"]),
        (2, "", ["b"]),
        (3, "N", []),
        (4, "Skills", ["Go"]),
    ]


def test_description_display_text(spark, tables):
    expected_by_input = {
        None: "No description available.",
        "": "No description available.",
        " 1 <  2 ": " 1 <  2 ",
    }
    expected_by_input |= {
        "<p>a\n&amp;</p>b\\nc": "a &amp; b\nc",
        "a\r\nb\\nc": "a\nb\\nc",
        "<br>": "",
    }
    data_dir = tables(
        jobs=[
            job(str(i), job_description=text)
            for i, text in enumerate(expected_by_input)
        ]
    )
    assert [
        text
        for _, text in values(
            jobs.description_display_text(spark, data_dir), "job_id display_text"
        )
    ] == [*expected_by_input.values()]


def test_keyword_score_rank(spark, tables):
    job_rows = [
        job(
            "all",
            job_description="TypeScript React Node Python web frontend backend fullstack software engineer developer",
        ),
        job(
            "bad",
            title="Senior Principal Staff Manager",
            job_description="5+ years or 10+ years",
        ),
        job("mixed", title="Cobweb reactor", job_description="web staffing"),
        job("none"),
    ]
    assert values(
        jobs.keyword_score_rank(spark, tables(jobs=job_rows)),
        "rank job_id good_hits bad_hits score",
    ) == [
        (1, "all", 11, 0, 100),
        (2, "mixed", 2, 1, 50),
        (3, "none", 0, 0, 50),
        (4, "bad", 0, 6, 0),
    ]


@pytest.fixture
def registers() -> list[dict]:
    return [
        *register(
            "uk",
            [
                "Acme Ltd, Leeds ,,B,Work",
                "Acme Ltd,York,N,A,",
                "Acme Ltd,York,N,A,",
                "ACME LTD,,,A,W",
                "",
                "a,b",
            ],
        ),
        *register("nl", ["Abcde,,,A,W"], 20, country_key="netherlands"),
        *register(
            "ie",
            ["short"],
            30,
            country_key="ireland",
            downloaded_at=NOON + timedelta(days=1),
        ),
    ]


def test_sponsor_directory(spark, tables, registers):
    directory_df = sponsors.sponsor_directory(spark, tables(sponsor_lines=registers))
    assert values(
        directory_df, "organisation_name entries town_city county routes ratings"
    ) == [
        ("ACME LTD", 1, "", "", ["W"], ["A"]),
        ("Acme Ltd", 3, "Leeds", "", ["", "Work"], ["A", "B"]),
    ]


def test_sponsor_register_status(spark, tables, registers):
    df = sponsors.sponsor_register_status(spark, tables(sponsor_lines=registers))
    assert values(
        df.selectExpr("*", "unix_seconds(last_updated) AS at"),
        "provider_id entries dropped_lines organisations at",
    ) == [
        ("all", 5, 3, 3, NOON_SECONDS),
        ("ie", 0, 1, 0, None),
        ("nl", 1, 0, 1, NOON_SECONDS),
        ("uk", 4, 2, 2, NOON_SECONDS),
    ]


def test_sponsored_shortlist(spark, tables, registers):
    job_rows = [
        job("a", salary="40k"),
        job("b", salary="£30,000 - £45,000", suitability_score=1.0, status="ready"),
        job("c", salary_min_amount=50000.0, suitability_score=1.0),
        job("near", salary="40k", employer="Abcdx"),
        job("far", salary="40k", employer="Abcxx"),
        job("poor", salary="39999"),
        job("unpaid"),
        job("closed", salary="40k", closed_at=1),
    ]
    shortlist_df = sponsors.sponsored_shortlist(
        spark, tables(jobs=job_rows, sponsor_lines=registers)
    )
    assert values(
        shortlist_df, "category rank job_id sponsor_match_score salary_max"
    ) == [
        ("confirmed", 1, "b", 100, 45000),
        ("confirmed", 2, "c", 100, 50000),
        ("confirmed", 3, "a", 100, 40000),
        ("potential", 1, "near", 80, 40000),
    ]


def test_resume_project_picks(spark, tables):
    projects = [
        {"id": "plain", "name": "rapid boss"},
        {"id": "tie", "name": None},
        {"id": "", "name": "JavaScript", "visible": True},
        {"id": "best", "description": "JavaScript API", "summary": "open<br>source"},
        {"id": "locked", "visible": True},
    ]
    document = {"sections": {"projects": {"items": projects}}}
    data_dir = tables(
        jobs=[job("a", job_description="javascript")],
        resumes=[resume(1, "a", document), resume(2, "gone", document)],
    )
    assert values(
        resumes.resume_project_picks(spark, data_dir), "pick project_id locked score"
    ) == [
        (1, "locked", True, None),
        (2, "best", False, 13),
        (3, "plain", False, 0),
    ]


def test_stage_timeline(spark, tables):
    events = [
        event("1", "a", "onsite", 5, {"groupLabel": "Round"}, group_id="g"),
        event("2", "a", "offer", 5, {"groupLabel": "Ignored"}, group_id="g"),
        event("3", "a", "applied", 5, group_id=""),
        event("4", "a", "assessment", 4, "{", group_id="h"),
        event("5", "b", "closed", 9, group_id="g"),
    ]
    assert values(
        stages.stage_timeline(spark, tables(stage_events=events)),
        "job_id entry_no kind label started_at stages",
    ) == [
        ("a", 1, "group", "Grouped events", 4, ["assessment"]),
        ("a", 2, "event", "applied", 5, ["applied"]),
        ("a", 3, "group", "Round", 5, ["onsite", "offer"]),
        ("b", 1, "group", "Grouped events", 9, ["closed"]),
    ]


def test_board_lanes(spark, tables):
    job_rows = [job(id, status="in_progress") for id in "bcde"] + [
        job("a", status="in_progress", discovered_at="?", closed_at=1)
    ]
    events = [
        event("1", "c", "applied", 1),
        event("2", "d", "onsite", 7),
        event("3", "d", "offer", 7),
        event("4", "e", "offer", 7),
    ]
    lanes_df = stages.board_lanes(
        spark, tables(jobs=[*job_rows, applied("f")], stage_events=events)
    )
    assert values(lanes_df, "lane rank job_id latest_event_at") == [
        ("offer", 1, "d", 7),
        ("offer", 2, "e", 7),
        ("recruiter_screen", 1, "c", 1),
        ("recruiter_screen", 2, "b", None),
        ("recruiter_screen", 3, "a", None),
    ]


def test_response_by_source(spark, tables):
    job_counts = {"five": 5, "ten": 10, "four": 4, "": 1}
    job_rows = [
        applied(f"{source}{i}", source=source)
        for source, count in job_counts.items()
        for i in range(count)
    ]
    job_rows += [
        applied("undated", source="four", applied_at=""),
        applied("never", source="four", applied_at=None),
    ]
    responded_ids = ["five0", "five0", "ten0", "ten1", "four0", "four1"]
    events = [event(str(i), id, "offer", 1) for i, id in enumerate(responded_ids)] + [
        event("x", "0", "closed", 1)
    ]
    rates_df = dashboard.response_by_source(
        spark, tables(jobs=job_rows, stage_events=events)
    )
    assert values(
        rates_df, "source applied responded response_rate is_shown rank overall_rate"
    ) == [
        ("", 1, 0, 0, False, None, 25),
        ("five", 5, 1, 20, True, 2, 25),
        ("four", 4, 2, 50, False, None, 25),
        ("ten", 10, 2, 20, True, 1, 25),
    ]


def test_response_by_click_bucket(spark, tables):
    counts = {"a": 0, "b": 2, "c": 5, "d": 6, "e": 51}
    data_dir = tables(
        jobs=[
            *map(applied, counts),
            applied("unlinked"),
            applied("undated", applied_at=None),
        ],
        stage_events=[event("1", "b", "assessment", 1)],
        tracer_links=[link(id, id) for id in counts],
        link_hits=[make_click(id) for id, count in counts.items() for _ in range(count)]
        + [make_click("a", **ROBOT)],
    )
    assert values(
        clicks.response_by_click_bucket(spark, data_dir),
        "bucket applications responded human_clicks response_rate",
    ) == [
        ("0", 2, 0, 0, 0),
        ("1", 0, 0, 0, 0),
        ("21_50", 0, 0, 0, 0),
        ("2_5", 2, 1, 7, 50),
        ("51_plus", 1, 0, 51, 0),
        ("6_20", 1, 0, 6, 0),
    ]


def test_click_audience(spark, tables):
    tablet = {
        "user_agent": "iPad Mobile like Mac OS Safari/1",
        "referrer": "https://me@Mail.Example:443/x",
    }
    laptop = {
        "user_agent": "Windows Chrome/1 Edg/1",
        "referrer": "http://mail.example:443",
    }
    hits = [
        make_click("a", **tablet),
        make_click("a", **tablet),
        make_click("a", **laptop),
        make_click("a", referrer="mail.example"),
        make_click("a", **ROBOT),
    ]
    audience_df = clicks.click_audience(
        spark,
        tables(tracer_links=[link("a", "j")], link_hits=[*hits, make_click("unknown")]),
    )
    assert values(
        audience_df, "device_type ua_family os_family referrer_host click_count"
    ) == [
        ("desktop", "edge", "windows", "mail.example:443", 1),
        ("tablet", "safari", "ios", "mail.example", 2),
        ("unknown", "bot", "unknown", None, 1),
        ("unknown", "unknown", "unknown", None, 1),
    ]


START_SECONDS = int(datetime(2025, 2, 1, tzinfo=UTC).timestamp())
END = int(datetime(2025, 6, 16, tzinfo=UTC).timestamp()) - 1


@pytest.fixture
def clicked(tables) -> str:
    links = [
        link("a", "j"),
        link("b", "j"),
        link("c", "j", destination_url="https://z.example"),
        link("d", "j", is_active=False),
    ]
    hits = [
        make_click("a", START_SECONDS, **ANN),
        make_click("a", START_SECONDS, **ANN),
        make_click("a", START_SECONDS, **ROBOT),
        make_click("a", START_SECONDS),
        make_click("a", START_SECONDS - 1, **BEN),
    ]
    hits += [
        make_click("b", START_SECONDS, **ANN),
        make_click("b", END, **BEN),
        make_click("b", END + 1, **BEN),
        make_click("d", START_SECONDS),
        make_click("orphan", START_SECONDS),
    ]
    return tables(
        jobs=[job("j"), job("k"), job("unlinked")],
        tracer_links=[*links, link("e", "k"), link("orphan", "gone")],
        link_hits=hits,
    )


def test_click_link_stats(spark, clicked):
    columns = "token click_count unique_opens bot_clicks human_clicks last_clicked_at rank recent_rank"
    assert values(clicks.click_link_stats(spark, clicked), columns) == [
        ("a", 4, 2, 1, 3, START_SECONDS, 1, 2),
        ("b", 2, 2, 0, 2, END, 2, 1),
        ("c", 0, 0, 0, 0, None, 3, 4),
        ("d", 0, 0, 0, 0, None, 4, 3),
        ("e", 0, 0, 0, 0, None, 1, 1),
        ("orphan", 1, 0, 0, 1, START_SECONDS, 1, 1),
    ]


def test_click_job_totals(spark, clicked):
    assert values(
        clicks.click_job_totals(spark, clicked),
        "job_id links click_count unique_opens bot_clicks last_clicked_at",
    ) == [
        ("j", 4, 8, 6, 1, END + 1),
        ("k", 1, 0, 0, 0, None),
    ]


def test_unique_opens_approx(spark, clicked):
    assert values(
        clicks.unique_opens_approx(spark, clicked),
        "scope item click_count unique_opens",
    ) == [
        ("day", "2025-01-31", 1, 1),
        ("day", "2025-02-01", 5, 1),
        ("day", "2025-06-15", 1, 1),
        ("day", "2025-06-16", 1, 1),
        ("job", "gone", 1, 0),
        ("job", "j", 7, 4),
        ("total", "all", 8, 4),
    ]


def test_mail_headers(spark, tables):
    senders = {
        ' "Acme, HR" < Jobs@Acme.Example >': (
            '"Acme, HR"',
            "jobs@acme.example",
            "acme.example",
        ),
        "<a@b@c>": (None, "a@b@c", "b@c"),
        "Name <>": (None, "name <>", None),
        " @Acme ": (None, "@acme", None),
        None: (None, "", None),
    }
    fetches = [
        make_mail_fetch(seq, "m", headers={"FROM": sender, "From": "second@x"})
        for seq, sender in enumerate(senders)
    ]
    parsed = values(
        inbox.mail_headers(spark, tables(mail_fetches=fetches)),
        "seq sender_name from_address from_domain",
    )
    assert [row[1:] for row in parsed] == list(senders.values())


@pytest.fixture
def mailbox(tables) -> str:
    messages = [
        message("a", received_at=5, sender_name=" Ann ", matched_job_id="j"),
        message(
            "b",
            received_at=5,
            sender_name=" ",
            from_address=" Desk <x@y>",
            matched_job_id="gone",
        ),
        message("c", received_at=4),
        message("d", received_at=9, from_address="<x@y>", processing_status="ignored"),
        message(
            "e",
            account_key="you",
            from_address=" ",
            matched_job_id="blank",
            sync_run_id=None,
        ),
    ]
    return tables(
        inbox_messages=messages,
        jobs=[job("j", employer=" Acme "), job("blank", employer="", title=" ")],
    )


def test_inbox_pending_queue(spark, mailbox):
    assert values(
        inbox.inbox_pending_queue(spark, mailbox, size=2),
        "account_key rank message_id sender_label job_id job_label",
    ) == [
        ("me", 1, "a", "Ann", "j", "Acme - Cook"),
        ("me", 2, "b", "Desk", None, None),
        ("you", 1, "e", "Unknown sender", "blank", "blank"),
    ]


def test_inbox_run_messages(spark, mailbox):
    latest_df = inbox.inbox_run_messages(spark, mailbox, size=3)
    assert values(latest_df, "rank message_id sender_label") == [
        (1, "d", "<x@y>"),
        (2, "a", "Ann"),
        (3, "b", "Desk"),
    ]


def test_inbox_label_backfill(spark, tables):
    messages = [
        message(
            "a",
            review_status="approved",
            classification_label="Offer after INTERVIEW",
            relevance_llm_score=72.5,
        ),
        message(
            "b",
            review_status="no_reliable_match",
            classification_label="False Positive",
            relevance_llm_score=-0.5,
        ),
        message(
            "c",
            review_status="denied",
            classification_label="false positive ",
            match_confidence=7,
        ),
        message("d", review_status="pending_review"),
        message("new"),
    ]
    backfilled_df = inbox.inbox_label_backfill(spark, tables(inbox_messages=messages))
    assert values(
        backfilled_df, "message_id match_confidence message_type processing_status"
    ) == [
        ("a", 73, "interview", "manual_linked"),
        ("b", -1, "other", "pending_user"),
        ("c", 7, "update", "ignored"),
        ("d", 0, "update", "pending_user"),
    ]


@pytest.fixture
def conversations(tables) -> str:
    turns = [
        turn("greet", None, 0, "assistant", content="four"),
        turn("ask", "greet", 1, content="fives"),
        turn("ask again", "greet", 2, content="\U0001f600"),
        turn("retry", "ask", 3, "assistant", status="failed"),
        turn("orphan", "gone", 2, "assistant"),
        turn("other", None, 3, thread_id="second", thread_title=" Cook @ Acme "),
        turn("lost", None, 3, thread_id="third", job_id="gone"),
    ]
    return tables(chat_messages=turns, jobs=[job("a")])


def test_chat_transcript(spark, conversations):
    transcript_df = chats.chat_transcript(spark, conversations, page_size=2).filter(
        "thread_id = 'thread'"
    )
    assert values(transcript_df, "position page message_id") == [
        (1, 1, "greet"),
        (2, 1, "ask"),
        (3, 2, "ask again"),
        (4, 2, "orphan"),
        (5, 3, "retry"),
    ]


def test_chat_prompt_of_reply(spark, conversations):
    assert values(
        chats.chat_prompt_of_reply(spark, conversations), "message_id prompt_id basis"
    ) == [
        ("greet", None, "none"),
        ("orphan", "ask again", "earlier"),
        ("retry", "ask", "parent"),
    ]


def test_chat_thread_summary(spark, conversations):
    columns = (
        "rank thread_id label messages user_tokens assistant_tokens latest_assistant_id"
    )
    assert values(chats.chat_thread_summary(spark, conversations), columns) == [
        (1, "second", "Cook @ Acme (1)", 1, 0, 0, None),
        (2, "thread", "Cook @ Acme (2)", 5, 3, 1, "retry"),
    ]


def test_product_usage_buckets(spark, tables):
    events = [
        (actor, 3 * i)
        for actor, count in {"five": 5, "six": 6, None: 2}.items()
        for i in range(count)
    ]
    events += [("hasty", 0), ("hasty", 0), ("hasty", 2)]
    log_rows = [
        logged(seq, "product", "open", None, None, actor=actor, after=offset)
        for seq, (actor, offset) in enumerate(events)
    ]
    buckets_df = logs.product_usage_buckets(spark, tables(app_log=log_rows))
    assert values(buckets_df, "bucket users events") == [
        ("1", 1, 1),
        ("2_5", 2, 7),
        ("6_20", 1, 6),
    ]


def test_sync_runs_rank_by_latest_start_with_id_tiebreaker(spark, tables):
    fetch_specs = [
        ("me", "old", 0),
        ("me", "old", 9),
        ("me", "tie b", 5),
        ("me", "tie a", 5),
        ("you", "only", 1),
    ]
    fetches = [
        make_mail_fetch(
            seq,
            str(seq),
            account_key=account,
            sync_run_id=run_id,
            fetched_at=NOON + timedelta(hours=hour),
        )
        for seq, (account, run_id, hour) in enumerate(fetch_specs)
    ]
    assert values(
        inbox.inbox_run_counters(spark, tables(mail_fetches=fetches)),
        "account_key recency sync_run_id",
    ) == [
        ("me", 1, "tie a"),
        ("me", 2, "tie b"),
        ("me", 3, "old"),
        ("you", 1, "only"),
    ]


def test_keyword_terms_are_deduplicated_and_exclude_employer(spark, tables):
    job_rows = [
        job("a", skills=" SQL,acme|sql\nGo, ,Rust", tailored_skills='["ignored"]'),
        job(
            "b", employer=" ", skills="", tailored_skills='["Java", {"name": "Group"}]'
        ),
        job("c", employer=""),
    ]
    assert values(
        jobs.job_keyword_terms(spark, tables(jobs=job_rows)),
        "job_id terms keywords search_phrase",
    ) == [
        ("a", ["SQL", "Go", "Rust"], ["SQL", "Go"], '"Acme" "SQL" "Go"'),
        ("b", ["Java"], ["Java"], '"Java"'),
        ("c", [], [], None),
    ]


def test_salary_bounds_prefer_amounts_over_text(spark, tables):
    job_rows = [
        job("a", salary_min_amount=float("nan"), salary_max_amount=70.5, salary="90k"),
        job("b", salary="£45,000 - 32.5 K"),
        job("c", salary="45000000"),
        job("d", salary="Competitive, 25 days"),
    ]
    assert values(
        jobs.salary_bounds(spark, tables(jobs=job_rows)),
        "job_id salary_min salary_max basis",
    ) == [
        ("a", 70.5, 70.5, "amounts"),
        ("b", 32_500, 45_000, "text"),
        ("c", 450_000, 450_000, "text"),
        ("d", None, None, "none"),
    ]


def test_label_backfill_dry_run_does_not_reopen_approved_messages(spark, store_of):
    legacy_message = message("old", review_status="pending_review", matched_job_id="a")
    store = store_of(inbox_messages=[legacy_message], jobs=[job("a", status="applied")])
    inbox.backfill_inbox_labels(store)
    inbox.approve_pending(store)
    assert values(
        inbox.inbox_label_backfill(spark, store.root), "processing_status"
    ) == ["manual_linked"]

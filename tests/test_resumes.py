import hashlib
import json
from itertools import product
from string import ascii_lowercase

import pytest

from hireloom.operators import resumes as ops
from hireloom.operators import short_links, tailoring
from hireloom.plans import jobs, resumes
from hireloom.sources.tables import JOBS, RESUMES, TRACER_LINKS
from tests.support import NOON, NOON_TEXT, make_df, job, link, resume, values


def test_extracts_links_and_labels_at_any_depth():
    url = "https://site.example"
    document = {
        "basics": {
            "url": {"href": f" {url} ", "label": " "},
            "website": {"url": "mailto:me@site.example"},
        },
        "sections": {
            "awards": {"items": [{"website": {"url": url}}, {"url": {"href": url}}]},
            "custom": {
                "x": [
                    [{"url": {"href": url, "label": "L" * 201, "url": {"href": url}}}]
                ],
                "url": {"href": "https://"},
            },
        },
    }
    assert sorted(short_links.links_in(json.dumps(document))) == [
        ("basics.url.href", "Portfolio", url),
        ("sections.awards.items[0].website.url", "Resume Link 1", url),
        ("sections.awards.items[1].url.href", "Award Link 2", url),
        ("sections.custom.x[0][0].url.href", "L" * 200, url),
    ]


def test_token_prefix_is_normalized_to_ascii_letters():
    assert [
        short_links.token_prefix(name) for name in ("Café ﬁx 24", "회사", "x" * 40)
    ] == [
        "cafefix",
        "company",
        "x" * 30,
    ]


def test_link_shortening_is_idempotent_and_rewrites_resumes(store_of):
    existing_url = "https://site.example/acme-aa"
    new_url = "https://site.example/new"
    document = {
        "basics": {
            "url": {"href": existing_url, "label": "Mine"},
            "website": {"url": new_url, "label": new_url},
        },
        "n": 1.5,
    }
    store = store_of(
        jobs=[job("a")],
        resumes=[
            resume(1, "a", document),
            resume(2, "a", '{"cut'),
            resume(3, "nobody", document),
        ],
        tracer_links=[link("acme-aa", "a", is_active=False)],
    )
    with pytest.raises(ValueError, match="http"):
        resumes.shorten_resume_links(store, "links.example")
    for is_first_run in (True, False):
        tokens_df = resumes.shorten_resume_links(store, "https://links.example//")
        assert values(tokens_df, "token is_new") == [
            ("acme-aa", False),
            ("acme-ab", is_first_run),
        ]

    expected_new_link = ("acme-ab", True, hashlib.sha256(new_url.encode()).hexdigest())
    assert values(store.read(TRACER_LINKS), "token is_active destination_url_hash") == [
        ("acme-aa", False, None),
        expected_new_link,
    ]
    rewritten = dict(values(store.read(resumes.TRACKED_RESUMES), "resume_id document"))
    url_prefix = "https://links.example/cv/acme-a"
    basics = {
        "url": {"href": f"{url_prefix}a", "label": "Mine"},
        "website": {"url": f"{url_prefix}b", "label": f"{url_prefix}b"},
    }
    assert json.loads(rewritten.pop(1)) == {"basics": basics, "n": 1.5}
    assert rewritten == {2: '{"cut', 3: json.dumps(document)}


def test_code_length_increases_only_when_shorter_codes_are_exhausted(store_of):
    used_codes = {
        "".join(letters) for letters in product(ascii_lowercase, repeat=2)
    } - {"qz"} | {"aab"}
    store = store_of(
        jobs=[job("a")],
        resumes=[resume(1, "a", [{"url": {"href": "https://site.example"}}] * 3)],
        tracer_links=[link(f"acme-{code}", "other") for code in used_codes],
    )
    assert values(resumes.shorten_resume_links(store, "http://l.example"), "token") == [
        "acme-aaa",
        "acme-aac",
        "acme-qz",
    ]


def test_language_detection_requires_score_margin_and_can_be_overridden(spark):
    hidden_item_doc = {
        "sections": {
            "experience": {"items": [{"summary": "für Größe", "visible": False}]}
        }
    }
    summaries = ["Erfahrung mit der Entwicklung", "Senior Engineer", "é"]
    documents = [
        *({"basics": {"summary": summary}} for summary in summaries),
        hidden_item_doc,
        None,
    ]
    resumes_df = make_df(
        spark,
        RESUMES,
        [
            resume(resume_id, "a", document)
            for resume_id, document in enumerate(documents)
        ],
    )
    assert [
        row[1:]
        for row in values(
            ops.with_language(resumes_df), "resume_id language detected best_score"
        )
    ] == [
        ("german", True, 4),
        ("english", False, 0),
        ("english", False, 3),
        ("english", False, 0),
        ("english", False, 0),
    ]
    assert set(
        values(ops.with_language(resumes_df, "french"), "language detected")
    ) == {("french", False)}


def make_master_resume_tables(*documents: object, **owners: int) -> dict:
    """Build profiles rows (IDs start at 0) and job_profiles rows. `owners` maps job IDs to profile IDs."""
    return {
        "profiles": [
            {"profile_id": profile_id, "document": json.dumps(doc)}
            for profile_id, doc in enumerate(documents)
        ],
        "job_profiles": [
            {"job_id": job_id, "profile_id": profile_id}
            for job_id, profile_id in owners.items()
        ],
    }


def master(name: str, *skill_groups: list, **basics) -> dict:
    items = [
        {"id": i, "name": f"Group {i}", "keywords": keywords}
        for i, keywords in enumerate(skill_groups)
    ]
    return {"basics": {"name": name} | basics, "sections": {"skills": {"items": items}}}


def test_tailoring_highlights_only_skills_present_in_profile(store_of):
    profile = master(
        "Ann",
        ["PHP", "", " python", 7, "JAVA"],
        ["Excel"],
        label="Old",
        summary="<p>Curious.</p>",
    )
    project_names = ("Knitting", "PHP", "JavaScript", "Python")
    projects = [
        {"id": name, "description": name, "visible": False} for name in project_names
    ]
    profile["sections"]["projects"] = {
        "items": [*projects, {"id": "", "visible": True}]
    }
    job_fields = {
        "title": " Data  Engineer",
        "job_description": "Python, Rust and Java.",
    }
    store = store_of(
        jobs=[
            job("a", suitability_score=70.0, **job_fields),
            job("weak", suitability_score=49.0),
            job("b", suitability_score=50.0),
        ],
        resumes=[resume(8, "a", master("Stranger", ["Rust"]))],
        **make_master_resume_tables(
            profile, master("Ben", summary="Erfahrung mit Äpfeln"), a=0, weak=0, b=1
        ),
    )
    resumes.tailor_shortlist(store, tailored_at=NOON)
    assert resumes.tailor_shortlist(store).isEmpty()
    english_summary = "Applying for the Data Engineer role at Acme. I bring hands-on experience with python, JAVA. Curious."
    assert values(store.read(JOBS), "id status processed_at tailored_summary") == [
        ("a", "ready", NOON_TEXT, english_summary),
        ("b", "ready", NOON_TEXT, "Bewerbung als Cook bei Acme. Erfahrung mit Äpfeln"),
        ("weak", "discovered", None, None),
    ]
    rendered = json.loads(dict(values(store.read(RESUMES), "resume_id document"))[9])
    assert (rendered["basics"]["name"], rendered["basics"]["label"]) == (
        "Ann",
        "Data  Engineer",
    )
    skill_groups = [
        (group["id"], group["keywords"])
        for group in rendered["sections"]["skills"]["items"]
    ]
    assert skill_groups == [(0, [" python", "JAVA", "PHP", ""]), (1, ["Excel"])]
    assert [item["visible"] for item in rendered["sections"]["projects"]["items"]] == [
        True,
        False,
        True,
        True,
        True,
    ]


def test_shortlists_are_ranked_and_tailored_per_profile(spark, tables):
    owners = {
        "ann": 0,
        "ann_best": 0,
        "ann_third": 0,
        "ben": 1,
        "unusable": 2,
        "vanished": 3,
    }
    data_dir = tables(
        jobs=[
            job(job_id, suitability_score=80.0 + (job_id == "ann_best"))
            for job_id in (*owners, "nobody")
        ],
        **make_master_resume_tables(
            master("Ann", ["Excel"]), master("Ben", ["Go"]), {}, **owners
        ),
    )
    results_df = resumes.tailor_resumes(spark, data_dir, shortlist_size=2)
    assert values(
        results_df, "job_id profile_id rank result status headline skills project_ids"
    ) == [
        ("ann", 0, 2, "tailored", "ready", "Cook", [("Group 0", ["Excel"])], []),
        ("ann_best", 0, 1, "tailored", "ready", "Cook", [("Group 0", ["Excel"])], []),
        ("ben", 1, 1, "tailored", "ready", "Cook", [("Group 0", ["Go"])], []),
        ("nobody", None, None, "no_profile", "discovered", None, None, None),
        ("unusable", 2, 1, "unusable_profile", "discovered", None, None, None),
        ("vanished", 3, 1, "no_profile", "discovered", None, None, None),
    ]


def test_writer_failure_is_isolated_to_the_failing_job(store_of):
    def generate_content(job_input: dict) -> tuple:
        return {"a": ("Chef", "Cooks.", [{"name": "Food", "keywords": ["Soup"]}])}[
            job_input["id"]
        ]

    store = store_of(
        jobs=[job(job_id, suitability_score=60.0) for job_id in "ab"],
        **make_master_resume_tables(master("Ann"), a=0, b=0),
    )
    results_df = resumes.tailor_shortlist(
        store, writer=tailoring.make_function_writer(generate_content)
    )
    assert values(results_df, "id result") == [("a", "tailored"), ("b", "failed")]
    assert values(store.read(JOBS), "status tailored_headline tailored_skills") == [
        ("discovered", None, None),
        ("ready", "Chef", '[{"name":"Food","keywords":["Soup"]}]'),
    ]
    assert values(store.read(RESUMES), "job_id") == ["a"]


def test_rerun_rewrites_only_new_resumes(spark, store_of):
    document = {"url": {"href": "https://site.example"}}
    store = store_of(jobs=[job("a")], resumes=[resume(1, "a", document)])
    resumes.shorten_resume_links(store, "https://links.example")
    store.commit(append={RESUMES: make_df(spark, RESUMES, [resume(2, "a", document)])})
    resumes.shorten_resume_links(store, "https://links.example")
    assert values(
        spark.read.parquet(*store.last_change(resumes.TRACKED_RESUMES)), "resume_id"
    ) == [2]
    assert values(
        store.read(resumes.TRACKED_RESUMES).filter("contains(document, '/cv/acme-aa')"),
        "resume_id",
    ) == [1, 2]


def test_shortens_links_for_late_arriving_job_without_rescanning_resume(
    spark, store_of, monkeypatch
):
    document = {"url": {"href": "https://site.example"}}
    scanned_ids = []
    original_find_links = resumes.short_links.find_links

    def find_links_spy(resumes_df):
        scanned_ids.append(values(resumes_df, "resume_id"))
        return original_find_links(resumes_df)

    monkeypatch.setattr(resumes.short_links, "find_links", find_links_spy)
    store = store_of(
        jobs=[job("a")], resumes=[resume(1, "a", document), resume(2, "late", document)]
    )
    resumes.shorten_resume_links(store, "https://links.example")
    new_rows_by_table = {
        JOBS: [job("late", employer="Bolt")],
        RESUMES: [resume(3, "a", document)],
    }
    store.commit(
        append={
            table: make_df(spark, table, rows)
            for table, rows in new_rows_by_table.items()
        }
    )
    tokens_df = resumes.shorten_resume_links(store, "https://links.example")
    assert scanned_ids == [[1, 2], [3]]
    assert values(tokens_df, "token is_new") == [("acme-aa", False), ("bolt-aa", True)]
    assert values(
        store.read(resumes.TRACKED_RESUMES).filter("contains(document, '/cv/')"),
        "resume_id",
    ) == [1, 2, 3]


def test_purged_job_token_is_not_reused(spark, store_of):
    store = store_of(
        jobs=[job("old", status="expired"), job("new")],
        resumes=[resume(1, "old", {"url": {"href": "https://ann.example"}})],
    )
    assert values(
        resumes.shorten_resume_links(store, "https://links.example"), "token"
    ) == ["acme-aa"]
    jobs.purge_jobs(store)
    store.commit(
        append={
            RESUMES: make_df(
                spark,
                RESUMES,
                [resume(2, "new", {"url": {"href": "https://ben.example"}})],
            )
        }
    )
    assert values(
        resumes.shorten_resume_links(store, "https://links.example"), "token"
    ) == ["acme-ab"]
    assert (
        store.read(resumes.TRACKED_RESUMES)
        .filter("contains(document, 'acme-aa')")
        .isEmpty()
    )

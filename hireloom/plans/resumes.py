"""Tailor resumes to jobs and replace their links with tracked short links."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns, case_when, literal, select_columns
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators import resumes as ops
from hireloom.operators import short_links, tailoring
from hireloom.operators.grouping import join_null_safe, with_row_number
from hireloom.operators.profiles import parse_profiles
from hireloom.session import materialize, ensure_parallelism
from hireloom.sources.store import Store
from hireloom.sources.tables import (
    JOB_PROFILES,
    JOBS,
    PROFILES,
    RESUMES,
    TRACER_LINKS,
    Table,
)

TRACKED_RESUMES = Table("tracked_resumes", RESUMES.ddl, key=("resume_id",))
# Web links from tracked resumes as originally rendered, stored so each resume is scanned only once.
FOUND_LINKS = Table(
    "found_resume_links",
    """resume_id BIGINT, job_id STRING, rendered_at TIMESTAMP, source_path STRING, source_label STRING,
    destination_url STRING""",
)
# Tokens of deleted links. They are never reissued because resumes containing them may already have been sent.
RETIRED_TOKENS = Table("retired_link_tokens", "token STRING")
# Store metadata key for the base URL used in the tracked resumes.
_BASE_URL_KEY = "short link base"

_LINK_COLUMNS = "job_id source_path destination_url source_label prefix is_new token"


def shorten_resume_links(store: Store, base_url: str) -> DataFrame:
    """Create a short link for each resume link that lacks one and upsert the rewritten resumes.

    Existing links are reused, so reruns are idempotent. Only new resumes are scanned for links. Unless the base URL
    has changed, only resumes that are new or received a new link are rewritten. Returns one row per distinct link.
    """
    validated_url = short_links.validate_base_url(base_url)
    resumes = ensure_parallelism(store.read(RESUMES))
    existing_links = store.read(TRACER_LINKS)
    untracked_ids = resumes.select("resume_id").join(
        store.read(TRACKED_RESUMES), "resume_id", "left_anti"
    )
    resumes_to_scan = resumes
    if store.holds(FOUND_LINKS):
        untracked_ids = materialize(untracked_ids)
        resumes_to_scan = store.read_matching(RESUMES, untracked_ids, ["resume_id"])
    new_links = materialize(short_links.find_links(resumes_to_scan))
    found_links = store.read(FOUND_LINKS).unionByName(new_links)
    required_links = materialize(
        short_links.build_required_links(found_links, store.read(JOBS), existing_links)
    )
    used_tokens = existing_links.select("token").union(store.read(RETIRED_TOKENS))
    issued_links = materialize(
        short_links.issue_tokens(required_links.filter("is_new"), used_tokens)
    )
    tokens = select_columns(required_links.filter("NOT is_new"), _LINK_COLUMNS).union(
        select_columns(issued_links, _LINK_COLUMNS)
    )
    if store.mark(_BASE_URL_KEY) == validated_url:
        relinked_ids = join_null_safe(
            found_links, issued_links, short_links.LINK_KEY, "left_semi"
        ).select("resume_id")
        ids_to_rewrite = materialize(untracked_ids.union(relinked_ids))
        resumes = store.read_matching(RESUMES, ids_to_rewrite, ["resume_id"])
        found_links = found_links.join(ids_to_rewrite, "resume_id", "left_semi")
    rewritten = short_links.rewrite(resumes, found_links, tokens, validated_url)
    store.set_mark(_BASE_URL_KEY, validated_url)
    store.commit(
        append={TRACER_LINKS: issued_links, FOUND_LINKS: new_links},
        upsert={TRACKED_RESUMES: rewritten},
    )
    return tokens


def tailor_shortlist(
    store: Store,
    min_score: float = 50,
    shortlist_size: int = 10,
    writer: tailoring.Writer = tailoring.keyword_writer,
    manual_language: str | None = None,
    tailored_at: datetime | None = None,
) -> DataFrame:
    """Tailor each candidate's master resume to their top discovered jobs, store the results and mark the jobs ready.

    Returns the shortlisted jobs with a ``result`` of ``tailored``, ``no_profile``, ``unusable_profile`` or ``failed``
    (writer failure). Only ``tailored`` jobs are updated. Ready jobs are not shortlisted again, so a rerun processes
    the next highest-ranked jobs.
    """
    shortlist = tailoring.shortlist_jobs(
        store.read(JOBS), store.read(JOB_PROFILES), min_score, shortlist_size
    )
    with_profiles = materialize(
        join_null_safe(
            shortlist,
            parse_profiles(ensure_parallelism(store.read(PROFILES)), manual_language),
            ["profile_id"],
        )
    )
    writer_output = materialize(
        tailoring.tailor(ensure_parallelism(with_profiles.filter("is_usable")), writer)
    )

    now = f"timestamp({literal((tailored_at or datetime.now(UTC)).isoformat())})"
    timestamps = dict.fromkeys(
        ("processed_at", "updated_at"), format_iso_timestamp(now)
    )
    tailored = with_columns(
        writer_output.filter("document IS NOT NULL"),
        result="'tailored'",
        status="'ready'",
        **timestamps,
    )
    max_resume_id = (
        store.read(RESUMES).selectExpr("coalesce(max(resume_id), 0)").first()[0]
    )
    numbered = with_row_number(tailored.select("id", "document"), [], ["id"])
    new_resumes = with_columns(
        numbered, resume_id=f"{max_resume_id} + rank", job_id="id", rendered_at=now
    )
    store.commit(upsert={JOBS: tailored}, append={RESUMES: new_resumes})

    failure_reason = case_when(
        {"no_profile": "is_usable IS NULL", "unusable_profile": "NOT is_usable"},
        "failed",
    )
    unchanged = select_columns(
        with_profiles.join(tailored, "id", "left_anti"),
        "id profile_id rank status",
        result=failure_reason,
    )
    return tailored.unionByName(unchanged, allowMissingColumns=True)


def resume_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the web links from each resume, with their paths and display labels."""
    links = short_links.find_links(ensure_parallelism(RESUMES.read(spark, data_dir)))
    return select_columns(
        links, "resume_id source_path job_id source_label destination_url"
    )


def resume_link_rewrite(
    spark: SparkSession, data_dir: str, base_address: str = "https://links.example"
) -> DataFrame:
    """Return the reused or newly issued short link that replaces each web link in the resumes."""
    return shorten_resume_links(Store.sandbox(spark, data_dir), base_address)


def resume_project_picks(
    spark: SparkSession, data_dir: str, picks: int = 3
) -> DataFrame:
    """Select resume projects for each job: locked projects first, then the best matches for its description."""
    return ops.select_resume_projects(
        ensure_parallelism(RESUMES.read(spark, data_dir)),
        JOBS.read(spark, data_dir),
        picks,
    )


def resume_language(
    spark: SparkSession, data_dir: str, manual_language: str | None = None
) -> DataFrame:
    """Detect each resume's language from marker words and characters, falling back to English."""
    detected = ops.with_language(
        ensure_parallelism(RESUMES.read(spark, data_dir)), manual_language
    )
    return select_columns(detected, "resume_id language detected best_score")


def tailor_resumes(
    spark: SparkSession, data_dir: str, min_score: float = 50, shortlist_size: int = 10
) -> DataFrame:
    """Build a headline, skills, projects and summary for each shortlisted job from its candidate's master resume."""
    results = with_columns(
        tailor_shortlist(Store.sandbox(spark, data_dir), min_score, shortlist_size),
        job_id="id",
    )
    return select_columns(
        results,
        "job_id profile_id rank result status",
        headline="tailored_headline",
        skills="skill_groups",
        project_ids="selected_project_ids",
        language="language",
        summary="tailored_summary",
    )

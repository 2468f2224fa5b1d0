"""Tailoring a candidate's master resume to a job.

A *writer* takes jobs with the columns from ``parse_profiles`` and sets ``tailored_headline``, ``tailored_summary`` and
``skill_groups``; a null summary means that it failed on that job. The built-in writer never fabricates content: the
headline repeats the job title, which screening software looks for first, and the skills and summary only reorder and
highlight existing profile content.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.documents import dump_json, load
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    let,
    literal,
    map_lookup,
    select_columns,
)
from hireloom.functions.text import (
    collapse_whitespace,
    non_empty,
    trim_whitespace,
    strip_tags,
)
from hireloom.operators.grouping import top_per_group
from hireloom.operators.job_lists import SCORE
from hireloom.operators.profiles import SKILL_GROUPS_TYPE
from hireloom.operators.resumes import (
    JOB_TECH_KEYWORDS,
    PARSED_RESUME,
    selected_projects_expr,
)

Writer = Callable[[DataFrame], DataFrame]

# Two templates per language: the opening sentence (role, employer) and the sentence listing matched skills.
_SUMMARY_TEMPLATES = {
    "english": (
        "Applying for the %s role at %s.",
        "I bring hands-on experience with %s.",
    ),
    "german": (
        "Bewerbung als %s bei %s.",
        "Ich bringe praktische Erfahrung mit %s mit.",
    ),
    "french": (
        "Candidature au poste de %s chez %s.",
        "J'apporte une expérience pratique avec %s.",
    ),
    "spanish": (
        "Candidatura para el puesto de %s en %s.",
        "Aporto experiencia práctica con %s.",
    ),
}
_MAX_SUMMARY_SKILLS = 8


def shortlist_jobs(
    jobs: DataFrame, job_profiles: DataFrame, min_score: float, limit: int
) -> DataFrame:
    """Return each candidate's top ``limit`` discovered jobs scoring at least ``min_score``.

    Adds ``profile_id`` and ``rank``. Eligible jobs with no candidate are all included, with both columns null.
    """
    eligible = jobs.filter(f"status = 'discovered' AND {SCORE} >= {literal(min_score)}")
    with_profile = eligible.join(
        select_columns(job_profiles, "profile_id", id="job_id"), "id", "left"
    )
    top_jobs = top_per_group(
        with_profile.filter("profile_id IS NOT NULL"),
        ["profile_id"],
        ["suitability_score DESC", "id"],
        limit,
    )
    return top_jobs.unionByName(
        with_profile.filter("profile_id IS NULL"), allowMissingColumns=True
    )


def keyword_writer(jobs: DataFrame) -> DataFrame:
    """Move keywords found in the job description to the front of their groups and list the first few in the summary."""
    is_mentioned = let(
        "word",
        f"lower({trim_whitespace('keyword')})",
        "word != '' AND contains(asked, word)",
    )
    matched, unmatched = (
        f"filter(item.keywords, keyword -> {predicate})"
        for predicate in (is_mentioned, f"NOT {is_mentioned}")
    )
    matched_skills = f"flatten(transform(skill_groups, item -> transform({matched}, keyword -> {trim_whitespace('keyword')})))"
    with_matches = with_columns_no_pushdown(
        with_columns_no_pushdown(jobs, asked="lower(coalesce(job_description, ''))"),
        shared=f"slice(array_distinct({matched_skills}), 1, {_MAX_SUMMARY_SKILLS})",
    )
    opening_template, skills_template = (
        map_lookup(
            "language",
            {
                language: templates[i]
                for language, templates in _SUMMARY_TEMPLATES.items()
            },
        )
        for i in (0, 1)
    )
    summary = f"""concat_ws(' ',
        format_string({opening_template}, {collapse_whitespace("title")}, trim(TRAILING '.' FROM {collapse_whitespace("employer")})),
        if(size(shared) > 0, format_string({skills_template}, array_join(shared, ', ')), NULL),
        coalesce({", ".join(non_empty(strip_tags(f"summaries[{i}]")) for i in (0, 1))}))"""
    groups = f"transform(skill_groups, item -> struct(item.name AS name, concat({matched}, {unmatched}) AS keywords))"
    tailored = with_columns(
        with_matches,
        tailored_headline=trim_whitespace("title"),
        tailored_summary=summary,
        skill_groups=groups,
    )
    return tailored.drop("asked", "shared")


def make_function_writer(
    generate: Callable[[dict], tuple[str, str, list[dict]]],
) -> Writer:
    """Build a writer that runs ``generate(job) -> (headline, summary, skill groups)`` on executors; errors fail only that job."""

    def try_generate(job: dict) -> tuple | None:
        try:
            headline, summary, groups = generate(job)
            skills = [
                (str(group["name"]), list(map(str, group["keywords"])))
                for group in groups
            ]
            return headline.strip(), summary.strip() or None, skills
        except Exception:
            logging.getLogger(__name__).exception(
                "the writer failed on job %s", job["id"]
            )
            return None

    def write(jobs: DataFrame) -> DataFrame:
        job_struct = "struct(id, title, employer, job_description, language, skill_groups, document AS profile)"
        result = apply_row_udf(
            try_generate,
            f"headline STRING, summary STRING, skills {SKILL_GROUPS_TYPE}",
            job_struct,
            is_pure=False,
        )
        output_fields = {
            "tailored_headline": "headline",
            "tailored_summary": "summary",
            "skill_groups": "skills",
        }
        with_result = jobs.withColumn("answer", result)
        return with_columns(
            with_result,
            **{column: f"answer.{field}" for column, field in output_fields.items()},
        ).drop("answer")

    return write


def tailor(
    jobs: DataFrame, writer: Writer = keyword_writer, num_projects: int = 3
) -> DataFrame:
    """Add the writer's output, ``selected_project_ids`` and the rendered ``document`` to jobs with a usable profile.

    The document is null where the writer failed.
    """
    selected_projects = let(
        "resume",
        PARSED_RESUME,
        let(
            "signals",
            JOB_TECH_KEYWORDS,
            selected_projects_expr("resume", "signals", num_projects),
        ),
    )
    project_ids = f"coalesce({selected_projects}.project_id, array())"
    tailored = with_columns(
        writer(jobs),
        selected_project_ids=project_ids,
        tailored_skills="to_json(skill_groups)",
    )
    content_columns = (
        "tailored_headline",
        "tailored_summary",
        "skill_groups",
        "selected_project_ids",
    )
    return tailored.withColumn(
        "document",
        apply_row_udf(render, "STRING", "document", *content_columns, is_pure=False),
    )


def render(
    document: str,
    headline: str,
    summary: str | None,
    groups: list[dict],
    project_ids: list[str],
) -> str | None:
    """Merge tailored content into a usable profile. Projects with an id are visible only if selected.

    A skill group whose name is unchanged retains its other fields, such as id and level.
    """
    if summary is None or not isinstance(resume := load(document), dict):
        return None
    basics = _ensure_dict(resume, "basics")
    sections = _ensure_dict(resume, "sections")
    basics.update(
        dict.fromkeys(
            [key for key in ("headline", "label") if key in basics] or ["headline"],
            headline,
        )
    )
    _ensure_dict(sections, "summary")["content"] = summary

    groups_by_name = {}
    for group in _get_section_items(sections, "skills"):
        groups_by_name.setdefault(
            group["name"] if isinstance(group.get("name"), str) else "", []
        ).append(group)
    _ensure_dict(sections, "skills")["items"] = [
        (groups_by_name.get(group["name"]) or [{}]).pop(0) | group for group in groups
    ]
    for item in _get_section_items(sections, "projects"):
        if isinstance(item.get("id"), str) and item["id"]:
            item["visible"] = item["id"] in project_ids
    if project_ids:
        sections["projects"]["visible"] = True
    return dump_json(resume)


def _ensure_dict(parent: dict, key: str) -> dict[str, Any]:
    if not isinstance(parent.get(key), dict):
        parent[key] = {}
    return parent[key]


def _get_section_items(sections: dict, name: str) -> list[dict]:
    items = (
        sections[name].get("items") if isinstance(sections.get(name), dict) else None
    )
    return (
        [item for item in items if isinstance(item, dict)]
        if isinstance(items, list)
        else []
    )

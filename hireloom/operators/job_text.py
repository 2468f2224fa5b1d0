"""Normalize the skills and descriptions of stored jobs for display and research."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.payloads import (
    ANY,
    as_string,
    transform_non_null,
    fields,
    parse_payload,
    cast_variant,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    let,
    literal,
    select_columns,
    struct_of,
)
from hireloom.functions.text import non_blank, non_empty, trim_whitespace, strip_tags


def quoted_phrase(terms: str) -> str:
    """Build an expression that double-quotes and joins the non-null terms; null if there are none."""
    return non_empty(
        f"""array_join(transform({terms}, term -> '"' || term || '"'), ' ')"""
    )


def with_skill_terms(jobs: DataFrame) -> DataFrame:
    """Add the job's distinct skill ``terms``, the first two as ``keywords``, and a ``search_phrase``.

    Terms come from ``skills``, falling back to the strings in ``tailored_skills``. They are deduplicated
    case-insensitively, keeping the first occurrence, and the employer's name is excluded.
    """
    tailored_terms = transform_non_null(
        parse_payload("tailored_skills", [ANY]), as_string("element")
    )
    raw_terms = f"coalesce(if(skills != '', split(skills, {literal(r'[,\n|]')}), {tailored_terms}), array())"
    term_filter = f"array_position(lowered, lowered[place]) = place + 1 AND lowered[place] != lower({trim_whitespace('employer')})"
    distinct_terms = let(
        "lowered",
        "transform(given, term -> lower(term))",
        f"filter(given, (term, place) -> {term_filter})",
    )
    jobs_with_terms = with_columns_no_pushdown(
        jobs,
        terms=let(
            "given", transform_non_null(raw_terms, non_blank("element")), distinct_terms
        ),
    )
    return with_columns(
        jobs_with_terms,
        keywords="slice(terms, 1, 2)",
        search_phrase=quoted_phrase(
            f"concat(array({non_blank('employer')}), slice(terms, 1, 2))"
        ),
    )


def build_research_queries(jobs: DataFrame) -> DataFrame:
    """Build web search queries for people, code and pages related to each job; ``encoded`` is URL-encoded."""
    role_phrase = quoted_phrase(
        f"array({non_blank('employer')}, {non_blank('title')}, get(keywords, 0))"
    )
    queries_expr = f"""stack(3,
        'people', 'site:linkedin.com/in ' || search_phrase,
        'code', 'site:github.com ' || search_phrase,
        'web', {role_phrase}
    ) AS (purpose, query)"""
    queries = (
        with_skill_terms(jobs)
        .selectExpr("id AS job_id", queries_expr)
        .filter("query IS NOT NULL")
    )
    return with_columns(queries, encoded="replace(url_encode(query), '+', '%20')")


def skill_groups(jobs: DataFrame) -> DataFrame:
    """Explode ``tailored_skills`` into one row per keyword group.

    Legacy rows hold plain strings instead of groups; these are collected into a final group named Skills.
    """
    keyword_array = transform_non_null(
        cast_variant("entry.keywords", [ANY]), as_string("element")
    )
    keywords = transform_non_null(
        f"coalesce({keyword_array}, split({as_string('entry.keywords')}, ','), array())",
        non_blank("element"),
    )
    group_struct = struct_of(
        group_name=f"coalesce({trim_whitespace(as_string('entry.name'))}, '')",
        keywords=keywords,
    )
    legacy_group_struct = struct_of(
        group_name="'Skills'",
        keywords=transform_non_null("stored", non_blank(as_string("element"))),
    )
    groups_expr = f"""concat(
        filter(transform({cast_variant("stored", [fields("name keywords")])}, entry -> {group_struct}),
               found -> found.group_name != '' OR size(found.keywords) > 0),
        filter(array({legacy_group_struct}), found -> size(found.keywords) > 0))"""
    exploded = jobs.filter("tailored_skills IS NOT NULL").selectExpr(
        "id",
        f"posexplode({let('stored', parse_payload('tailored_skills', [ANY]), groups_expr)}) AS (place, found)",
    )
    return exploded.selectExpr("id AS job_id", "place + 1 AS group_no", "found.*")


def format_descriptions(jobs: DataFrame) -> DataFrame:
    """Convert job descriptions to plain text: strip tags, normalize line endings and unescape literal ``\\n``."""
    has_tags = "contains(job_description, '<') AND contains(job_description, '>')"
    plain_text_expr = rf"if({has_tags}, {strip_tags('job_description')}, replace(job_description, '\r\n', '\n'))"
    return select_columns(
        with_columns(jobs, plain=plain_text_expr),
        job_id="id",
        display_text=r"""CASE WHEN coalesce(job_description, '') = '' THEN 'No description available.'
                              WHEN contains(plain, '\n') THEN plain ELSE replace(plain, '\\n', '\n') END""",
    )

"""Replace the web links in resumes with short links for click tracking."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_distinct_udf, apply_row_udf
from hireloom.functions.documents import dump_json, load
from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import WHITE_SPACE, deterministic_uuid
from hireloom.functions.times import format_iso_timestamp
from hireloom.operators import grouping
from hireloom.operators.grouping import join_null_safe, first_per_group, with_row_number
from hireloom.session import repartition_for_compute, materialize

LINK_KEY = ["job_id", "source_path", "destination_url"]

_WEB_URL = re.compile(r"https?://(?:[^/?#@]*+@)*+[^/?#:@\s]", re.IGNORECASE | re.ASCII)
# For each of the two link formats, maps the link object's key to the field that holds its URL.
_URL_FIELD_BY_LINK_KEY = {"url": "href", "website": "url"}
# Display names of section items in default labels, per link format.
_COMMON_SECTION_LABELS = {
    "projects": "Project",
    "experience": "Experience",
    "education": "Education",
}
_SECTION_LABELS = {
    "website": _COMMON_SECTION_LABELS,
    "url": _COMMON_SECTION_LABELS
    | {
        "profiles": "Profile",
        "awards": "Award",
        "certificates": "Certificate",
        "publications": "Publication",
        "volunteer": "Volunteer",
    },
}
_MAX_LABEL_LENGTH = 200
_MAX_PREFIX_LENGTH = 30
_CODES_PER_RUN = 10_000

Path = tuple[str | int, ...]


def _iter_web_links(resume: Any) -> Iterator[tuple[Path, dict, str]]:
    """Yield the path, link object and trimmed URL of every web link at any nesting depth."""
    stack: list[tuple[Path, dict | list]] = (
        [((), resume)] if isinstance(resume, (dict, list)) else []
    )
    while stack:
        path, node = stack.pop()
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            url_field = _URL_FIELD_BY_LINK_KEY.get(key)
            if (
                url_field
                and isinstance(child, dict)
                and isinstance(child.get(url_field), str)
            ):
                if _WEB_URL.match(url := child[url_field].strip(WHITE_SPACE)):
                    yield (*path, key, url_field), child, url
            elif isinstance(child, (dict, list)):
                stack.append(((*path, key), child))


def _format_path(path: Path) -> str:
    return "".join(
        f"[{segment}]" if isinstance(segment, int) else f".{segment}"
        for segment in path
    ).removeprefix(".")


def _get_explicit_label(link: dict) -> str:
    return (
        label.strip(WHITE_SPACE) if isinstance(label := link.get("label"), str) else ""
    )


def _default_label(path: Path) -> str:
    match path:
        case ("basics", _, _):
            return "Portfolio"
        case (
            "sections",
            str(section),
            "items",
            int(index),
            link_key,
            _,
        ) if re.fullmatch("[a-z]+", section):
            return (
                f"{_SECTION_LABELS[link_key].get(section, 'Resume')} Link {index + 1}"
            )
    return "Resume Link"


def links_in(document: str | None) -> list[tuple[str, str, str]]:
    """Return the path, label and URL of each web link in a resume document."""
    return [
        (
            _format_path(path),
            _get_explicit_label(link)[:_MAX_LABEL_LENGTH] or _default_label(path),
            url,
        )
        for path, link, url in _iter_web_links(load(document))
    ]


def find_links(resumes: DataFrame) -> DataFrame:
    """Return one row per web link in each resume, with its path in the document and a readable label."""
    link_schema = (
        "STRUCT<source_path: STRING, source_label: STRING, destination_url: STRING>"
    )
    extracted_links = apply_row_udf(links_in, f"ARRAY<{link_schema}>", "document")
    return resumes.select(
        "resume_id", "job_id", "rendered_at", F.inline(extracted_links)
    )


def token_prefix(employer: str) -> str:
    """Normalize the employer's name to a lowercase ASCII prefix, which makes a short link look trustworthy."""
    return (
        re.sub("[^a-z]", "", unicodedata.normalize("NFKD", employer).lower())[
            :_MAX_PREFIX_LENGTH
        ]
        or "company"
    )


def build_required_links(
    found: DataFrame, jobs: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the deduplicated links of known jobs, each with its ``prefix`` and stored ``token`` (null if ``is_new``)."""
    stored_links = select_columns(
        first_per_group(links, LINK_KEY, ["id"]),
        *LINK_KEY,
        "token",
        stored_label="source_label",
    )
    distinct_links = first_per_group(found, LINK_KEY, ["resume_id"]).join(
        stored_links, LINK_KEY, "left"
    )
    links_with_employer = join_null_safe(
        distinct_links,
        select_columns(jobs, "employer", job_id="id"),
        ["job_id"],
        "inner",
    )
    return select_columns(
        links_with_employer.withColumn(
            "prefix", apply_distinct_udf(token_prefix, "STRING", "employer")
        ),
        *LINK_KEY,
        "rendered_at prefix token",
        source_label="coalesce(stored_label, source_label)",
        is_new="token IS NULL",
    )


def _encode_letter_code(number: str) -> str:
    """Build an expression that encodes a 1-based number as a letter code: aa, ab, ..., zz, aaa, and so on."""
    branches, offset = [], 0
    for width in range(2, 13):
        base_26 = f"lpad(conv({number} - {offset + 1}, 10, 26), {width}, '0')"
        offset += 26**width
        branches.append(f"WHEN {number} <= {offset} THEN {base_26}")
    return f"translate(CASE {' '.join(branches)} END, '0123456789ABCDEFGHIJKLMNOP', 'abcdefghijklmnopqrstuvwxyz')"


def issue_tokens(new_links: DataFrame, existing_tokens: DataFrame) -> DataFrame:
    """Convert the new rows of ``build_required_links`` to links table rows, using each prefix's first unused codes.

    Generating one candidate code per new link and per row in ``existing_tokens(token)`` leaves enough unused codes
    for each prefix, so a count is enough to size the range. New links and unused codes are then joined on their row
    number within the prefix, which guarantees unique tokens without retries.
    """
    new_prefixes = new_links.select("prefix")
    used_prefixes = select_columns(
        existing_tokens, prefix="substring_index(token, '-', 1)"
    )
    by_prefix = (
        with_columns(new_prefixes, is_new="true")
        .union(with_columns(used_prefixes, is_new="false"))
        .groupBy("prefix")
    )
    prefix_counts = materialize(
        by_prefix.agg(
            *to_aliased_columns(count="count(*)", is_wanted="any(is_new)")
        ).filter("is_wanted")
    )
    is_skewed = not prefix_counts.filter(
        f"count > {grouping.LARGEST_WHOLE_GROUP}"
    ).isEmpty()
    chunks = prefix_counts.selectExpr(
        "*", f"explode(sequence(1, count, {_CODES_PER_RUN})) AS first"
    )
    ranks = f"explode(sequence(first, least(first + {_CODES_PER_RUN - 1}, count)))"
    code_numbers = select_columns(repartition_for_compute(chunks), "prefix", rank=ranks)
    candidate_tokens = select_columns(
        code_numbers, "prefix", token=f"prefix || '-' || {_encode_letter_code('rank')}"
    )
    unused_tokens = candidate_tokens.join(
        existing_tokens.select("token"), "token", "left_anti"
    )

    tokens_and_links = with_columns(
        unused_tokens, is_new="false", width="length(token)"
    ).unionByName(new_links, allowMissingColumns=True)
    ranked = with_row_number(
        tokens_and_links,
        ["prefix", "is_new"],
        ["width", "token", *LINK_KEY],
        split=is_skewed,
    )
    ranked_tokens = select_columns(ranked.filter("NOT is_new"), "prefix rank token")
    assigned_links = (
        ranked.filter("is_new")
        .drop("token")
        .join(ranked_tokens.hint("merge"), ["prefix", "rank"])
    )
    return with_columns(
        assigned_links,
        id=deterministic_uuid(*LINK_KEY),
        is_active="true",
        destination_url_hash="sha2(destination_url, 256)",
        created_at=format_iso_timestamp("rendered_at"),
        updated_at=format_iso_timestamp("rendered_at"),
    )


def validate_base_url(address: str) -> str:
    """Validate and normalize the public base URL for short links."""
    base_url = address.strip().rstrip("/")
    if not _WEB_URL.match(base_url):
        raise ValueError(f"the base address must be an http(s) URL, not {address!r}")
    return base_url


def with_short_links(
    document: str | None, short_links: list[list[str]] | None
) -> str | None:
    """Replace the document's links at the given paths, along with any label that is blank or equals the old URL."""
    if not short_links:
        return document
    resume = load(document)
    short_url_by_path = dict(short_links)
    for path, link, url in _iter_web_links(resume):
        link[path[-1]] = short_url_by_path[_format_path(path)]
        if _get_explicit_label(link) in ("", url):
            link["label"] = link[path[-1]]
    return dump_json(resume)


def rewrite(
    resumes: DataFrame, found: DataFrame, tokens: DataFrame, base_url: str
) -> DataFrame:
    """Return the resumes with each link that has a row in ``tokens`` replaced by its short link."""
    links_with_tokens = join_null_safe(
        found, select_columns(tokens, *LINK_KEY, "token"), LINK_KEY, "inner"
    )
    short_link = f"array(source_path, {literal(base_url + '/cv/')} || token)"
    links_by_resume = links_with_tokens.groupBy("resume_id").agg(
        *to_aliased_columns(short_links=f"collect_list({short_link})")
    )
    rewritten = apply_row_udf(with_short_links, "STRING", "document", "short_links")
    return (
        resumes.join(links_by_resume, "resume_id", "left")
        .withColumn("document", rewritten)
        .drop("short_links")
    )

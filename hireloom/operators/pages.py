"""Extract listings and job text from saved HTML pages."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urljoin
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.markup import (
    SelectorIndex,
    line_of,
    lines_of,
    parse_html,
    text_of,
    tidy,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    literal,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.text import (
    SPACE,
    collapse_whitespace,
    non_empty,
    regex_replace,
    trim_whitespace,
    truncate_text,
)
from hireloom.functions.urls import url_key
from hireloom.operators.grouping import join_null_safe, first_per_group
from hireloom.session import materialize, ensure_parallelism
from hireloom.sources.feeds import VISA_STUB_PREFIX


class CardLayout(NamedTuple):
    """CSS selectors for a board's result page. ``cards`` lists alternatives in order of preference."""

    cards: str
    title: str
    employer: str
    location: str
    salary: str
    deadline: str = ""


CARD_LAYOUTS = {
    "jobkorea": CardLayout(
        cards="article.list-item, li.list-item",
        title="a.title, a.job-name, .tit a",
        employer="a.name, .corp-name a, .company a",
        location=".option .loc, .work-place, .location",
        salary=".option .pay, .salary",
        deadline=".option .date, .deadline",
    ),
    "albamon": CardLayout(
        cards="li.item, div.item, article.job-item",
        title="a.tit, .job-title a, h3 a, h4 a",
        employer=".corp, .company-name, strong.name",
        location=".location, .area, .work-place",
        salary=".pay, .salary, .wage",
        deadline=".period, .deadline, .date",
    ),
    "peoplenjob": CardLayout(
        cards="tr.list-item, div.job-item, li.job-item",
        title="a.title, td.title a, .job-title a",
        employer="td.company, .company-name, .corp",
        location="td.location, .location, .area",
        salary="td.salary, .salary",
        deadline="td.deadline, .deadline, .date",
    ),
    "albacheon": CardLayout(
        cards="li.job-card, div.job-item, li.recruit-item, article",
        title="a.job-tit, .tit a, h3 a, h4 a, strong a",
        employer=".company, .corp-name",
        location=".area, .location, .work-place",
        salary=".pay, .salary, .wage",
        deadline=".date, .deadline, .period",
    ),
    "kowork": CardLayout(
        cards="div.job-card, article.job, li.job-item",
        title="a.job-title, .title a, h2 a, h3 a",
        employer=".company, .employer, .corp",
        location=".location, .area",
        salary=".salary, .pay",
    ),
    "klik": CardLayout(
        cards="li.recruit, div.job-item, article.recruit",
        title="a.job-title, .tit a, h3 a, strong a",
        employer="p.company, .corp, .company-name",
        location=".area, .location, .work-place",
        salary=".pay, .salary",
        deadline=".deadline, .date",
    ),
}


def filter_fetched_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Return the successfully fetched pages of the given ``kind`` (``list`` or ``detail``)."""
    return pages.filter(
        f"kind = {literal(kind)} AND http_status = 200 AND html IS NOT NULL"
    )


def _string_struct_schema(field_names: str) -> str:
    return (
        "STRUCT<" + ", ".join(f"{name}: STRING" for name in field_names.split()) + ">"
    )


def _explode_cards(pages: DataFrame, cards: Column) -> DataFrame:
    exploded = pages.select(
        "page_id", "source", F.posexplode(cards).alias("place", "card")
    )
    return exploded.selectExpr("page_id", "place + 1 AS pos", "source", "card.*")


def extract_result_cards(
    pages: DataFrame, layouts: Mapping[str, CardLayout] = CARD_LAYOUTS
) -> DataFrame:
    """Extract cards with a title and an employer from the boards' result pages. ``pos`` is assigned before filtering."""

    def parse_cards(source: str, url: str, html: str) -> list[tuple]:
        layout = layouts[source]
        page_index = SelectorIndex(parse_html(html))
        origin = re.match(r"(?:[^/?#]*//)?[^/?#]*", url)[0]
        rows = []
        for card in next(
            filter(None, map(page_index.all, layout.cards.split(","))), []
        ):
            title, *details = map(SelectorIndex(card).first, layout[1:])
            href = title.get("href")
            job_url = (
                url if not href else href if href.startswith("http") else origin + href
            )
            rows.append((job_url, line_of(title), *map(line_of, details)))
        return rows

    card_schema = _string_struct_schema(
        "job_url title employer location salary deadline"
    )
    list_pages = ensure_parallelism(
        filter_fetched_pages(pages, "list").filter(is_in("source", layouts))
    )
    cards = _explode_cards(
        list_pages,
        apply_row_udf(parse_cards, f"ARRAY<{card_schema}>", "source", "url", "html"),
    )
    return cards.filter("title IS NOT NULL AND employer IS NOT NULL")


def _resolve_url(page_url: str, href: str | None) -> str | None:
    try:
        return urljoin(page_url, href) if href else None
    except ValueError:
        return None


def _parse_definition_list(card: Element) -> dict[str | None, str | None]:
    """Map each ``dt`` label in the card to the text of the ``dd`` that immediately follows it."""
    definition_lists = [
        parent for parent in card.iter() if parent.find("dt") is not None
    ]
    sibling_pairs = [pair for parent in definition_lists for pair in pairwise(parent)]
    return {
        line_of(term): line_of(value)
        for term, value in reversed(sibling_pairs)
        if (term.tag, value.tag) == ("dt", "dd")
    }


def _extract_deadline(card: Element) -> str | None:
    for block in card.iter("div"):
        if match := re.search(r"Deadline:([^\r\n]*)", text_of(block)):
            return tidy(match[1])
    return None


def _read_graduate_cards(url: str, html: str) -> list[tuple]:
    rows = []
    for card in parse_html(html).iter("article"):
        if "wire:key" in card.attrib:
            card_index = SelectorIndex(card)
            details = _parse_definition_list(card)
            link = card_index.first("h2 a")
            rows.append(
                (
                    _resolve_url(url, tidy(link.get("href"))),
                    tidy(text_of(link)) or "Unknown Title",
                    tidy(card_index.first("figure img").get("alt"))
                    or "Unknown Employer",
                    tidy(text_of(card_index.first("h3"))),
                    _extract_deadline(card),
                    *map(
                        details.get,
                        ("Salary", "Location", "Degree required", "Starting"),
                    ),
                )
            )
    return rows


def extract_graduate_cards(pages: DataFrame) -> DataFrame:
    """Extract every card from Gradcracker result pages, including duplicates."""
    card_schema = _string_struct_schema(
        "job_url title employer disciplines deadline salary location degree_required starting"
    )
    list_pages = ensure_parallelism(
        filter_fetched_pages(pages, "list").filter("source = 'gradcracker'")
    )
    return _explode_cards(
        list_pages,
        apply_row_udf(_read_graduate_cards, f"ARRAY<{card_schema}>", "url", "html"),
    )


def _read_graduate_description(html: str) -> str | None:
    return tidy(text_of(SelectorIndex(parse_html(html)).first(".body-content")))


def graduate_listings(pages: DataFrame) -> DataFrame:
    """Join each Gradcracker card to the description from the latest copy of its detail page."""
    detail_pages = ensure_parallelism(
        filter_fetched_pages(pages, "detail").filter("source = 'gradcracker'")
    )
    parsed_pages = detail_pages.withColumn(
        "job_description", apply_row_udf(_read_graduate_description, "STRING", "html")
    )
    latest_pages = first_per_group(parsed_pages, ["url"], ["page_id DESC"])
    return join_null_safe(
        extract_graduate_cards(pages).drop("source"),
        select_columns(latest_pages, "job_description", job_url="url"),
        ["job_url"],
    )


def build_crawl_frontier(cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per linked page. ``is_known`` flags existing jobs; the other pages still need crawling."""
    linked_urls = (
        with_columns(cards.filter("job_url IS NOT NULL"), url_key=url_key("job_url"))
        .groupBy("url_key")
        .agg(*to_aliased_columns(cards="count(*)", first_page_id="min(page_id)"))
    )
    known_urls = with_columns(
        select_columns(jobs, url_key=url_key("job_url")).distinct(), is_known="true"
    )
    return linked_urls.join(known_urls, "url_key", "left").fillna(False, ["is_known"])


def with_import_result(cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add each card's ``result``: no_url, known, no_detail, repeated or created, whichever applies first.

    Gradcracker cards also match existing jobs on ``url_key`` and are not imported until their detail page is saved.
    The remaining cards are deduplicated by exact URL, and the earliest for each URL is marked as created.
    """
    is_graduate = "source = 'gradcracker'"
    url_variants = (
        f"stack(2, false, job_url, true, {url_key('job_url')}) AS (is_loose, url)"
    )
    known_urls = with_columns(jobs.selectExpr(url_variants).distinct(), is_known="true")
    keyed_cards = with_columns(
        cards,
        is_loose=is_graduate,
        url=f"if({is_graduate}, {url_key('job_url')}, job_url)",
    )
    is_missing_detail = f"{is_graduate} AND job_description IS NULL"
    skip_conditions = {
        "no_url": "job_url IS NULL",
        "known": "is_known",
        "no_detail": is_missing_detail,
    }
    flagged_cards = materialize(
        with_columns(
            join_null_safe(keyed_cards, known_urls, ["is_loose", "url"]),
            obstacle=case_when(skip_conditions),
        )
    )
    first_occurrences = (
        flagged_cards.filter("obstacle IS NULL")
        .groupBy("job_url")
        .agg(*to_aliased_columns(first="min(struct(page_id, pos))"))
    )
    result_expr = (
        "coalesce(obstacle, if(first = struct(page_id, pos), 'created', 'repeated'))"
    )
    return select_columns(
        join_null_safe(flagged_cards, first_occurrences, ["job_url"]),
        *cards.columns,
        result=result_expr,
    )


_MIN_DESCRIPTION_LENGTH = 100
_MAX_DESCRIPTION_LENGTH = 8000
# HTML entities to decode, in replacement order.
_BASIC_ENTITIES = {"&nbsp;": " ", "&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"'}


def _page_text(html: str) -> str:
    """Extract text from the page's ``main`` element, falling back to ``body``, without scripts and styles."""

    def extract_element(tag: str) -> str:
        return f"regexp_substr(page, {literal(rf'(?is)<{tag}(?=[\s/>])[^>]*+>.*?</{tag}\s*>')})"

    cleaned_html = regex_replace(
        html, r"(?is)<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*>", ""
    )
    text = regex_replace(
        let(
            "page",
            cleaned_html,
            f"coalesce({extract_element('main')}, {extract_element('body')}, page)",
        ),
        "<[^>]++>",
        " ",
    )
    for entity, character in _BASIC_ENTITIES.items():
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return let(
        "text",
        collapse_whitespace(text),
        truncate_text("text", _MAX_DESCRIPTION_LENGTH),
    )


def refill_descriptions(jobs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return jobs with a missing or stub description. Those backfilled from a saved page are flagged as ``refilled``."""
    incomplete_jobs = jobs.filter(
        f"""job_description IS NULL OR length(job_description) < {_MIN_DESCRIPTION_LENGTH}
        OR startswith(job_description, {literal(VISA_STUB_PREFIX)})"""
    )
    detail_pages = select_columns(
        filter_fetched_pages(pages, "detail"), "page_id html", job_url="url"
    )
    # Select the page IDs first, so HTML is read and converted to text only for the selected pages.
    candidate_pages = detail_pages.drop("html").join(
        incomplete_jobs.select("job_url"), "job_url", "left_semi"
    )
    latest_page_ids = materialize(
        candidate_pages.groupBy("job_url")
        .agg(*to_aliased_columns(page_id="max(page_id)"))
        .select("page_id")
    )
    page_texts = with_columns_no_pushdown(
        detail_pages.join(latest_page_ids, "page_id", "left_semi"),
        page_text=_page_text("html"),
    ).drop("html")
    is_usable = f"(length(page_text) > {_MIN_DESCRIPTION_LENGTH}) IS TRUE"
    return with_columns(
        incomplete_jobs.join(page_texts, "job_url", "left"),
        refilled=is_usable,
        job_description=f"if({is_usable}, page_text, job_description)",
    ).drop("page_text")


# Tags, roles, classes and IDs that identify a job page's boilerplate and main content.
_BOILERPLATE_TAGS = frozenset(
    "script style nav header footer aside iframe noscript".split()
)
_BOILERPLATE_ROLES = frozenset("navigation banner contentinfo".split())
_BOILERPLATE_CLASSES = frozenset(
    "nav navbar header footer sidebar menu cookie popup modal ad advertisement".split()
)
_CONTENT_NAMES = frozenset("job-description job-details job-content".split())
_CONTENT_CLASS_PARTS = re.compile("job-desc|jobDesc|vacancy|posting")
_MAX_CONTENT_LENGTH = 50000


def _is_boilerplate(element: Element) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.get("role") in _BOILERPLATE_ROLES
        or not _BOILERPLATE_CLASSES.isdisjoint(element.get("class", "").split())
    )


def _is_content(element: Element) -> bool:
    classes = element.get("class", "")
    return (
        element.tag in ("main", "article")
        or element.get("role") == "main"
        or not _CONTENT_NAMES.isdisjoint([element.get("id"), *classes.split()])
        or _CONTENT_CLASS_PARTS.search(classes) is not None
    )


def _parse_job_page(html: str, extract_text: Callable[[Element], str]) -> tuple:
    page = parse_html(html)
    meta_tags = list(page.iter("meta"))[::-1]
    meta_by_name = {meta.get("name"): meta.get("content") for meta in meta_tags}
    meta_by_property = {meta.get("property"): meta.get("content") for meta in meta_tags}
    metadata = [
        next(map(text_of, page.iter("title")), None),
        meta_by_name.get("description"),
        *map(meta_by_property.get, ("og:title", "og:description", "og:site-name")),
    ]
    for element in [
        node
        for node in page.iter()
        if node.tag in ("head", "title") or _is_boilerplate(node)
    ]:
        tail_text = element.tail
        element.clear()
        element.tag, element.tail = "removed", tail_text
    content = next(filter(_is_content, page.iter()), next(page.iter("body"), page))
    return (*map(tidy, metadata), extract_text(content))


def _parse_job_pages(
    pages: DataFrame, extract_text: Callable[[Element], str]
) -> DataFrame:
    page_schema = _string_struct_schema(
        "page_title meta_description og_title og_description og_site content"
    )
    parsed_page = apply_row_udf(
        lambda html: _parse_job_page(html, extract_text), page_schema, "html"
    )
    return (
        ensure_parallelism(filter_fetched_pages(pages, "detail"))
        .withColumn("page", parsed_page)
        .selectExpr("page_id", "url", "page.*")
    )


def extract_page_lines(pages: DataFrame) -> DataFrame:
    """Extract the metadata and untruncated main content of each saved job page, one line per block element."""
    return _parse_job_pages(pages, lines_of)


def extract_page_contents(pages: DataFrame) -> DataFrame:
    """Extract the metadata and main content of each saved job page, excluding navigation and banners.

    ``labelled_text`` prepends the metadata to the content, giving a single string for display or model input.
    """
    parsed_pages = _parse_job_pages(pages, text_of)
    normalized_content = regex_replace(
        regex_replace("content", r"[ \t]{2,}|\t", " "), rf"\n{SPACE}*\n", "\n\n"
    )
    metadata_header = """concat_ws('\\n',
        'Page Title: ' || page_title,
        'Job Title: ' || nullif(og_title, page_title),
        'Company/Site: ' || og_site,
        'Summary: ' || og_description,
        'Description: ' || nullif(meta_description, og_description))"""
    return with_columns(
        with_columns(
            parsed_pages,
            content=f"left({trim_whitespace(normalized_content)}, {_MAX_CONTENT_LENGTH})",
        ),
        labelled_text=f"concat_ws('\\n\\n---\\n\\n', {non_empty(metadata_header)}, content)",
    )

"""Listing drafts inferred from the text of job pages.

A field is populated only from a label, a known phrase pattern, the page's metadata or the search
result card that links to the page, and stays null otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    select_columns,
)
from hireloom.functions.text import (
    contains_any,
    regex_extract,
    matches,
    non_blank,
    non_empty,
    whole_word_pattern,
)
from hireloom.functions.urls import url_key
from hireloom.operators.grouping import join_null_safe, first_per_group

_AMOUNT = r"\d[\d,.]*(?<=\d)[kK]?"
_CURRENCY = r"(?:[£€$]|(?:GBP|EUR|USD) )"
_PERIOD = r"(?: ?(?:per|a|an|/) ?(?:year|annum|month|week|day|hour)(?:ly)?)?"
_SALARY = rf"({_CURRENCY}{_AMOUNT}(?: ?(?:-|–|to) ?{_CURRENCY}?{_AMOUNT})?\+?{_PERIOD}|\d[\d,]* ?만원)"
# Captures the employer, then the role, as in "Acme seeks a Data Engineer."
_HIRING_SENTENCE = (
    r"(?m)^ ?(\S[^\n]{0,120}?) (?:seeks|is hiring|is looking for) an? ([^.\n]+)"
)
# Captures the role, then the employer, as in "Data Engineer at Acme".
_ROLE_AT_EMPLOYER = r"^(.+?) (?:at|@|\|) (.+)"
_CARD_FIELDS = ("location", "salary", "deadline", "starting", "degree_required")

# Keywords for classifying contract type, seniority and job function; the first matching category is used.
JOB_TYPES = {
    "internship": ("internship", "intern", "placement"),
    "part-time": ("part-time", "part time"),
    "contract": ("fixed-term", "fixed term", "contractor", "freelance"),
    "full-time": ("full-time", "full time", "permanent"),
}
JOB_LEVELS = {
    "lead": ("principal", "staff", "lead", "head of", "director"),
    "senior": ("senior", "sr"),
    "entry": (
        "junior",
        "jr",
        "graduate",
        "trainee",
        "apprentice",
        "intern",
        "entry level",
    ),
}
JOB_FUNCTIONS = {
    "data": ("data", "machine learning", "statistician", "데이터"),
    "quality": ("test", "tester", "qa"),
    "engineering": (
        "engineer",
        "developer",
        "programmer",
        "devops",
        "backend",
        "frontend",
        "개발자",
        "엔지니어",
    ),
    "design": ("designer", "ux"),
    "sales": ("sales", "account manager", "account executive"),
    "marketing": ("marketing", "copywriter"),
    "care": ("care", "nurse"),
    "operations": (
        "operations",
        "logistics",
        "warehouse",
        "supervisor",
        "물류",
        "매장",
    ),
}


def _extract_labelled_value(label_pattern: str) -> str:
    return regex_extract(
        "labelled_lines",
        rf"(?i)(?<!\w)(?:{label_pattern}) ?: ?([^\n|;]+?)(?:\.(?:\s|\z)|[\n|;]|\z)",
    )


def _first_non_blank(*exprs: str) -> str:
    return f"coalesce({', '.join(map(non_blank, exprs))})"


def _classify_by_keywords(
    text_expr: str, keywords_by_category: dict[str, tuple[str, ...]]
) -> str:
    rules = {
        category: f"{contains_any('text', keywords)} AND {matches('text', whole_word_pattern(keywords))}"
        for category, keywords in keywords_by_category.items()
    }
    return let("text", f"lower({text_expr})", case_when(rules))


def draft_listings(page_contents: DataFrame) -> DataFrame:
    """Build one listing draft per row of ``pages.extract_page_lines``, for manual review."""
    heading_expr = "coalesce(page_title, og_title)"
    labelled_lines_expr = (
        r"array_join(filter(split(content, '\n'), line -> contains(line, ':')), '\n')"
    )
    with_title = with_columns_no_pushdown(
        with_columns_no_pushdown(page_contents, labelled_lines=labelled_lines_expr),
        title=_first_non_blank(
            _extract_labelled_value("job title|position"),
            regex_extract(heading_expr, _ROLE_AT_EMPLOYER, 1),
            regex_extract("content", _HIRING_SENTENCE, 2),
            "og_title",
            "page_title",
        ),
    )
    return select_columns(
        with_title,
        "page_id title",
        job_url="url",
        employer=_first_non_blank(
            _extract_labelled_value("company|employer"),
            regex_extract(heading_expr, _ROLE_AT_EMPLOYER, 2),
            regex_extract("content", _HIRING_SENTENCE, 1),
            "og_site",
        ),
        location=_first_non_blank(
            _extract_labelled_value("location|근무지"),
            regex_extract(
                "content",
                r"(?:[Bb]ased|[Ll]ocated) in (\p{Lu}[\p{L}-]*(?:,? \p{Lu}[\p{L}-]*){0,5})",
            ),
        ),
        salary=_first_non_blank(
            _extract_labelled_value("salary|compensation|급여"),
            regex_extract("content", _SALARY),
        ),
        deadline=_first_non_blank(
            _extract_labelled_value("deadline|closing date|apply by|마감일")
        ),
        starting=_first_non_blank(_extract_labelled_value("starting|start date")),
        degree_required=_first_non_blank(
            _extract_labelled_value("degree required|degree|education")
        ),
        skills=_first_non_blank(
            _extract_labelled_value("skills|tools|tech stack|technologies")
        ),
        years_of_experience=f"int({regex_extract('content', r'(?<![0-9])([0-9]{1,2})[+]? years')})",
        application_link=regex_extract(
            "content", r"(?i)apply[^\n]{0,40}?(https?://\S*[^\s.,;)])"
        ),
        job_type=_classify_by_keywords("concat_ws(' ', title, content)", JOB_TYPES),
        job_level=_classify_by_keywords("title", JOB_LEVELS),
        job_function=_classify_by_keywords("title", JOB_FUNCTIONS),
        job_description=non_empty("content"),
    )


def fill_missing_from_cards(drafts: DataFrame, cards: DataFrame) -> DataFrame:
    """Fill null draft fields from the latest search result card that links to the job page."""
    keyed_cards = with_columns(
        cards.filter("job_url IS NOT NULL"), url_key=url_key("job_url")
    )
    latest_cards = first_per_group(keyed_cards, ["url_key"], ["page_id DESC", "pos"])
    card_lookup = select_columns(
        latest_cards, "url_key", card=f"struct({', '.join(_CARD_FIELDS)})"
    )
    joined = join_null_safe(
        with_columns(drafts, url_key=url_key("job_url")), card_lookup, ["url_key"]
    )
    return with_columns(
        joined, **{name: f"coalesce({name}, card.{name})" for name in _CARD_FIELDS}
    ).drop("url_key", "card")

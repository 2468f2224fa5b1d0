"""Detect a resume's language and select the projects most relevant to a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hireloom.functions.payloads import (
    as_boolean,
    as_string,
    fields,
    parse_payload,
    plain_text,
)
from hireloom.functions.sql import (
    array_of,
    with_columns,
    with_columns_no_pushdown,
    let,
    literal,
    is_in,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    matches,
    regex_replace,
    whole_word_pattern,
    strip_tags,
)
from hireloom.operators.grouping import join_null_safe

PARSED_RESUME = parse_payload(
    "document",
    fields(
        basics=fields("headline label summary"),
        sections=fields(
            summary=fields("content"),
            projects=fields(items=[fields("id name description summary visible")]),
            experience=fields(items=[fields("position summary visible")]),
        ),
    ),
)

# Maps each language to its common marker words and its marker letters.
LANGUAGE_MARKERS = {
    "english": (
        "the and with for from using building developed delivered experience led",
        "",
    ),
    "german": (
        "und mit für der die das ich nicht entwicklung erfahrung verantwortlich",
        "äöüß",
    ),
    "french": (
        "et avec pour les des une dans sur expérience développement responsable",
        "àâæçéèêëîïôœùûüÿ",
    ),
    "spanish": (
        "y con para los las una que experiencia desarrollo responsable lideré",
        "áéíóúñ¿¡",
    ),
}


def _extract_visible_text(resume: str) -> str:
    """Build an expression for the resume's visible free text, lowercased."""

    def extract_item_texts(section: str, *keys: str) -> str:
        visible_items = f"filter({resume}.sections.{section}.items, item -> {as_boolean('item.visible')} IS NOT FALSE)"
        return f"flatten(transform({visible_items}, item -> array({', '.join(as_string(f'item.{key}') for key in keys)})))"

    paths = (
        "basics.headline",
        "basics.label",
        "basics.summary",
        "sections.summary.content",
    )
    texts = [
        *(as_string(f"{resume}.{path}") for path in paths),
        extract_item_texts("projects", "description", "summary"),
        extract_item_texts("experience", "position", "summary"),
    ]
    return rf"lower(concat_ws('\n', {', '.join(texts)}))"


def with_language(resumes: DataFrame, manual_language: str | None = None) -> DataFrame:
    """Add ``language``, a ``detected`` flag, and the ``best_score`` across all languages.

    Each marker word scores 1 point and each marker letter 3. The top language needs at least 3 points (4 for English)
    and a margin of 2; otherwise the language defaults to English. ``manual_language`` overrides the result.
    """
    if manual_language not in (None, *LANGUAGE_MARKERS):
        raise ValueError(f"unsupported language {manual_language!r}")
    all_words = "|".join(
        word for words, _ in LANGUAGE_MARKERS.values() for word in words.split()
    )
    all_letters = "".join(letters for _, letters in LANGUAGE_MARKERS.values())
    markers_struct = struct_of(
        words=f"regexp_extract_all(prose, {literal(rf'(?<!\p{{L}})({all_words})(?!\p{{L}})')})",
        letters=regex_replace("prose", f"[^{all_letters}]+", ""),
    )
    scores = ", ".join(
        struct_of(
            score=f"""size(filter(marks.words, word -> {is_in("word", words.split())}))
                + 3 * (length(marks.letters) - length(translate(marks.letters, {literal(letters)}, '')))""",
            language=literal(language),
        )
        for language, (words, letters) in LANGUAGE_MARKERS.items()
    )
    matched_markers = let(
        "prose",
        let("resume", PARSED_RESUME, _extract_visible_text("resume")),
        markers_struct,
    )
    ranked = with_columns_no_pushdown(
        resumes,
        _ranking=let("marks", matched_markers, f"sort_array(array({scores}), false)"),
    )
    best, second = "_ranking[0]", "_ranking[1]"
    is_confident = f"{best}.score >= if({best}.language = 'english', 4, 3) AND {best}.score - {second}.score >= 2"
    return with_columns(
        ranked,
        language=f"coalesce({literal(manual_language)}, if({is_confident}, {best}.language, 'english'))",
        detected=is_confident if manual_language is None else "false",
        best_score=f"{best}.score",
    ).drop("_ranking")


# Display names of the technologies that match a project to a job description when both mention them.
TECHNOLOGIES = (
    "React TypeScript JavaScript Node Next NextJS Python C++ C# Java Kotlin SQL MongoDB AWS Docker GraphQL PHP "
    "Unity Tailwind"
).split()
_OPEN_SOURCE_PATTERN = whole_word_pattern(["open source", "oss"])
_WEB_DEV_PATTERN = whole_word_pattern(
    ["api", "backend", "frontend", "fullstack", "full-stack", "full stack"]
)

_TECH_KEYWORDS = array_of(map(str.lower, TECHNOLOGIES))
JOB_TECH_KEYWORDS = let(
    "text",
    "lower(job_description)",
    f"filter({_TECH_KEYWORDS}, signal -> contains(text, signal))",
)


def selected_projects_expr(resume: str, keywords: str, target_count: int) -> str:
    """Build the ordered array of selected projects: all user-locked ones, then top matches up to ``target_count`` in total."""
    parts = [
        as_string("item.name"),
        as_string("item.description"),
        strip_tags(as_string("item.summary")),
    ]
    text = f"""lower(array_join(array({", ".join(parts)}), ' ', ''))"""
    relevance_score = f"""5 * size(filter({keywords}, signal -> contains(text, signal)))
        + if({matches("text", _OPEN_SOURCE_PATTERN)}, 2, 0) + if({matches("text", _WEB_DEV_PATTERN)}, 1, 0)"""
    is_locked = f"{as_boolean('item.visible')} IS TRUE"
    # Nulls sort first, so locked projects come first in their original order, then the rest by descending score.
    entry = struct_of(
        minus_score=f"if({is_locked}, NULL, -{let('text', text, relevance_score)})",
        place="place",
        project_id=plain_text("item.id"),
    )
    entries = f"transform({resume}.sections.projects.items, (item, place) -> {entry})"
    ranked = f"sort_array(filter({entries}, entry -> entry.project_id IS NOT NULL))"
    return f"filter({ranked}, (entry, place) -> entry.minus_score IS NULL OR place < {int(target_count)})"


def select_resume_projects(
    resumes: DataFrame, jobs: DataFrame, target_count: int = 3
) -> DataFrame:
    """Return one row per selected project of each resume. Only a job's keywords are shuffled, not its description."""
    joined = join_null_safe(
        resumes,
        select_columns(jobs, job_id="id", signals=JOB_TECH_KEYWORDS),
        ["job_id"],
        "inner",
    )
    entries = f"posexplode({selected_projects_expr(PARSED_RESUME, 'signals', target_count)}) AS (place, entry)"
    selected = joined.selectExpr("resume_id", "job_id", entries)
    return select_columns(
        selected,
        "resume_id",
        pick="place + 1",
        job_id="job_id",
        project_id="entry.project_id",
        locked="entry.minus_score IS NULL",
        score="-entry.minus_score",
    )

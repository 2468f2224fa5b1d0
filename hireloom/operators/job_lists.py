"""Count, filter, search and rank stored jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hireloom.functions.numbers import finite_or_null, rounded_percent, nan_to_null
from hireloom.functions.salary import extract_salary_amounts
from hireloom.functions.sql import (
    array_of,
    with_columns,
    with_columns_no_pushdown,
    literal,
    map_lookup,
    to_aliased_columns,
    is_in,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    collapse_whitespace,
    matches,
    non_empty,
    trim_whitespace,
)
from hireloom.functions.times import parse_timestamp
from hireloom.operators.grouping import join_null_safe, with_row_number, top_per_group
from hireloom.operators.sponsors import CATEGORY
from hireloom.vocabulary import BOARD_LABELS, JOB_STATUSES

# Statuses shown in each list tab; the "all" tab shows every status.
TABS = {
    "ready": ("ready", "processing"),
    "discovered": ("discovered", "processing"),
    "applied": ("applied",),
}

DISCOVERED_AT = parse_timestamp("discovered_at")
SCORE = nan_to_null("suitability_score")


def in_tab(tab: str) -> str:
    """Build the predicate for jobs listed in a tab. Closed jobs are excluded from every tab."""
    return (
        "closed_at IS NULL"
        if tab == "all"
        else f"closed_at IS NULL AND {is_in('status', TABS[tab])}"
    )


def matches_query(query: str) -> str:
    """Build a case-insensitive predicate for jobs whose descriptive fields contain ``query``."""
    search_columns = (
        "title employer location source status job_type job_function".split()
    )
    return f"contains(lower(concat_ws(' ', {', '.join(map(non_empty, search_columns))})), {literal(query.strip().lower())})"


def count_by_status_and_tab(jobs: DataFrame) -> DataFrame:
    """Count jobs per status and tab, including zero counts. The "all" tab's badge also counts closed jobs."""
    buckets = [
        *(("status", status, f"status = '{status}'") for status in JOB_STATUSES),
        *(("tab", tab, in_tab(tab)) for tab in TABS),
        ("tab", "all", "true"),
    ]
    count_structs = ", ".join(
        struct_of(
            dimension=literal(dimension),
            bucket=literal(bucket),
            job_count=f"count_if({condition})",
        )
        for dimension, bucket, condition in buckets
    )
    return jobs.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline(counts)"
    )


def get_boards_in_use(jobs: DataFrame) -> DataFrame:
    """Return the known job boards that have jobs, ranked in display order."""
    board_counts = (
        jobs.filter(is_in("source", BOARD_LABELS))
        .groupBy("source")
        .agg(*to_aliased_columns(job_count="count(*)"))
    )
    return select_columns(
        board_counts,
        "source",
        label=map_lookup("source", BOARD_LABELS),
        rank=f"row_number() OVER (ORDER BY array_position({array_of(BOARD_LABELS)}, source))",
        job_count="job_count",
    )


def with_salary_bounds(jobs: DataFrame) -> DataFrame:
    """Add ``salary_min``, ``salary_max`` and ``basis``, the source of the bounds (amounts, text or none)."""
    min_amount = finite_or_null("salary_min_amount")
    max_amount = finite_or_null("salary_max_amount")
    jobs_with_amounts = with_columns_no_pushdown(
        jobs,
        _amounts=f"if(coalesce({min_amount}, {max_amount}) IS NULL, {extract_salary_amounts('salary')}, NULL)",
    )
    return with_columns(
        jobs_with_amounts,
        salary_min=f"coalesce({min_amount}, {max_amount}, array_min(_amounts))",
        salary_max=f"coalesce({max_amount}, {min_amount}, array_max(_amounts))",
        basis=f"""CASE WHEN coalesce({min_amount}, {max_amount}) IS NOT NULL THEN 'amounts'
                       WHEN size(_amounts) > 0 THEN 'text' ELSE 'none' END""",
    ).drop("_amounts")


def filter_by_salary(
    jobs: DataFrame,
    mode: str,
    minimum: float | None = None,
    maximum: float | None = None,
) -> DataFrame:
    """Return the jobs whose salary range overlaps the requested range, with their salary bounds.

    ``mode`` is ``at_least``, ``at_most`` or ``between``. Non-positive bounds are treated as unset. If any
    bound is set, jobs without a parseable salary are dropped.
    """
    if mode not in ("at_least", "at_most", "between"):
        raise ValueError(f"unknown salary mode {mode!r}")
    jobs_with_bounds = with_salary_bounds(jobs)
    if mode != "at_most" and (minimum or 0) > 0:
        jobs_with_bounds = jobs_with_bounds.filter(f"salary_max >= {literal(minimum)}")
    if mode != "at_least" and (maximum or 0) > 0:
        jobs_with_bounds = jobs_with_bounds.filter(f"salary_min <= {literal(maximum)}")
    return jobs_with_bounds


_COLLATION = "UNICODE_CI_AI"
_TEXT_SORTS = {"title": "title", "employer": "employer"}
_NUMBER_SORTS = {"score": SCORE, "recent": f"unix_millis({DISCOVERED_AT})"}


@dataclass(frozen=True)
class ListView:
    """Filter and sort options for a job list. Filters that are None or empty are disabled.

    ``ids`` and ``urls`` are lookups rather than filters: they also match closed jobs, and an empty list
    matches nothing. Closed jobs are also included when ``tab`` is None.
    ``sort`` is title, employer, score, salary or recent; ``salary`` holds the arguments to ``filter_by_salary``.
    """

    tab: str | None = "all"
    statuses: Sequence[str] = ()
    ids: Sequence[str] | None = None
    urls: Sequence[str] | None = None
    source: str | None = None
    sponsor_category: str | None = None
    salary: tuple[str, float | None, float | None] = ("between", None, None)
    text: str = ""
    sort: str = "recent"
    descending: bool = True


def list_jobs(jobs: DataFrame, view: ListView) -> DataFrame:
    """Return a view's jobs with their ``rank``. Nulls sort last in both directions; ties are broken by id."""
    filters = {
        is_in("status", view.statuses): view.statuses,
        f"source = {literal(view.source)}": view.source,
        f"{CATEGORY} = {literal(view.sponsor_category)}": view.sponsor_category,
        matches_query(view.text): view.text,
    }
    lookup_filters = [
        is_in(column, keys)
        for column, keys in (("id", view.ids), ("job_url", view.urls))
        if keys is not None
    ]
    tab_filter = (
        "true"
        if view.tab is None or (lookup_filters and view.tab == "all")
        else in_tab(view.tab)
    )
    filtered_jobs = jobs.filter(
        " AND ".join(
            [
                tab_filter,
                *lookup_filters,
                *(condition for condition, is_enabled in filters.items() if is_enabled),
            ]
        )
    )
    projected_jobs = select_columns(
        with_columns(
            filter_by_salary(filtered_jobs, *view.salary),
            job_id="id",
            sponsor_category=CATEGORY,
        ),
        "job_id source title employer location status suitability_score sponsor_category salary_min salary_max",
        "discovered_at",
    )
    sort_keys = {
        **{
            name: [f"{column} COLLATE {_COLLATION}"]
            for name, column in _TEXT_SORTS.items()
        },
        **{name: [expr] for name, expr in _NUMBER_SORTS.items()},
        "salary": ["salary_max", "salary_min"],
    }
    return with_row_number(
        projected_jobs,
        [],
        [*_nulls_last(sort_keys[view.sort], view.descending), "job_id"],
    )


def rank_lookup_results(
    keys: DataFrame, hits: DataFrame, split: bool = True
) -> DataFrame:
    """Rank the jobs in ``hits``, newest first, for each distinct ``(lookup_by, lookup_key)`` in ``keys``.

    ``hits`` must also have both key columns. An unmatched key yields one row with ``found`` set to false.
    Leave ``split`` enabled unless every key is known to match only a few jobs.
    """
    key_columns = ["lookup_by", "lookup_key"]
    job_columns = "title employer job_url status outcome closed_at"
    matched_jobs = select_columns(
        hits, *key_columns, job_columns, "discovered_at", job_id="id", found="true"
    )
    # Each key's placeholder row sorts after its matches, so it ranks first only if the key is unmatched.
    placeholders = with_columns(
        keys.filter("lookup_key IS NOT NULL").distinct(), found="false"
    )
    candidates = matched_jobs.unionByName(placeholders, allowMissingColumns=True)
    ranked = with_row_number(
        candidates,
        key_columns,
        ["found DESC", "discovered_at DESC", "job_id"],
        split=split,
    )
    return select_columns(
        ranked.filter("found OR rank = 1"),
        *key_columns,
        "rank found job_id",
        job_columns,
    )


def _nulls_last(sort_keys: Sequence[str], descending: bool) -> list[str]:
    return (
        [f"{key} DESC" for key in sort_keys]
        if descending
        else [f"{sort_keys[0]} IS NULL", *sort_keys]
    )


def with_sort_ranks(jobs: DataFrame) -> DataFrame:
    """Rank each job by title, employer, highest score and most recent discovery.

    Text ordering is case- and accent-insensitive. All four rankings are computed in a single sort.
    """
    sort_structs = ", ".join(
        struct_of(
            sort=literal(sort),
            text=_TEXT_SORTS.get(sort, "''"),
            number=f"double({_NUMBER_SORTS.get(sort, 'NULL')})",
        )
        for sort in _TEXT_SORTS | _NUMBER_SORTS
    )
    exploded = jobs.selectExpr(
        "id AS job_id", "title", "employer", f"inline(array({sort_structs}))"
    )
    ranked = with_row_number(
        exploded, ["sort"], [f"text COLLATE {_COLLATION}", "number DESC", "job_id"]
    )
    rank_aggs = {
        f"{sort}_rank": f"max(rank) FILTER (WHERE sort = '{sort}')"
        for sort in _TEXT_SORTS | _NUMBER_SORTS
    }
    return ranked.groupBy("job_id", "title", "employer").agg(
        *to_aliased_columns(**rank_aggs)
    )


# Match score bonus per field, and the minimum score for a job to appear in search results.
_FIELD_BONUS = {"title": 8, "employer": 12, "location": 0}
_MIN_MATCH_SCORE = 600
_STATUS_GROUPS = {
    "ready": "ready",
    "discovered": "discovered",
    "processing": "discovered",
    "applied": "applied",
}
_GROUP_ORDER = ("ready", "discovered", "applied", "other")


def _field_match_score(field: str, phrase: str) -> str:
    """Build an expression scoring a field against a phrase, from exact match down to subsequence match."""
    text_column = f"{field}_text"
    words_column = f"{field}_words"
    letters_column = f"{field}_letters"
    compact_phrase = "".join(phrase.split())
    subsequence_pattern = "^" + "".join(
        f"[^{escaped_char}]*+{escaped_char}"
        for escaped_char in (rf"\x{{{ord(char):x}}}" for char in compact_phrase)
    )
    is_single_word = compact_phrase == phrase
    return f"""CASE WHEN {text_column} = {literal(phrase)} THEN 1000
        WHEN {is_single_word} AND contains({words_column}, {literal(f" {phrase} ")}) THEN 920
        WHEN startswith({text_column}, {literal(phrase)}) THEN 880
        WHEN {is_single_word} AND contains({words_column}, {literal(f" {phrase}")}) THEN 820
        WHEN contains({text_column}, {literal(phrase)}) THEN 760
        WHEN contains({letters_column}, {literal(compact_phrase)}) THEN 700
        WHEN {matches(letters_column, subsequence_pattern)} THEN 500 + {rounded_percent(str(len(compact_phrase)), f"length({letters_column})")}
        ELSE 0 END"""


def search(jobs: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Fuzzy match jobs against each phrase, tolerating missing spaces and letters, and rank them per status group.

    ``group_rank`` orders each phrase's groups by their highest score. All phrases are scored in a single scan.
    """
    normalized_phrases = {
        phrase: phrase.strip().lower() for phrase in phrases if phrase.strip()
    }
    if not normalized_phrases:
        raise ValueError("give at least one search phrase")
    normalized_jobs = select_columns(
        jobs,
        "discovered_at",
        job_id="id",
        status_group=map_lookup("status", _STATUS_GROUPS, "other"),
        **{
            f"{field}_text": f"lower({trim_whitespace(field)})"
            for field in _FIELD_BONUS
        },
    )
    jobs_with_words = with_columns(
        normalized_jobs,
        **{
            f"{field}_words": f"' ' || {collapse_whitespace(f'{field}_text')} || ' '"
            for field in _FIELD_BONUS
        },
    )
    searchable_jobs = with_columns(
        jobs_with_words,
        **{
            f"{field}_letters": f"replace({field}_words, ' ', '')"
            for field in _FIELD_BONUS
        },
    )
    score_structs = ", ".join(
        struct_of(phrase=literal(phrase), score=_job_match_score(normalized))
        for phrase, normalized in normalized_phrases.items()
    )
    hits = searchable_jobs.selectExpr(
        "job_id", "status_group", "discovered_at", f"inline(array({score_structs}))"
    )
    hits = with_columns(
        hits.filter(f"score >= {_MIN_MATCH_SCORE}"), discovered_at=DISCOVERED_AT
    )
    group_keys = ["phrase", "status_group"]
    ranked = with_row_number(
        hits, group_keys, ["score DESC", "discovered_at DESC", "job_id DESC"]
    )
    group_order_by = (
        f"max(score) DESC, array_position({array_of(_GROUP_ORDER)}, status_group)"
    )
    group_rank = f"row_number() OVER (PARTITION BY phrase ORDER BY {group_order_by})"
    ranked_groups = ranked.groupBy(*group_keys).agg(
        *to_aliased_columns(group_rank=group_rank)
    )
    return select_columns(
        join_null_safe(ranked, ranked_groups, group_keys),
        "phrase job_id score status_group group_rank rank",
    )


def _job_match_score(phrase: str) -> str:
    scores = [
        f"{_field_match_score(field, phrase)} + {bonus}"
        for field, bonus in _FIELD_BONUS.items()
    ]
    return f"greatest({', '.join(scores)})"


def build_work_queues(
    jobs: DataFrame, batch_size: int = 10, min_score: float = 50
) -> DataFrame:
    """Build three queues of discovered jobs: all ``unscored``, the next batch ``to_process``, and the ``shortlist``."""
    discovered_jobs = jobs.filter("status = 'discovered'")
    base_columns = ["id AS job_id", "suitability_score"]
    discovered_millis = _NUMBER_SORTS["recent"]
    unscored_jobs = discovered_jobs.filter(f"{SCORE} IS NULL").selectExpr(
        *base_columns, "'unscored' AS queue", f"{discovered_millis} AS priority"
    )
    queues_expr = f"""stack(2,
        'to_process', job_description IS NOT NULL, double({discovered_millis}),
        'shortlist', coalesce({SCORE}, 0) >= {literal(min_score)}, coalesce({SCORE}, 0)
    ) AS (queue, qualifies, priority)"""
    candidates = discovered_jobs.selectExpr(*base_columns, queues_expr).filter(
        "qualifies"
    )
    output_columns = "queue job_id rank suitability_score"
    return select_columns(
        with_row_number(unscored_jobs, [], ["priority DESC", "job_id"]), output_columns
    ).unionByName(
        select_columns(
            top_per_group(
                candidates, ["queue"], ["priority DESC", "job_id"], batch_size
            ),
            output_columns,
        )
    )


def rank_open_tasks(jobs: DataFrame) -> DataFrame:
    """Rank each job's open tasks by due date, nulls first. Sorting within the array avoids a shuffle."""
    indexed_tasks = f"transform(tasks, (task, place) -> {struct_of(due_date='task.due_date', place='place', task='task')})"
    sorted_open_tasks = (
        f"sort_array(filter({indexed_tasks}, entry -> NOT entry.task.is_completed))"
    )
    return select_columns(
        jobs.selectExpr("id", f"posexplode({sorted_open_tasks}) AS (place, entry)"),
        job_id="id",
        rank="place + 1",
        task_id="entry.task.id",
        task_type="entry.task.type",
        title="entry.task.title",
        due_date="entry.due_date",
    )


def revisions(
    status_totals: DataFrame, status_filters: Sequence[Sequence[str]]
) -> DataFrame:
    """Return a revision token per filter that changes whenever its job list does. An empty filter matches all jobs.

    ``status_totals`` holds the ``total`` and ``latest_updated_at`` for each ``status``.
    """
    conditions = {
        ",".join(sorted(set(statuses)))
        or "all": is_in("status", statuses) if statuses else "true"
        for statuses in status_filters
    }
    summary_structs = ", ".join(
        struct_of(
            status_filter=literal(name),
            total=f"coalesce(sum(total) FILTER (WHERE {condition}), 0)",
            latest_updated_at=f"max(latest_updated_at) FILTER (WHERE {condition})",
        )
        for name, condition in conditions.items()
    )
    return with_columns(
        status_totals.selectExpr(f"array({summary_structs}) AS lists").selectExpr(
            "inline(lists)"
        ),
        revision="concat_ws(':', coalesce(latest_updated_at, 'none'), total, status_filter)",
    )

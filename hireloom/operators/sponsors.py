"""Matching employers to the registers of licensed visa sponsors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hireloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import (
    collapse_whitespace,
    non_blank,
    regex_replace,
    whole_word_pattern,
)
from hireloom.operators.grouping import join_null_safe, top_per_group
from hireloom.operators.similarity import similar_names
from hireloom.session import materialize
from hireloom.vocabulary import normalize_place_name

# Same contract as ``similar_names``, but may omit pairs that are not among a name's top matches.
PairFinder = Callable[[DataFrame, DataFrame, int], DataFrame]

# Legal suffixes and stop words that do not help identify a company.
GENERIC_WORDS = (
    *"limited ltd llp plc inc incorporated corporation corp company co llc uk international intl".split(),
    *("group", "holdings", "trading as", "the"),
)

CONFIRMED_MIN_SCORE = 95
POTENTIAL_MIN_SCORE = 80
CATEGORY = case_when(
    {
        "unknown": "sponsor_match_score IS NULL",
        "confirmed": f"sponsor_match_score >= {CONFIRMED_MIN_SCORE}",
        "potential": f"sponsor_match_score >= {POTENTIAL_MIN_SCORE}",
    },
    "not_found",
)
SCORE_BAND = case_when({band: f"score >= {band}" for band in (90, 70, 50)}, 0)


def normalize_company_name(name: str) -> str:
    """Return a SQL expression that lowercases a company name and strips punctuation and generic words."""
    words = regex_replace(f"lower({name})", r"[\p{Punct}&&[^-_]]", " ")
    return collapse_whitespace(
        regex_replace(words, whole_word_pattern(GENERIC_WORDS), "")
    )


def filter_by_country(lines: DataFrame, country: str | None) -> DataFrame:
    """Filter register lines by country, or return all lines if no country is given."""
    return (
        lines.filter(f"country_key = {literal(normalize_place_name(country))}")
        if country
        else lines
    )


def deduplicate_sponsors(entries: DataFrame) -> DataFrame:
    """Return one row per provider and organisation, with its lowest ``line_id`` and normalised ``matched_name``."""
    sponsors = entries.groupBy("provider_id", "organisation_name").agg(
        *to_aliased_columns(line_id="min(line_id)")
    )
    return materialize(
        with_columns(sponsors, matched_name=normalize_company_name("organisation_name"))
    )


def find_sponsor_matches(
    jobs: DataFrame,
    sponsors: DataFrame,
    min_score: int,
    limit: int | None = None,
    find_pairs: PairFinder = similar_names,
) -> DataFrame:
    """Fuzzy-match distinct employers to the output of ``deduplicate_sponsors``, keeping scores of at least ``min_score``.

    If ``limit`` is set, keep only the top matches and add a ``rank`` by score, then register order. Names are
    deduplicated after normalisation, so even an employer with a third of all jobs is compared only once.
    """
    raw_employers = (
        jobs.select("employer")
        .distinct()
        .filter(f"{non_blank('employer')} IS NOT NULL")
    )
    employers = materialize(
        with_columns(raw_employers, name=normalize_company_name("employer"))
    )
    sponsor_names = select_columns(sponsors, other="matched_name").distinct()
    scored_pairs = find_pairs(
        employers.select("name").distinct(), sponsor_names, min_score
    )
    pairs = scored_pairs.withColumnRenamed("other", "matched_name")
    if limit is None:
        matches = join_null_safe(pairs, sponsors, ["matched_name"], "inner")
    else:
        # Sponsors with the same normalised name tie on score, so only the first ``limit`` can be top matches.
        candidates = top_per_group(sponsors, ["matched_name"], ["line_id"], limit).drop(
            "rank"
        )
        candidate_matches = join_null_safe(pairs, candidates, ["matched_name"], "inner")
        matches = top_per_group(
            candidate_matches, ["name"], ["score DESC", "line_id"], limit
        )
    return join_null_safe(employers, matches, ["name"], "inner").drop("name", "line_id")


def with_sponsor_match(
    jobs: DataFrame,
    sponsors: DataFrame,
    min_score: int = 50,
    find_pairs: PairFinder = similar_names,
) -> DataFrame:
    """Set ``sponsor_match_score`` (0 if there is no match) and ``sponsor_names``.

    ``sponsor_names`` holds the best match, or the top two if both score 100.
    """
    top_matches = find_sponsor_matches(jobs, sponsors, min_score, 2, find_pairs).filter(
        "rank = 1 OR score = 100"
    )
    summaries = top_matches.groupBy("employer").agg(
        *to_aliased_columns(
            sponsor_match_score="max(score)",
            sponsor_names="sort_array(collect_list(struct(rank, organisation_name))).organisation_name",
        )
    )
    joined = join_null_safe(
        jobs.drop("sponsor_match_score", "sponsor_names"),
        materialize(summaries),
        ["employer"],
    )
    return joined.fillna(0, ["sponsor_match_score"])


def build_directory(entries: DataFrame) -> DataFrame:
    """Return one row per provider and organisation with its entry count, first non-null location, routes and ratings."""
    return entries.groupBy("provider_id", "organisation_name").agg(
        *to_aliased_columns(
            entries="count(*)",
            town_city="min_by(town_city, line_id)",
            county="min_by(county, line_id)",
            routes="sort_array(collect_set(route))",
            ratings="sort_array(collect_set(type_rating))",
        )
    )


def summarize_registers(parsed_lines: DataFrame) -> DataFrame:
    """Summarise register size, dropped lines and freshness per provider and in total."""
    provider_stats = parsed_lines.groupBy("provider_id").agg(
        *to_aliased_columns(
            entries="count_if(is_entry)",
            dropped_lines="count_if(NOT is_entry)",
            organisations="count(DISTINCT if(is_entry, organisation_name, NULL))",
            last_updated="max(downloaded_at) FILTER (WHERE is_entry)",
        )
    )
    sums = {
        column: f"coalesce(sum({column}), 0)"
        for column in ("entries", "dropped_lines", "organisations")
    }
    total = select_columns(
        provider_stats,
        scope="'total'",
        provider_id="'all'",
        **sums,
        last_updated="max(last_updated)",
    )
    return provider_stats.selectExpr("'provider' AS scope", "*").unionByName(total)

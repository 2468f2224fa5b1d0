"""Turn raw feed records into new jobs: normalize, deduplicate, filter and insert if absent."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hireloom.functions.payloads import (
    ANY,
    as_string,
    fields,
    loose_boolean,
    loose_number,
    loose_text,
    parse_payload,
)
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    case_when,
    let,
    literal,
    map_lookup,
    to_aliased_columns,
    is_in,
    select_columns,
    struct_of,
)
from hireloom.functions.text import (
    contains_any,
    regex_extract,
    non_empty,
    regex_replace,
    deterministic_uuid,
    trim_whitespace,
)
from hireloom.functions.times import format_iso_timestamp, to_utc_date
from hireloom.functions.urls import has_host
from hireloom.operators.grouping import first_per_group, top_per_group
from hireloom.sources.feeds import BOARD_FEEDS, LISTING_TYPES, Feed
from hireloom.vocabulary import KOREAN_BOARDS, normalize_place_name

# Countries served by each regional job board. Boards not listed here serve every country.
BOARD_COUNTRIES = {
    "gradcracker": ["united kingdom"],
    "ukvisajobs": ["united kingdom"],
    **dict.fromkeys(KOREAN_BOARDS, ["south korea", "worldwide"]),
    "glassdoor": [
        "australia",
        "austria",
        "belgium",
        "brazil",
        "canada",
        "france",
        "germany",
        "hong kong",
        "india",
        "ireland",
        "italy",
        "mexico",
        "netherlands",
        "new zealand",
        "singapore",
        "spain",
        "switzerland",
        "united kingdom",
        "united states",
        "vietnam",
    ],
    "adzuna": [
        "australia",
        "austria",
        "belgium",
        "brazil",
        "canada",
        "france",
        "germany",
        "india",
        "italy",
        "mexico",
        "netherlands",
        "new zealand",
        "poland",
        "singapore",
        "south africa",
        "spain",
        "switzerland",
        "united kingdom",
        "united states",
    ],
}

JOB_ID = deterministic_uuid("job_url")
DEDUP_KEY = ["run_id", "feed", "repeat_key"]

_IS_USABLE = "source IS NOT NULL AND job_url IS NOT NULL"
_RECORD_COUNTS = {
    "records": "count_if(coalesce(pos, 1) = 1)",
    "unreadable_records": "count_if(is_unreadable)",
}


def parse_feeds(records: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS) -> DataFrame:
    """Parse the given feeds' records into one row per item in the listing schema.

    ``(seq, pos)`` gives the arrival order. A record without items yields one row with a null ``pos``,
    with ``is_unreadable`` set if parsing failed. All feeds share one scan, and each record is parsed
    only by its own feed's expression.
    """
    branches = " ".join(
        f"WHEN {literal(feed.name)} THEN transform({feed.items}, item -> {_listing_struct(feed)})"
        for feed in feeds
    )
    feed_records = records.filter(is_in("feed", [feed.name for feed in feeds]))
    metadata_columns = ("seq", "run_id", "feed", "fetched_at")
    return (
        with_columns_no_pushdown(feed_records, listings=f"CASE feed {branches} END")
        .selectExpr(
            *metadata_columns,
            "listings IS NULL AS is_unreadable",
            "posexplode_outer(listings) AS (place, listing)",
        )
        .selectExpr(*metadata_columns, "is_unreadable", "place + 1 AS pos", "listing.*")
    )


def _listing_struct(feed: Feed) -> str:
    field_exprs = {
        name: f"CAST({feed.columns.get(name, 'NULL')} AS {data_type})"
        for name, data_type in LISTING_TYPES.items()
    }
    for name, default in (
        ("title", "Unknown Title"),
        ("employer", feed.unknown_employer),
    ):
        field_exprs[name] = f"coalesce({field_exprs[name]}, {literal(default)})"
    return struct_of(**field_exprs)


def with_dedup_key(
    items: DataFrame, feeds: Sequence[Feed], otherwise: str = "concat_ws(':', seq, pos)"
) -> DataFrame:
    """Keep usable ``parse_feeds`` items and add their feed's deduplication key, falling back to ``otherwise``."""
    key_exprs_by_feed = {
        feed.name: ", ".join([*feed.repeat_key, otherwise]) for feed in feeds
    }
    branches = " ".join(
        f"WHEN {literal(name)} THEN coalesce({key_exprs})"
        for name, key_exprs in key_exprs_by_feed.items()
    )
    return with_columns(
        items.filter(_IS_USABLE).drop("is_unreadable"),
        repeat_key=f"CASE feed {branches} END",
    )


def deduplicate_listings(
    items: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS
) -> DataFrame:
    """Deduplicate usable ``parse_feeds`` items within each run and feed, keeping the first occurrence."""
    return first_per_group(with_dedup_key(items, feeds), DEDUP_KEY, ["seq", "pos"])


def normalize(records: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS) -> DataFrame:
    """Convert raw feed records to the listing schema and deduplicate them within each run and feed.

    Unparseable records are skipped and counted in the observed metrics named ``feed_records``.
    ``compute_feed_health`` returns the same counts as a DataFrame.
    """
    return deduplicate_listings(
        parse_feeds(records, feeds).observe(
            "feed_records", *to_aliased_columns(**_RECORD_COUNTS)
        ),
        feeds,
    )


def compute_feed_health(
    records: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS
) -> DataFrame:
    """Count records, unparseable records, items and unusable items per run and feed."""
    counts = to_aliased_columns(
        **_RECORD_COUNTS,
        items="count(pos)",
        unusable_items=f"count(pos) FILTER (WHERE NOT ({_IS_USABLE}))",
    )
    return parse_feeds(records, feeds).groupBy("run_id", "feed").agg(*counts)


@dataclass(frozen=True)
class TargetLocation:
    """Location and employer filters for a job search. Values are trimmed and matched case-insensitively."""

    country: str
    cities: Sequence[str] = ()
    blocked_keywords: Sequence[str] = ()

    def is_served_by(self, board: str) -> bool:
        return (
            board not in BOARD_COUNTRIES
            or normalize_place_name(self.country) in BOARD_COUNTRIES[board]
        )

    def verdict(self) -> str:
        """Return SQL for a listing's first rejection reason, or ``kept`` if there is none.

        The expression reads the ``source``, ``location`` and ``employer`` columns.
        """
        excluded_boards = [
            board for board in BOARD_COUNTRIES if not self.is_served_by(board)
        ]
        keywords = [
            keyword.strip().lower()
            for keyword in self.blocked_keywords
            if keyword.strip()
        ]
        rejection_conditions = {
            "source_not_allowed": is_in("source", excluded_boards),
            "wrong_city": f"NOT {self._in_a_city()}",
            "blocked_employer": contains_any("lower(employer)", keywords),
        }
        return case_when(rejection_conditions, "kept")

    def _in_a_city(self) -> str:
        """Build the city predicate. It matches whole-token sequences, so Chester does not match Manchester."""
        cities = [
            normalized
            for city in self.cities
            if (normalized := normalize_place_name(city))
        ]
        if not cities or normalize_place_name(self.country) in cities:
            return "true"
        city_phrases = [
            f" {' '.join(tokens)} "
            for city in cities
            if (tokens := re.findall("[a-z0-9]+", city))
        ]
        location = regex_replace("concat(' ', lower(location), ' ')", "[^a-z0-9]+", " ")
        return f"coalesce({let('place', location, contains_any('place', city_phrases))}, false)"


def earliest_per_url(listings: DataFrame) -> DataFrame:
    return first_per_group(listings, ["job_url"], ["seq", "pos"])


def find_new_listings(listings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the earliest listing for each URL that has no exact match in ``jobs``."""
    return earliest_per_url(listings).join(
        jobs.select("job_url"), "job_url", "left_anti"
    )


def as_new_jobs(listings: DataFrame) -> DataFrame:
    """Convert listings to jobs by adding an ID, the ``discovered`` status and timestamps set to the fetch time."""
    fetched_at_iso = format_iso_timestamp("fetched_at")
    return with_columns(
        listings,
        id=JOB_ID,
        status="'discovered'",
        discovered_at=fetched_at_iso,
        updated_at=fetched_at_iso,
    )


def summarize_run_imports(
    records: DataFrame, listings: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count each collection run's records and listings, and how many listings an import creates or skips."""
    tagged = (
        select_columns(records, "run_id fetched_at", kind="'record'")
        .union(select_columns(listings, "run_id", fetched_at="NULL", kind="'offer'"))
        .union(
            select_columns(
                find_new_listings(listings, jobs),
                "run_id",
                fetched_at="NULL",
                kind="'job'",
            )
        )
    )
    aggregations = to_aliased_columns(
        started_at="min(fetched_at)",
        records="count_if(kind = 'record')",
        offered="count_if(kind = 'offer')",
        created="count_if(kind = 'job')",
    )
    return with_columns(
        tagged.groupBy("run_id").agg(*aggregations), skipped="offered - created"
    )


def apply_term_quotas(
    records: DataFrame,
    quotas: Mapping[str, int],
    max_age_hours: int,
    remote_only: bool = False,
) -> DataFrame:
    """Keep the first ``quotas[feed]`` fresh records per run and search term for the two searchable feeds.

    A ``general`` record is stale if it was posted before the UTC date of its fetch time minus ``max_age_hours``.
    Only that feed has a remote flag, so ``remote_only`` does not affect the other feed.
    """
    search_records = records.filter(is_in("feed", quotas))
    parsed = with_columns_no_pushdown(
        search_records,
        body=parse_payload(
            "payload", fields("redirect_url job_url date_posted is_remote")
        ),
    )
    if remote_only:
        parsed = parsed.filter(
            f"feed != 'general' OR {loose_boolean('body.is_remote')}"
        )
    posted_date = regex_extract(
        loose_text("body.date_posted"), r"^\d{4}-\d\d-\d\d\z", 0
    )
    cutoff_date = to_utc_date(
        f"(unix_seconds(fetched_at) - {int(max_age_hours) * 3600})"
    )
    candidates = select_columns(
        parsed.filter(
            f"(feed = 'general' AND try_cast({posted_date} AS DATE) < {cutoff_date}) IS NOT TRUE"
        ),
        "seq run_id feed search_term",
        job_url=loose_text("if(feed = 'adzuna', body.redirect_url, body.job_url)"),
    ).filter("job_url IS NOT NULL")
    ranked = top_per_group(
        candidates,
        ["run_id", "feed", "search_term"],
        ["seq"],
        max(quotas.values()),
        "term_rank",
    )
    return ranked.filter(f"term_rank <= {map_lookup('feed', quotas)}")


def parse_general_export(records: DataFrame) -> DataFrame:
    """Extract the main fields of parseable ``general`` records as typed columns, keeping duplicates and unknown sites."""
    text_fields = "site job_url title company description".split()
    numeric_fields = ["min_amount", "max_amount"]
    parsed = with_columns_no_pushdown(
        records.filter("feed = 'general'"),
        body=parse_payload("payload", dict.fromkeys(text_fields + numeric_fields, ANY)),
    )
    return select_columns(
        parsed.filter("body IS NOT NULL"),
        "seq",
        **{key: loose_text(f"body.{key}") for key in text_fields},
        **{key: loose_number(f"body.{key}") for key in numeric_fields},
    )


# Manual listing fields in validation order, mapped to (job column, maximum length).
_MANUAL_FIELDS = {
    "title": ("title", 500),
    "employer": ("employer", 500),
    "jobDescription": ("job_description", 40000),
    "jobUrl": ("job_url", 2000),
    "applicationLink": ("application_link", 2000),
    "location": ("location", 200),
    "salary": ("salary", 200),
}
_MANUAL_REQUIRED = ("title", "employer", "jobDescription")
_MANUAL_URLS = ("jobUrl", "applicationLink")


def parse_manual_listings(records: DataFrame) -> DataFrame:
    """Parse and validate manually entered listings, returning one row per record.

    ``error`` names the first invalid field and is null for valid records. ``given_url`` is the
    user-supplied URL. If there is none, ``job_url`` is a unique, generated ``manual://`` URL.
    """
    schema = fields(job=dict.fromkeys(_MANUAL_FIELDS, ANY))
    parsed = with_columns(
        with_columns_no_pushdown(
            records.filter("feed = 'manual'"),
            job=f"{parse_payload('payload', schema)}.job",
        ),
        **{
            column: trim_whitespace(as_string(f"job.{key}"))
            for key, (column, _) in _MANUAL_FIELDS.items()
        },
    )
    error_conditions = {"payload": "job IS NULL"}
    for key, (column, max_length) in _MANUAL_FIELDS.items():
        is_required = key in _MANUAL_REQUIRED
        has_valid_length = (
            f"length({column}) BETWEEN {int(is_required)} AND {max_length}"
        )
        is_valid = (
            f"{has_valid_length} AND {has_host(column)}"
            if key in _MANUAL_URLS
            else has_valid_length
        )
        error_conditions[key] = (
            f"({is_required} OR job.{key} IS NOT NULL) AND ({is_valid}) IS NOT TRUE"
        )
    return select_columns(
        parsed,
        "seq fetched_at payload title employer job_description application_link",
        error=case_when(error_conditions),
        pos="1",
        source="'manual'",
        given_url="coalesce(job_url, application_link)",
        job_url=f"coalesce(job_url, application_link, 'manual://' || {deterministic_uuid('run_id', 'seq')})",
        location=non_empty("location"),
        salary=non_empty("salary"),
    )

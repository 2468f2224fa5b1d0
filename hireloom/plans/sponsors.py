"""Store sponsor registers and match jobs to licensed sponsors."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import matches
from hireloom.functions.times import to_utc_date
from hireloom.operators import best_matches, job_lists
from hireloom.operators import sponsors as ops
from hireloom.operators.grouping import join_null_safe, with_row_number
from hireloom.session import materialize
from hireloom.sources import files
from hireloom.sources.registers import (
    REGISTER_FIELDS,
    parse_lines,
    parse_register_entries,
)
from hireloom.sources.store import Store
from hireloom.sources.tables import JOBS, SPONSOR_LINES, Table

log = logging.getLogger(__name__)

REGISTERS = Table(
    "sponsor_registers",
    """provider_id STRING, country_key STRING, updated_at TIMESTAMP, entries BIGINT,
    current_file STRING, previous_file STRING""",
    key=("provider_id",),
)
_REGISTER_FILE_TABLE = Table(
    "sponsor_register_files", ", ".join(f"{field} STRING" for field in REGISTER_FIELDS)
)
# Entries of the current register files, plus the country and line order, which the files omit.
REGISTER_ENTRIES = Table(
    "sponsor_register_entries",
    f"provider_id STRING, country_key STRING, line_id BIGINT, {_REGISTER_FILE_TABLE.ddl}",
)
# Match cache: the top sponsor matches per employer name, and the sponsor names already compared.
NAME_MATCHES = Table(
    "sponsor_name_matches",
    "name STRING, floor INT, matches ARRAY<STRUCT<score: INT, other: STRING>>",
    key=("name",),
)
COMPARED_SPONSORS = Table("sponsor_names_compared", "other STRING")
# Provider IDs that are safe to use verbatim in a file name.
_SAFE_NAME_PATTERN = r"^[a-z0-9-]{1,30}\z"


@dataclass(frozen=True)
class RefreshResult:
    """Providers ``rejected`` for an empty download, and ``expired_files`` older than a provider's latest two."""

    rejected: list[str]
    expired_files: list[str]

    @property
    def errors(self) -> list[str]:
        return [
            f"{provider_id}: the download lists no sponsor, so any earlier register stays"
            for provider_id in self.rejected
        ]


def refresh_registers(store: Store, lines: DataFrame) -> RefreshResult:
    """Write each provider's download as a dated, fully quoted CSV and make it the current register.

    Empty downloads are rejected, leaving the provider's existing register in place. The latest two files per
    provider are tracked; older files are reported so the storage retention policy can remove them.
    """
    output_dir = store.new_folder(_REGISTER_FILE_TABLE.name)
    parsed = materialize(parse_lines(lines))
    downloads = parsed.groupBy("provider_id").agg(
        *to_aliased_columns(
            country_key="min_by(country_key, line_id)",
            updated_at="max(downloaded_at)",
            entries="count_if(is_entry)",
        )
    )
    existing_registers = select_columns(
        store.read(REGISTERS),
        "provider_id",
        previous_file="current_file",
        expired="previous_file",
    )
    safe_name = f"if({matches('provider_id', _SAFE_NAME_PATTERN)}, provider_id, md5(provider_id))"
    named_downloads = with_columns(
        downloads,
        register=f"{safe_name} || '_' || {to_utc_date('unix_seconds(updated_at)')}",
    )
    providers = materialize(
        named_downloads.join(existing_registers, "provider_id", "left")
    )

    entries = parsed.filter("is_entry").join(
        select_columns(providers, "provider_id register"), "provider_id"
    )
    sorted_entries = entries.sortWithinPartitions("register", "line_id")
    files.write_csv(
        sorted_entries.select("register", *REGISTER_FIELDS), output_dir, "register"
    )
    accepted = with_columns(
        providers.filter("entries > 0"),
        current_file=f"{literal(f'{output_dir}/register=')} || register",
    )
    retained_entries = join_null_safe(
        store.read(REGISTER_ENTRIES),
        accepted.select("provider_id"),
        ["provider_id"],
        "left_anti",
    )
    effective_entries = retained_entries.unionByName(REGISTER_ENTRIES.conform(entries))
    store.commit(
        upsert={REGISTERS: accepted}, replace={REGISTER_ENTRIES: effective_entries}
    )

    outcomes = select_columns(providers, "provider_id entries expired").collect()
    result = RefreshResult(
        rejected=sorted(row.provider_id for row in outcomes if not row.entries),
        expired_files=sorted(
            row.expired for row in outcomes if row.entries and row.expired
        ),
    )
    for error in result.errors:
        log.warning("register %s", error)
    return result


def read_current_registers(store: Store) -> DataFrame:
    """Read the entries from each provider's current register file."""
    catalog = store.read(REGISTERS)
    paths = [row.current_file for row in catalog.select("current_file").collect()]
    if not paths:
        return _REGISTER_FILE_TABLE.empty(store.spark).selectExpr(
            "string(NULL) AS provider_id", "*"
        )
    entries = files.read_csv(store.spark, paths, _REGISTER_FILE_TABLE.ddl)
    with_register = with_columns(
        entries, register="element_at(split(_metadata.file_path, '/'), -2)"
    )
    providers = select_columns(
        catalog, "provider_id", register="substring_index(current_file, '/', -1)"
    )
    return (
        with_register.join(providers, "register")
        .select("provider_id", *REGISTER_FIELDS)
        .fillna("")
    )


def get_effective_entries(store: Store, country: str | None = None) -> DataFrame:
    """Return the stored register entries, falling back to the raw downloads before the first refresh."""
    if store.holds(REGISTER_ENTRIES):
        return ops.filter_by_country(store.read(REGISTER_ENTRIES), country)
    return parse_register_entries(
        ops.filter_by_country(store.read(SPONSOR_LINES), country)
    )


def get_licensed_sponsors(store: Store, country: str | None = None) -> DataFrame:
    """Return the sponsors from ``get_effective_entries``, deduplicated for matching."""
    return ops.deduplicate_sponsors(get_effective_entries(store, country))


def remembered_pairs(
    store: Store, names: DataFrame, others: DataFrame, min_score: int, needed: int = 1
) -> DataFrame:
    """Incrementally update the ``NAME_MATCHES`` cache and return each name's top ``needed`` matches, including ties.

    Cached names are compared only with added sponsors. Only new names and names that lost all cached matches are
    compared with the full register. If the register is unchanged and no names are new, nothing is compared or written.
    """
    top_k = max(needed, best_matches.KEPT_PER_NAME)
    cached_matches = store.read(NAME_MATCHES)
    is_first_run = not store.holds(COMPARED_SPONSORS)
    if not is_first_run:
        current = with_columns(others, is_listed="true")
        previous = with_columns(store.read(COMPARED_SPONSORS), was_listed="true")
        delta = materialize(
            current.join(previous, "other", "full").filter(
                "is_listed IS NULL OR was_listed IS NULL"
            )
        )
        if not delta.isEmpty():
            added, removed = (
                delta.filter(flag).select("other")
                for flag in ("is_listed", "was_listed")
            )
            updated_matches = best_matches.update_top_matches(
                cached_matches, added, removed, min_score, top_k
            )
            store.commit(
                upsert={NAME_MATCHES: updated_matches},
                replace={COMPARED_SPONSORS: others},
            )
            cached_matches = store.read(NAME_MATCHES)

    cache_misses = names.join(
        cached_matches.filter(best_matches.has_enough_matches(min_score, needed)),
        "name",
        "left_anti",
    )
    if is_first_run or not (cache_misses := materialize(cache_misses)).isEmpty():
        new_matches = best_matches.find_top_matches(
            cache_misses, others, min_score, top_k
        )
        store.commit(
            upsert={NAME_MATCHES: new_matches},
            replace={COMPARED_SPONSORS: others} if is_first_run else {},
        )
    requested_matches = (
        store.read(NAME_MATCHES)
        if is_first_run
        else store.read(NAME_MATCHES).join(names, "name", "left_semi")
    )
    return best_matches.explode_matches(requested_matches, needed).filter(
        f"score >= {min_score}"
    )


def match_sponsors(
    store: Store, min_score: int = 50, country: str | None = None
) -> DataFrame:
    """Compute each job's best sponsor score and matching names, and upsert only the jobs that changed.

    Returns each job's score, names and category before and after matching, with a ``changed`` flag.
    """
    match_exprs = {
        "score": "sponsor_match_score",
        "names": "sponsor_names",
        "category": ops.CATEGORY,
    }
    before, after = (
        {f"{name}_{suffix}": expr for name, expr in match_exprs.items()}
        for suffix in ("before", "after")
    )
    jobs = with_columns(store.read(JOBS), **before)
    sponsors = get_licensed_sponsors(store, country)
    matched = ops.with_sponsor_match(
        jobs, sponsors, min_score, partial(remembered_pairs, store)
    )
    is_unchanged = "score_before <=> score_after AND names_before <=> names_after"
    compared = with_columns(
        with_columns(matched, **after), changed=f"NOT ({is_unchanged})"
    )
    store.commit(upsert={JOBS: compared.filter("changed")})
    return compared.selectExpr("id AS job_id", *before, *after, "changed")


def rematch_sponsors(
    store: Store, lines: DataFrame, min_score: int = 50
) -> tuple[RefreshResult, DataFrame]:
    """Refresh the registers from a new download and rematch all jobs. An empty download preserves existing matches."""
    return refresh_registers(store, lines), match_sponsors(store, min_score)


def sponsor_register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloaded registers as canonical five-column CSV files and return their entries."""
    store = Store.sandbox(spark, data_dir)
    refresh_registers(store, SPONSOR_LINES.read(spark, data_dir))
    return read_current_registers(store)


def sponsor_match_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job's employer is a licensed visa sponsor, with the best score and matching names."""
    store = Store.sandbox(spark, data_dir)
    match_sponsors(store)
    matched = with_columns(store.read(JOBS), job_id="id")
    return select_columns(
        matched,
        "job_id employer sponsor_match_score sponsor_names",
        category=ops.CATEGORY,
    )


def sponsor_search(
    spark: SparkSession,
    data_dir: str,
    min_score: int = 50,
    limit: int = 10,
    country: str | None = None,
) -> DataFrame:
    """Find the most similar licensed sponsors for each employer by normalised company name.

    When run against a store, reuses cached matches from earlier runs.
    """
    store = Store.sandbox(spark, data_dir)
    find_pairs = partial(remembered_pairs, store, needed=limit)
    top_matches = ops.find_sponsor_matches(
        store.read(JOBS),
        get_licensed_sponsors(store, country),
        min_score,
        limit,
        find_pairs,
    )
    with_band = with_columns(top_matches, band=ops.SCORE_BAND)
    return select_columns(
        with_band, "employer provider_id organisation_name matched_name score band rank"
    )


def sponsor_match_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all near-identical employer and sponsor names by blocking on shared name segments."""
    sponsors = get_licensed_sponsors(Store.view(spark, data_dir))
    matched = ops.find_sponsor_matches(
        JOBS.read(spark, data_dir), sponsors, ops.POTENTIAL_MIN_SCORE
    )
    return select_columns(matched, "employer provider_id organisation_name score")


def sponsor_directory(
    spark: SparkSession, data_dir: str, country: str | None = "united kingdom"
) -> DataFrame:
    """Return the location, visa routes and ratings of each sponsor in a country."""
    return ops.build_directory(
        get_effective_entries(Store.view(spark, data_dir), country)
    )


def sponsor_register_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, rejected lines and freshness per sponsor register and overall."""
    return ops.summarize_registers(parse_lines(SPONSOR_LINES.read(spark, data_dir)))


def sponsored_shortlist(
    spark: SparkSession, data_dir: str, min_salary: float = 40000
) -> DataFrame:
    """Rank open jobs meeting ``min_salary`` at confirmed or potential sponsors by suitability within each category."""
    is_open = "status IN ('discovered', 'processing', 'ready') AND closed_at IS NULL"
    open_jobs = JOBS.read(spark, data_dir).filter(is_open)
    eligible_jobs = select_columns(
        job_lists.filter_by_salary(open_jobs, "at_least", min_salary),
        "id employer salary_max suitability_score",
    )
    sponsors = get_licensed_sponsors(Store.view(spark, data_dir))
    sponsored = ops.with_sponsor_match(
        eligible_jobs, sponsors, ops.POTENTIAL_MIN_SCORE
    ).filter("sponsor_match_score > 0")
    with_category = with_columns(sponsored, job_id="id", category=ops.CATEGORY)
    ranked = with_row_number(
        with_category, ["category"], [f"{job_lists.SCORE} DESC", "id"]
    )
    return select_columns(
        ranked,
        "job_id employer category sponsor_match_score salary_max suitability_score rank",
    )

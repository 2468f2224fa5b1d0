"""Collecting listings from the board feeds and importing them as jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.sql import with_columns, select_columns
from hireloom.operators import listings as ops
from hireloom.operators.grouping import with_row_number
from hireloom.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    ensure_parallelism,
)
from hireloom.sources import feeds as boards
from hireloom.sources import files
from hireloom.sources.feeds import BOARD_FEEDS, Feed
from hireloom.sources.partitions import read_pruned_by_keys
from hireloom.sources.store import Store
from hireloom.sources.tables import FEED_RECORDS, JOBS, Table

log = logging.getLogger(__name__)

REJECTED_LISTINGS = Table(
    "rejected_listings",
    "seq BIGINT, fetched_at TIMESTAMP, error STRING, payload STRING",
)

DEFAULT_TARGET = ops.TargetLocation(
    "UK", ("Norvenwick", "Port Averlin", "Chesmere"), ("recruit", "staffing")
)

_COMMON_COLUMNS = "job_url title employer location salary job_description"


@dataclass(frozen=True)
class CollectionResult:
    """Collected listings, plus unreadable record counts and failure messages by feed."""

    listings: DataFrame
    unreadable: dict[str, int]
    failures: dict[str, str] = field(default_factory=dict)

    @property
    def errors(self) -> list[str]:
        parse_errors = [
            f"{feed}: {count} unreadable records"
            for feed, count in self.unreadable.items()
        ]
        return parse_errors + [
            f"{feed}: {failure}" for feed, failure in self.failures.items()
        ]


def collect_listings(
    records: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS
) -> CollectionResult:
    """Normalize the records of all feeds in one pass. On error, retry without the failing feeds."""
    try:
        collection = _normalize_feeds(records, feeds)
    except (PySparkException, Py4JJavaError):
        failures = {
            feed.name: failure
            for feed in feeds
            if (failure := _get_feed_error(records, feed))
        }
        healthy_feeds = [feed for feed in feeds if feed.name not in failures]
        if not failures or not healthy_feeds:
            raise
        collection = replace(
            _normalize_feeds(records, healthy_feeds), failures=failures
        )
    for error in collection.errors:
        log.info("feed %s", error)
    return collection


def _normalize_feeds(records: DataFrame, feeds: Sequence[Feed]) -> CollectionResult:
    parsed = materialize(ops.parse_feeds(records, feeds))
    unreadable_counts = parsed.filter("is_unreadable").groupBy("feed").count().collect()
    return CollectionResult(
        ops.deduplicate_listings(parsed, feeds), dict(sorted(unreadable_counts))
    )


def _get_feed_error(records: DataFrame, feed: Feed) -> str | None:
    try:
        ops.normalize(records, [feed]).write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        return str(error).strip().partition("\n")[0]
    return None


@dataclass(frozen=True)
class ImportResult:
    """The inserted jobs, with counts of jobs created and listings skipped as duplicates."""

    new_jobs: DataFrame
    created: int
    skipped: int


def import_listings(store: Store, listings: DataFrame) -> ImportResult:
    """Append a job for each listing with a new URL. Existing jobs are never updated, so the import is idempotent."""
    new_jobs = materialize(
        ops.as_new_jobs(ops.find_new_listings(listings, store.read(JOBS)))
    )
    _, created_count, total_count = run_concurrently(
        store.spark,
        [lambda: store.commit(append={JOBS: new_jobs}), new_jobs.count, listings.count],
    )
    log.info(
        "import created %d jobs and skipped %d listings",
        created_count,
        total_count - created_count,
    )
    return ImportResult(new_jobs, created_count, total_count - created_count)


def import_manual_listings(store: Store, records: DataFrame) -> DataFrame:
    """Append new, valid manual listings as jobs and quarantine invalid ones with their validation error.

    Returns each record with its ``result``: created, existing or invalid.
    """
    parsed = materialize(ops.parse_manual_listings(records))
    valid = parsed.filter("error IS NULL")
    new_listings = ops.find_new_listings(
        valid, read_pruned_by_keys(store, JOBS, valid, job_url="job_url")
    )
    new_jobs = materialize(ops.as_new_jobs(new_listings))
    rejected = parsed.filter("error IS NOT NULL").join(
        store.read(REJECTED_LISTINGS), "seq", "left_anti"
    )
    store.commit(append={JOBS: new_jobs, REJECTED_LISTINGS: rejected})
    results = parsed.join(
        select_columns(new_jobs, "seq", result="'created'"), "seq", "left"
    )
    return with_columns(
        results, result="coalesce(result, if(error IS NULL, 'existing', 'invalid'))"
    )


def _read_feed_records(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = BOARD_FEEDS
) -> DataFrame:
    return ensure_parallelism(
        FEED_RECORDS.read(spark, data_dir).filter(
            F.col("feed").isin([feed.name for feed in feeds])
        )
    )


def _load_listings(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return ops.normalize(_read_feed_records(spark, data_dir, feeds), feeds)


def feed_general_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the untyped general-board feed, coercing types and deduplicating within each run."""
    listings = _load_listings(spark, data_dir, boards.GENERAL)
    return select_columns(
        listings,
        "seq run_id source source_job_id",
        _COMMON_COLUMNS,
        "job_type application_link is_remote skills",
    )


def feed_adzuna_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the nested Adzuna feed, deduplicating by source job ID with URL as the fallback."""
    listings = _load_listings(spark, data_dir, boards.ADZUNA)
    return select_columns(
        listings,
        "seq run_id source source_job_id",
        _COMMON_COLUMNS,
        "job_type date_posted",
    )


def feed_hiringcafe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode HiringCafe result pages into listings; ``pos`` is the position on the page."""
    listings = _load_listings(spark, data_dir, boards.HIRING_CAFE)
    return select_columns(
        listings, "seq pos run_id source source_job_id", _COMMON_COLUMNS, "job_type"
    )


def feed_ukvisa_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the UK visa board's listings to a JSON dataset and read them back."""
    listings = _load_listings(spark, data_dir, boards.UK_VISA)
    dataset = select_columns(
        listings, "seq run_id source source_job_id", _COMMON_COLUMNS, "job_type"
    )
    output_dir = new_scratch_path(spark, "visa-listings")
    files.write_json_dataset(dataset, output_dir)
    return files.read_json_dataset(spark, output_dir, dataset.schema, skip_damaged=True)


def feed_startup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the startup board, inferring the job type and remote flag."""
    listings = _load_listings(spark, data_dir, boards.STARTUP)
    return select_columns(
        listings,
        "seq run_id source",
        _COMMON_COLUMNS,
        "job_type application_link is_remote",
    )


def feed_gradcracker_listings(
    spark: SparkSession, data_dir: str, crawl_dir: str | None = None
) -> DataFrame:
    """Load Gradcracker listings from the feed records, or from the crawler's JSON files in ``crawl_dir`` if given."""
    if crawl_dir is None:
        records = _read_feed_records(spark, data_dir, [boards.GRADCRACKER])
    else:
        records = files.read_record_files(
            spark, crawl_dir, boards.GRADCRACKER.name, run_id=crawl_dir
        )
    listings = ops.normalize(records, [boards.GRADCRACKER])
    return select_columns(
        listings,
        "seq run_id source",
        _COMMON_COLUMNS,
        "deadline application_link disciplines",
    )


def feed_korean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the combined feed of nine Korean boards."""
    listings = _load_listings(spark, data_dir, boards.KOREAN)
    return select_columns(
        listings,
        "seq run_id source source_job_id",
        _COMMON_COLUMNS,
        "job_type deadline skills is_remote",
    )


def feed_korean_api_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the Wanted and Jumpit API feeds, building URLs from IDs and flattening lists."""
    listings = _load_listings(spark, data_dir, boards.WANTED, boards.JUMPIT)
    return select_columns(
        listings,
        "seq run_id source source_job_id job_url title employer location job_type deadline skills",
    )


def feed_saramin_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the nested Saramin API feed, with posting dates in UTC."""
    return select_columns(
        _load_listings(spark, data_dir, boards.SARAMIN),
        "seq run_id source source_job_id job_url title employer location salary job_type deadline date_posted",
    )


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listings of all board feeds into a common schema."""
    listings = collect_listings(_read_feed_records(spark, data_dir)).listings
    return select_columns(
        listings,
        "seq pos run_id feed source source_job_id",
        _COMMON_COLUMNS,
        "job_type",
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable records and invalid items per run and feed to detect schema drift."""
    return ops.compute_feed_health(_read_feed_records(spark, data_dir))


def listing_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the listings of all feeds and return the jobs table; ``is_new`` flags the inserted jobs."""
    store = Store.sandbox(spark, data_dir)
    new_jobs = import_listings(
        store, collect_listings(_read_feed_records(spark, data_dir)).listings
    ).new_jobs
    jobs = store.read(JOBS).join(
        select_columns(new_jobs, "id", is_new="true"), "id", "left"
    )
    return select_columns(
        jobs,
        "job_url id source title employer location salary status",
        is_new="is_new IS NOT NULL",
    )


def manual_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import result of each manual listing: created, existing, or invalid with its validation error."""
    results = import_manual_listings(
        Store.sandbox(spark, data_dir), FEED_RECORDS.read(spark, data_dir)
    )
    listing_exprs = {
        column: f"if(error IS NULL, {column}, NULL)"
        for column in ("title", "employer", "given_url")
    }
    return select_columns(results, "seq result error", **listing_exprs)


def import_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings received, created and skipped per collection run; ``recency`` 1 is the latest run."""
    listings = materialize(
        select_columns(
            ops.normalize(_read_feed_records(spark, data_dir)), "job_url run_id seq pos"
        )
    )
    runs = ops.summarize_run_imports(
        FEED_RECORDS.read(spark, data_dir), listings, JOBS.read(spark, data_dir)
    )
    return with_row_number(runs, [], ["started_at DESC", "run_id"], "recency")


def feed_term_cap(
    spark: SparkSession,
    data_dir: str,
    max_age_hours: int = 72,
    remote_only: bool = False,
) -> DataFrame:
    """Filter raw records by maximum age and apply the quota for each search term."""
    records = _read_feed_records(spark, data_dir, [boards.ADZUNA, boards.GENERAL])
    return ops.apply_term_quotas(
        records, {"adzuna": 50, "general": 200}, max_age_hours, remote_only
    )


def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the general-board records as CSV and JSON, then read both back and return their union."""
    export_df = materialize(
        ops.parse_general_export(_read_feed_records(spark, data_dir, [boards.GENERAL]))
    )
    csv_dir = new_scratch_path(spark, "export-csv")
    json_dir = new_scratch_path(spark, "export-json")
    run_concurrently(
        spark,
        [
            lambda: files.write_csv(export_df, csv_dir),
            lambda: files.write_json_dataset(export_df, json_dir),
        ],
    )
    csv_df = with_columns(
        files.read_csv(spark, csv_dir, export_df.schema), file_format="'csv'"
    )
    json_df = with_columns(
        files.read_json_dataset(spark, json_dir, export_df.schema), file_format="'json'"
    )
    return csv_df.unionByName(json_df).selectExpr(
        "seq", "file_format", "* EXCEPT (seq, file_format)"
    )


def listing_target_filter(
    spark: SparkSession, data_dir: str, target: ops.TargetLocation = DEFAULT_TARGET
) -> DataFrame:
    """Check each job against the target's country, cities and employer blocklist, reporting any exclusion reason."""
    return select_columns(
        JOBS.read(spark, data_dir), job_id="id", verdict=target.verdict()
    )

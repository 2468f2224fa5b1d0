"""Extraction of listings and job descriptions from crawled HTML pages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.operators import drafts, listings, pages
from hireloom.session import materialize, new_scratch_path
from hireloom.sources import files
from hireloom.sources.store import Store
from hireloom.sources.tables import CRAWL_PAGES, JOBS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlImportResult:
    """All cards with their import ``result`` and candidate job columns, plus created and skipped counts per board."""

    cards: DataFrame
    created: dict[str, int]
    skipped: dict[str, int]


def import_crawl(store: Store, crawl_pages: DataFrame) -> CrawlImportResult:
    """Append a job for each new card on the result pages of the seven crawled boards.

    Failed and malformed pages yield no cards. Existing jobs are never updated, so the import is idempotent.
    """
    graduate_cards = with_columns(
        pages.graduate_listings(crawl_pages), source="'gradcracker'"
    )
    cards = pages.extract_result_cards(crawl_pages).unionByName(
        graduate_cards, allowMissingColumns=True
    )
    timestamped_cards = cards.join(
        crawl_pages.filter("kind = 'list'").select("page_id", "fetched_at"), "page_id"
    )
    results = materialize(
        listings.as_new_jobs(
            pages.with_import_result(timestamped_cards, store.read(JOBS))
        )
    )
    store.commit(append={JOBS: results.filter("result = 'created'")})

    count_exprs = to_aliased_columns(
        created="count_if(result = 'created')", skipped="count_if(result != 'created')"
    )
    counts = sorted(results.groupBy("source").agg(*count_exprs).collect())
    for board_counts in counts:
        log.info("%s: created %d jobs and skipped %d cards", *board_counts)
    return CrawlImportResult(
        results,
        {row.source: row.created for row in counts},
        {row.source: row.skipped for row in counts},
    )


def backfill_job_descriptions(store: Store) -> None:
    """Backfill missing or stub descriptions in the jobs table with text from the crawled job pages."""
    store.commit(
        upsert={
            JOBS: pages.refill_descriptions(
                store.read(JOBS), store.read(CRAWL_PAGES)
            ).filter("refilled")
        }
    )


def result_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing cards from the crawled result pages of six boards, each with its own markup."""
    return pages.extract_result_cards(CRAWL_PAGES.read(spark, data_dir))


def graduate_board_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graduate board's cards and descriptions to a JSON dataset and read them back."""
    listings = pages.graduate_listings(CRAWL_PAGES.read(spark, data_dir))
    output_dir = new_scratch_path(spark, "graduate-listings")
    files.write_json_dataset(listings, output_dir)
    return files.read_json_dataset(spark, output_dir, listings.schema)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job pages linked from the graduate board, flagging those already stored as jobs."""
    return pages.build_crawl_frontier(
        pages.extract_graduate_cards(CRAWL_PAGES.read(spark, data_dir)),
        JOBS.read(spark, data_dir),
    )


def crawl_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the crawled cards and return each with its skip reason or the job created from it."""
    cards = import_crawl(
        Store.sandbox(spark, data_dir), CRAWL_PAGES.read(spark, data_dir)
    ).cards
    job_columns = (
        "job_id status title employer location salary deadline job_description".split()
    )
    job_exprs = {
        column: f"if(result = 'created', {column}, NULL)" for column in job_columns
    }
    return select_columns(
        with_columns(cards, job_id="id"),
        "page_id pos source job_url result",
        **job_exprs,
    )


def description_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with missing or stub descriptions, backfilled from the crawled job page where available."""
    backfilled = pages.refill_descriptions(
        JOBS.read(spark, data_dir), CRAWL_PAGES.read(spark, data_dir)
    )
    return backfilled.selectExpr(
        "id AS job_id", "page_id", "refilled", "job_description"
    )


def page_content_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metadata and main content of each crawled job page."""
    contents = pages.extract_page_contents(CRAWL_PAGES.read(spark, data_dir))
    return select_columns(
        contents,
        "page_id page_title meta_description og_title og_description og_site content",
    )


def page_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each crawled job page as a single string of labelled metadata followed by the content."""
    return select_columns(
        pages.extract_page_contents(CRAWL_PAGES.read(spark, data_dir)),
        "page_id url labelled_text",
    )


def listing_draft_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the title, employer, location, salary and other listing fields from each crawled job page."""
    crawl_pages = CRAWL_PAGES.read(spark, data_dir)
    cards = pages.extract_graduate_cards(crawl_pages).unionByName(
        pages.extract_result_cards(crawl_pages), allowMissingColumns=True
    )
    return drafts.fill_missing_from_cards(
        drafts.draft_listings(pages.extract_page_lines(crawl_pages)), cards
    )

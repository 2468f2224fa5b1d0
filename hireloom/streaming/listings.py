"""Streaming import of listings, deduplicated using Spark's state store.

There are two stateful operators: an aggregation finds the first listing for each deduplication key within a run, and
streaming deduplication emits each URL once. State holds only keys, and each micro-batch looks up only its own, so its
cost does not grow with the jobs table.

Existing jobs are added to the state through *URL exports*: folders of URLs that the stream reads as a second source.
The first export contains all stored URLs; later ones contain those added by other writers. Until the stream has
processed an export's ``receipt`` (acknowledgement) row, new listings are also checked directly against its folder.
Keys are never evicted from state, so the few URLs in a batch that match purged jobs are looked up in the tables instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.operators import listings
from hireloom.plans.jobs import PURGED_URLS
from hireloom.session import materialize, ensure_parallelism, use_disk_state
from hireloom.sources.feeds import BOARD_FEEDS, Feed
from hireloom.sources.layout import Layout
from hireloom.sources.partitions import get_folders_added_since
from hireloom.sources.store import Store
from hireloom.sources.tables import FEED_RECORDS, JOBS, Table
from hireloom.streaming.runner import create_store_writer, replay

JOB_ORIGINS = Table(
    "job_origins", "id STRING, seq BIGINT, pos INT", layout=Layout(("id",))
)

_URL_EXPORT_TABLE = Table("stored_urls", "role STRING, key STRING")
# Mark that tracks the last store version whose URLs were exported, and any unacknowledged exports.
_URL_EXPORT_PROGRESS_KEY = "stream listings hand-overs"


def listing_writer(
    store: Store, records: DataFrame, feeds: Sequence[Feed] = BOARD_FEEDS
) -> DataStreamWriter:
    """Insert a job for each URL in ``records`` that is neither already stored nor previously inserted by this stream.

    A feed mapping failure stops the stream, because skipping the feed would permanently lose its records.
    """
    spark = store.spark
    use_disk_state(spark)
    snapshot = store.reopened()
    initial_progress = snapshot.mark(_URL_EXPORT_PROGRESS_KEY) or {
        "version": snapshot.version,
        "under_way": _export_stored_urls(snapshot, since=None),
    }

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        batch, progress = (
            materialize(batch),
            batch_store.mark(_URL_EXPORT_PROGRESS_KEY) or initial_progress,
        )
        pending_exports = [
            *progress["under_way"],
            *_export_stored_urls(batch_store, since=progress["version"]),
        ]
        acked_exports = (
            {row.key for row in batch.filter("role = 'receipt'").collect()}
            if pending_exports
            else set()
        )
        unacked_exports = [
            folder for folder in pending_exports if folder not in acked_exports
        ]

        stored_urls = select_columns(
            _URL_EXPORT_TABLE.scan(spark, pending_exports).filter("role = 'url'"),
            job_url="key",
        )
        new_urls = select_columns(batch.filter("role = 'url'"), job_url="key").join(
            stored_urls, "job_url", "left_anti"
        )
        insertable_keys = _filter_insertable_listings(
            batch_store,
            select_columns(batch.filter("role = 'first'"), "seq pos job_url"),
            new_urls,
        )
        source_records = ensure_parallelism(batch.filter("role IS NULL")).join(
            insertable_keys, "seq", "left_semi"
        )
        candidates = listings.parse_feeds(source_records, feeds).join(
            insertable_keys, ["seq", "pos"], "left_semi"
        )
        new_jobs = materialize(
            listings.as_new_jobs(listings.earliest_per_url(candidates))
        )
        batch_store.set_mark(
            _URL_EXPORT_PROGRESS_KEY,
            {"version": batch_store.version, "under_way": unacked_exports},
        )
        batch_store.commit(append={JOBS: new_jobs, JOB_ORIGINS: new_jobs})
        # These URLs are already in state, so skip exporting them. If this mark is lost, they are harmlessly exported anyway.
        batch_store.set_mark(
            _URL_EXPORT_PROGRESS_KEY,
            {"version": batch_store.version, "under_way": unacked_exports},
        )
        batch_store.commit()

    exported_urls = spark.readStream.schema(_URL_EXPORT_TABLE.ddl).parquet(
        f"{_url_export_folder(store)}/*"
    )
    deduplicated = _deduplicate_stream(records, exported_urls, feeds)
    return create_store_writer(
        store,
        "listings",
        records.unionByName(deduplicated, allowMissingColumns=True),
        process_batch,
        "update",
    )


def _deduplicate_stream(
    records: DataFrame, exported_urls: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Emit each deduplication key's ``first`` listing, its ``url`` and each export ``receipt`` once, tagged by ``role``."""
    keyed = listings.with_dedup_key(
        listings.parse_feeds(records, feeds), feeds, otherwise="'url ' || job_url"
    )
    first_listings = (
        keyed.groupBy(*listings.DEDUP_KEY)
        .agg(*to_aliased_columns(first="min(struct(seq, pos, job_url))"))
        .select("first.*")
    )
    tagged_keys = first_listings.selectExpr(
        "*",
        "stack(2, 'first', concat_ws(':', seq, pos), 'url', job_url) AS (role, key)",
    )
    deduplicated = tagged_keys.unionByName(
        exported_urls, allowMissingColumns=True
    ).dropDuplicates(["role", "key"])
    return deduplicated.filter("pos IS NOT NULL OR role = 'receipt'")


def _filter_insertable_listings(
    store: Store, first_listings: DataFrame, new_urls: DataFrame
) -> DataFrame:
    """Keep listings whose URL is new or, if purged, has neither been re-added nor previously inserted by this stream."""
    if store.holds(PURGED_URLS):
        purged = materialize(
            with_columns(
                store.read_matching(PURGED_URLS, first_listings, ["job_url"]),
                id=listings.JOB_ID,
            )
        )
        externally_inserted = materialize(
            purged.join(
                store.read_matching(JOB_ORIGINS, purged, ["id"]), "id", "left_anti"
            )
        )
        reinsertable = externally_inserted.join(
            store.read_matching(JOBS, externally_inserted, ["job_url"]),
            "job_url",
            "left_anti",
        )
        new_urls = new_urls.join(purged, "job_url", "left_anti").union(
            reinsertable.select("job_url")
        )
    return first_listings.join(new_urls, "job_url", "left_semi")


def _export_stored_urls(store: Store, since: int | None) -> list[str]:
    """Export URLs stored after version ``since`` (or all URLs) and return a list with the export folder, if any."""
    location = get_folders_added_since(store, JOBS, since) or store.location(JOBS)
    if not any(location.values()):
        return []
    folder = f"{_url_export_folder(store)}/{uuid.uuid4().hex}"
    urls = select_columns(
        JOBS.scan(store.spark, [*location["folders"], *location["updates"]]),
        role="'url'",
        key="job_url",
    )
    urls.union(store.spark.sql(f"SELECT 'receipt', {literal(folder)}")).write.parquet(
        folder
    )
    return [folder]


def _url_export_folder(store: Store) -> str:
    return f"{store.root}/streams/listings-urls"


def stream_listing_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed records and return the inserted jobs, each with a reference to its source record."""
    store = replay(FEED_RECORDS, listing_writer, spark, data_dir)
    inserted = store.read(JOBS).join(store.read(JOB_ORIGINS), "id")
    return select_columns(
        inserted, "job_url seq pos source title employer location salary"
    )

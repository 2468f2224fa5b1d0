"""Click ingestion and reporting for resume links."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import select_columns
from hireloom.operators import clicks as ops
from hireloom.operators import funnel
from hireloom.operators.clicks import ClickFilter
from hireloom.session import ensure_parallelism
from hireloom.sources.layout import Layout, build_day_range_filter
from hireloom.sources.store import Store
from hireloom.sources.tables import JOBS, LINK_HITS, STAGE_EVENTS, TRACER_LINKS, Table

CLICKS = Table(
    "clicks",
    """link_id STRING, job_id STRING, clicked_at BIGINT, request_id STRING, is_likely_bot BOOLEAN,
    device_type STRING, ua_family STRING, os_family STRING, referrer_host STRING, ip_hash STRING,
    fingerprint STRING""",
    layout=Layout(day_of="clicked_at"),
)

DEFAULT_STATS_FILTER = ClickFilter(
    start=int(datetime(2025, 2, 1, tzinfo=UTC).timestamp()),
    end=int(datetime(2025, 6, 15, 23, 59, 59, tzinfo=UTC).timestamp()),
)


def ingest_clicks(
    store: Store,
    hits: DataFrame,
    batch_id: str | None = None,
    as_links_stood: bool = False,
) -> None:
    """Append a batch of hits to the click table, which is partitioned by UTC day.

    Hits have no key to deduplicate on, so either submit each batch once or pass a ``batch_id`` for an idempotent load.
    """
    if batch_id is not None:
        if store.mark(f"click load {batch_id}"):
            return
        store.set_mark(f"click load {batch_id}", True)
    store.commit(
        append={
            CLICKS: ops.resolve_clicks(
                ensure_parallelism(hits), store.read(TRACER_LINKS), as_links_stood
            )
        }
    )


def _load_clicks(
    spark: SparkSession, data_dir: str, only: ClickFilter = ClickFilter()
) -> DataFrame:
    """Read filtered clicks from the click table, falling back to resolving raw hits if it does not exist."""
    store = Store.view(spark, data_dir)
    if store.holds(CLICKS):
        return only.apply(
            store.read(CLICKS, build_day_range_filter(spark, only.start, only.end))
        )
    return only.apply(
        ops.resolve_clicks(
            ensure_parallelism(store.read(LINK_HITS), "token"), store.read(TRACER_LINKS)
        )
    )


def click_history(
    spark: SparkSession,
    data_dir: str,
    only: ClickFilter = ClickFilter(),
    include_bots: bool = True,
) -> DataFrame:
    """Return daily click counts per link from the click table, including the history of deactivated links.

    If the table does not exist yet, backfill it from the raw hits using each link's state at the time of the hit.
    """
    store = Store.sandbox(spark, data_dir)
    if not store.holds(CLICKS):
        ingest_clicks(store, store.read(LINK_HITS), as_links_stood=True)
    clicks = _load_clicks(spark, store.root, only).filter(
        "true" if include_bots else "NOT is_likely_bot"
    )
    return ops.count_daily_link_clicks(
        clicks, store.read(TRACER_LINKS), store.read(JOBS)
    )


def click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw short-link hits and return the anonymized clicks with their bot flag and visitor fingerprint."""
    store = Store.sandbox(spark, data_dir, without=[CLICKS])
    ingest_clicks(store, store.read(LINK_HITS))
    return select_columns(
        store.read(CLICKS),
        "link_id job_id clicked_at request_id is_likely_bot ip_hash fingerprint",
    )


def click_report(
    spark: SparkSession,
    data_dir: str,
    only: ClickFilter = ClickFilter(),
    limit: int = 20,
) -> DataFrame:
    """Report click totals, the daily time series and the top jobs and links, with and without bots."""
    return ops.build_click_report(
        _load_clicks(spark, data_dir, only), JOBS.read(spark, data_dir), limit
    )


def click_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by device, browser, operating system and referrer host."""
    return ops.count_clicks_by_audience(_load_clicks(spark, data_dir))


def click_link_stats(
    spark: SparkSession, data_dir: str, only: ClickFilter = DEFAULT_STATS_FILTER
) -> DataFrame:
    """Return per-link click statistics for a period, ranked within each job and including links with no clicks."""
    clicks = _load_clicks(spark, data_dir, only)
    return ops.rank_link_activity(TRACER_LINKS.read(spark, data_dir), clicks)


def click_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate link activity for each job that has links."""
    links = ops.with_link_activity(
        TRACER_LINKS.read(spark, data_dir), _load_clicks(spark, data_dir)
    )
    return ops.sum_activity_by_job(links, JOBS.read(spark, data_dir))


def unique_opens_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique opens per job, per day and overall, excluding likely bots."""
    return ops.estimate_unique_opens(
        _load_clicks(spark, data_dir).filter("NOT is_likely_bot")
    )


def response_by_click_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute application response rates, bucketed by the number of non-bot clicks on their resume links."""
    applications = funnel.applications(
        JOBS.read(spark, data_dir), STAGE_EVENTS.read(spark, data_dir)
    )
    return funnel.response_by_clicks(applications, _load_clicks(spark, data_dir))

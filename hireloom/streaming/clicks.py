"""Streaming ingestion and aggregation of clicks on resume links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.operators import clicks as ops
from hireloom.plans.clicks import CLICKS
from hireloom.session import ensure_parallelism
from hireloom.sources.partitions import read_pruned_by_keys
from hireloom.sources.store import Store
from hireloom.sources.tables import LINK_HITS, TRACER_LINKS, Table
from hireloom.streaming.runner import create_store_writer, replay

DAILY_CLICKS = Table(
    "daily_clicks",
    "day DATE, click_count BIGINT, bot_clicks BIGINT, human_clicks BIGINT, unique_opens BIGINT, visitors BINARY",
)


def _resolve_hits(
    store: Store, batch: DataFrame, as_links_stood: bool = False
) -> DataFrame:
    return ops.resolve_clicks(
        ensure_parallelism(batch),
        read_pruned_by_keys(store, TRACER_LINKS, batch, token="token"),
        as_links_stood,
    )


def click_writer(
    store: Store, hits: DataFrame, as_links_stood: bool = False
) -> DataStreamWriter:
    """Append hits to the click table. Links are looked up per micro-batch, so new links resolve immediately.

    With ``as_links_stood``, hits that occurred before their link was deactivated still count, as backfills require.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        batch_store.commit(
            append={CLICKS: _resolve_hits(batch_store, batch, as_links_stood)}
        )

    return create_store_writer(store, "clicks", hits, process_batch)


def daily_clicks_writer(store: Store, hits: DataFrame) -> DataStreamWriter:
    """Incrementally update the daily click table.

    The table itself holds the state: a few counters and one sketch per day. There is no watermark, because a hit
    counts toward its event date no matter how late it arrives. Joining per micro-batch picks up new links and lets
    adaptive query execution, which is unavailable in stateful queries, handle skew from very popular links.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        clicks = _resolve_hits(batch_store, batch)
        batch_store.commit(
            replace={
                DAILY_CLICKS: ops.add_to_daily_totals(
                    batch_store.read(DAILY_CLICKS), clicks
                )
            }
        )

    return create_store_writer(store, "daily-clicks", hits, process_batch)


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all short-link hits and return the resulting click table."""
    return replay(LINK_HITS, click_writer, spark, data_dir, [CLICKS]).read(CLICKS)


def stream_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all hits and return daily click counts and estimated unique opens."""
    return (
        replay(LINK_HITS, daily_clicks_writer, spark, data_dir, [DAILY_CLICKS])
        .read(DAILY_CLICKS)
        .drop("visitors")
    )

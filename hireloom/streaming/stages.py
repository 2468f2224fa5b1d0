"""Update applications from a stream of stage requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.plans.stages import track_stages, get_tracked_applications
from hireloom.sources.store import Store
from hireloom.sources.tables import APP_LOG
from hireloom.streaming.runner import create_store_writer, replay


def stage_writer(
    store: Store, log: DataFrame, log_events: bool = True
) -> DataStreamWriter:
    """Apply stage requests as they arrive. The batch job's ledger deduplicates redeliveries across micro-batches.

    Each micro-batch reads only the buckets and row groups of the jobs and stage log that contain its applications.
    """
    requests = log.filter("kind = 'request' AND name = 'stage_log'")
    return create_store_writer(
        store, "stages", requests, partial(track_stages, log_events=log_events)
    )


def stream_stage_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every application after streaming its stage requests."""
    return get_tracked_applications(
        replay(APP_LOG, partial(stage_writer, log_events=False), spark, data_dir)
    )

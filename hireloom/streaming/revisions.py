"""Revision tokens that tell clients when to reload a job list, computed incrementally from changed jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.functions.sql import with_columns, select_columns
from hireloom.operators import job_lists
from hireloom.operators import revisions as ops
from hireloom.operators.grouping import join_null_safe
from hireloom.session import materialize
from hireloom.sources.layout import Layout
from hireloom.sources.manifest import Location, manifest_glob
from hireloom.sources.partitions import get_folders_added_since
from hireloom.sources.store import Store
from hireloom.sources.tables import JOBS, Table
from hireloom.streaming.runner import create_store_writer, replay

_REVISION_SCHEMA = (
    "status_filter STRING, total BIGINT, latest_updated_at STRING, revision STRING"
)
REVISIONS = Table("job_revisions", _REVISION_SCHEMA)
REVISION_CHANGES = Table("job_revision_changes", _REVISION_SCHEMA)
# The status and timestamp last counted for each job, needed to retract its contribution when it changes.
COUNTED_JOBS = Table(
    "counted_jobs",
    "id STRING, status STRING, updated_at STRING",
    ("id",),
    layout=Layout(("id",)),
)
STATUS_TIME_COUNTS = Table(
    "job_status_times", "status STRING, updated_at STRING, is_rest BOOLEAN, jobs BIGINT"
)
# Mark that tracks the last store version included in the job counts.
_PROCESSED_VERSION_KEY = "stream revisions knows version"

# The status filter for each job list; an empty filter matches all statuses.
type Lists = Sequence[Sequence[str]]
WATCHED_LISTS = ((), ("applied", "in_progress"), ("processing", "ready"))


def revision_writer(
    store: Store, jobs: DataFrame, lists: Lists = WATCHED_LISTS
) -> DataStreamWriter:
    """Maintain a revision token per job list, and append a change event only when a token changes.

    Tokens reflect the store's jobs table. They are refreshed when rows arrive in ``jobs``, the stream of the table's
    input files, and after every commit that changes the table. A full scan is needed only on the first run and after
    an operation that rewrites the whole table, such as a purge.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        new_folders = get_folders_added_since(
            batch_store, JOBS, batch_store.mark(_PROCESSED_VERSION_KEY)
        )
        batch_store.set_mark(_PROCESSED_VERSION_KEY, batch_store.version)
        if new_folders is None:
            _recompute_revisions(batch_store, lists)
        elif not (
            changed_jobs := _read_changed_jobs(
                batch_store, new_folders, batch.filter("is_job")
            )
        ).isEmpty():
            _update_revisions(batch_store, materialize(changed_jobs), lists)

    commits = select_columns(
        store.spark.readStream.text(manifest_glob(store.root)), is_job="false"
    )
    trigger_events = with_columns(
        COUNTED_JOBS.conform(jobs), is_job="true"
    ).unionByName(commits, allowMissingColumns=True)
    return create_store_writer(store, "revisions", trigger_events, process_batch)


def _read_changed_jobs(
    store: Store, new_folders: Location, incoming: DataFrame
) -> DataFrame:
    """Read the current state of newly written or incoming jobs without scanning the table's older base folders."""
    spark = store.spark
    location = store.location(JOBS)
    added = COUNTED_JOBS.scan(spark, new_folders["folders"])
    if JOBS.path(store.data_dir) in location["folders"]:
        added = added.union(COUNTED_JOBS.conform(incoming))
    # An added row may be an old row rewritten by compaction, or may have been updated before the stream read it.
    earlier_updates = [
        folder for folder in location["updates"] if folder not in new_folders["updates"]
    ]
    layers = [added]
    if earlier_updates:
        layers.append(
            COUNTED_JOBS.scan(
                spark, [], earlier_updates, COUNTED_JOBS.layout.matching(added, ["id"])
            )
        )
    return COUNTED_JOBS.overlay(
        [*layers, COUNTED_JOBS.scan(spark, [], new_folders["updates"])]
    )


def _recompute_revisions(store: Store, lists: Lists) -> None:
    n_buckets = JOBS.layout.buckets_for(store.spark, store.location(JOBS)["folders"])
    store.stage(
        COUNTED_JOBS, COUNTED_JOBS.write(store.read(JOBS), store.root, n_buckets)
    )
    _commit_revisions(store, _count_status_times(store.read(COUNTED_JOBS)), lists)


def _update_revisions(store: Store, changed_jobs: DataFrame, lists: Lists) -> None:
    previous_jobs = store.read_matching(COUNTED_JOBS, changed_jobs, ["id"])
    status_time_counts = ops.apply_job_changes(
        store.read(STATUS_TIME_COUNTS), previous_jobs, changed_jobs
    )
    if not (
        exhausted_statuses := ops.find_exhausted_statuses(status_time_counts)
    ).isEmpty():
        current_jobs = COUNTED_JOBS.overlay([store.read(COUNTED_JOBS), changed_jobs])
        recomputed_counts = _count_status_times(
            join_null_safe(current_jobs, exhausted_statuses, ["status"], "left_semi")
        )
        status_time_counts = join_null_safe(
            status_time_counts, exhausted_statuses, ["status"], "left_anti"
        ).union(recomputed_counts)
    _commit_revisions(store, status_time_counts, lists, changed_jobs)


def _count_status_times(jobs: DataFrame) -> DataFrame:
    return ops.apply_job_changes(
        STATUS_TIME_COUNTS.empty(jobs.sparkSession), jobs.limit(0), jobs
    )


def _commit_revisions(
    store: Store,
    status_time_counts: DataFrame,
    lists: Lists,
    changed_jobs: DataFrame | None = None,
) -> None:
    store.stage(
        STATUS_TIME_COUNTS, STATUS_TIME_COUNTS.write(status_time_counts, store.root)
    )
    tokens = job_lists.revisions(
        ops.aggregate_status_totals(store.read(STATUS_TIME_COUNTS)), lists
    )
    store.commit(
        replace={REVISIONS: tokens},
        append={
            REVISION_CHANGES: tokens.join(
                store.read(REVISIONS), "revision", "left_anti"
            )
        },
        upsert={} if changed_jobs is None else {COUNTED_JOBS: changed_jobs},
    )


def stream_jobs_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all jobs and return the revision token for each job list."""
    return replay(JOBS, revision_writer, spark, data_dir).read(REVISIONS)

"""SparkSession defaults and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hireloom.filesystem import FileSystem

# Optimize skewed joins even if that adds a shuffle, and keep the last value of a duplicate JSON key.
QUERY_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Keep streaming state on disk instead of the JVM heap, and checkpoint only each micro-batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = QUERY_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_checkpoint_paths: ContextVar[list[str]] = ContextVar("written_steps")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("hireloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_query_defaults(spark: SparkSession) -> None:
    """Apply ``QUERY_DEFAULTS`` to a caller-provided session without overriding existing settings."""
    _set_missing_conf(spark, QUERY_DEFAULTS)


def use_disk_state(spark: SparkSession) -> None:
    """Apply ``STATE_DEFAULTS`` to streams started after this call, without overriding existing settings."""
    _set_missing_conf(spark, STATE_DEFAULTS)


def _set_missing_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, avoiding recomputation on reuse or executor loss.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the planner accurate size
    statistics, so a small batch of changes can be joined to a large table without shuffling that table.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    _checkpoint_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the folders ``materialize`` created in this context, so streams and long jobs don't leak them.

    ``keep_last`` retains the last folder, for a result that is used after the context exits.
    """
    token = _checkpoint_paths.set(created_paths := [])
    try:
        yield
    finally:
        _checkpoint_paths.reset(token)
        for path in created_paths[:-1] if keep_last else created_paths:
            FileSystem(spark, path).remove_folder(path)


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few splits to one partition per core; return larger scans unchanged.

    Partitioning by ``keys`` avoids a later shuffle on those columns.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def repartition_for_compute(rows: DataFrame, tasks: int = 0) -> DataFrame:
    """Repartition small but compute-heavy data into ``tasks`` partitions, with at least one per core.

    Adaptive query execution would otherwise coalesce it into a few partitions.
    """
    return rows.repartition(
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
    )


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

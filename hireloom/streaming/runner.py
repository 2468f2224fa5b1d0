"""Read tables as streams and write micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.filesystem import FileSystem
from hireloom.session import apply_query_defaults, short_lived_steps
from hireloom.sources.manifest import Manifest
from hireloom.sources.store import ConcurrentModificationError, Store
from hireloom.sources.tables import Table

StreamingJob = Callable[[Store, DataFrame], DataStreamWriter]

_MAX_ATTEMPTS = 5


def read_stream(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    copies_in: str | None = None,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, including files added to its directory later.

    Either limit splits a backlog into micro-batches. If ``data_dir`` is a store that has modified the table, the
    stream reads a copy under ``copies_in`` (default: that store), and each start appends missing rows to the copy.
    """
    apply_query_defaults(spark)
    manifest = Manifest.latest(spark, str(data_dir), str(data_dir))
    path = (
        _resolve_source_path(spark, table, manifest, copies_in or data_dir)
        if manifest.version
        else table.path(data_dir)
    )
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, name = path.rpartition("/")
        path = f"{parent_dir}/{{{name}}}"
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    options = {name: limit for name, limit in limits.items() if limit}
    return spark.readStream.schema(table.ddl).options(**options).parquet(path)


def _resolve_source_path(
    spark: SparkSession, table: Table, manifest: Manifest, base_dir: str
) -> str:
    """Return a store table's streaming source path. The first choice is persisted because checkpoints refer to it."""
    fs = FileSystem(spark, base_dir)
    copy_path = f"{base_dir}/streams/sources/{table.name}"
    is_input = manifest.data_dir is not None and table.name not in manifest.tables
    if not fs.exists(pointer_file := f"{copy_path}.path"):
        fs.publish_text(
            pointer_file, table.path(manifest.data_dir) if is_input else copy_path
        )
    if (path := fs.read_text(pointer_file)) == copy_path:
        source_df = table.conform(table.scan(spark, **table.location(manifest)))
        missing_df = (
            source_df.exceptAll(table.conform(table.scan(spark, [copy_path])))
            if fs.exists(copy_path)
            else source_df
        )
        missing_df.write.mode("append").parquet(copy_path)
    return path


def create_store_writer(
    store: Store,
    name: str,
    stream_df: DataFrame,
    merge: Callable[[Store, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return an unstarted writer, with no trigger set, that passes each micro-batch to ``merge`` for one commit.

    The batch ID is recorded in that commit, so a batch that Spark replays after a restart is detected
    and not merged again.
    """
    mark_key = f"stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            current_store = store.reopened()
            if current_store.mark(mark_key) == batch_id:
                # Stateful operators only persist their state when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            current_store.set_mark(mark_key, batch_id)
            try:
                with short_lived_steps(store.spark):
                    merge(current_store, batch_df)
                return
            except ConcurrentModificationError:
                if not attempts_left:
                    raise

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    table: Table,
    job: StreamingJob,
    spark: SparkSession,
    data_dir: str,
    outputs: Iterable[Table] = (),
) -> Store:
    """Stream an entire table through a job into a sandbox store and return the store. ``outputs`` start empty."""
    store = Store.sandbox(spark, data_dir, without=outputs)
    run_available_now(
        job(store, read_stream(spark, table, data_dir, copies_in=store.root))
    )
    return store.reopened()

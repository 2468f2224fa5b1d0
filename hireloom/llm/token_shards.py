"""Store token ids in shards of compressed wavelet matrices that can be read, counted and searched in place.

Tasks write shards under unique file names, and a Parquet manifest committed by Spark lists the shards from
successful attempts. A lost executor can leave an orphaned file, but never commits an incorrect or partial shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.filesystem import FileSystem
from hireloom.functions.arrow import map_arrow_batches
from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.llm.rows import get_shuffle_partitions
from hireloom.llm.tokens import EncodedDocument, map_encoded
from hireloom.llm.wavelet import WaveletMatrix, write_matrix

_MANIFEST_SCHEMA = "name STRING, task INT, start_in_task BIGINT, n_tokens BIGINT"
_POSITION_SCHEMA = "doc_id BIGINT, offset BIGINT, position BIGINT"
# Positions and shards are bucketed into cells of this many tokens, which turns the range join into an equi-join.
_CELL_TOKENS = 1 << 20


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenize ``docs(doc_id, text)`` and write shards in ascending id order, appending ``eos_id`` to each document.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split. Every row
    is written: null text is treated as empty, duplicate ids are ordered by text hash, and null ids sort last. Other
    columns are ignored. ``folder`` must be new and on a file system accessible to both Spark and PyArrow.
    """
    folder_uri = FileSystem(docs.sparkSession, folder).qualified(folder)

    def write_partition(
        documents: Iterator[EncodedDocument],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(folder_uri)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, shard in enumerate(
            _split_into_shards(documents, shard_tokens)
        ):
            doc_ids, ids = zip(*shard)
            tokens = np.concatenate(ids)
            name = (
                f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.wavelet"
            )
            with fs.open_output_stream(f"{root}/{name}") as file:
                write_matrix(file, tokens, doc_ids, np.cumsum(list(map(len, ids))))
            entry = {"start_in_task": [start], "n_tokens": [len(tokens)]}
            yield pa.record_batch(
                {"name": [name], "task": pa.array([partition_id], pa.int32()), **entry}
            )
            start += len(tokens)

    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_encoded(
        sorted_docs, tokenizer_file, eos_id, write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's file ``name``, ``n_tokens`` and ``start``, the token count of all preceding shards."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # There is only one row per write task, so the unpartitioned window and the broadcast are safe.
    task_totals = manifest.groupBy("task").agg(
        *to_aliased_columns(size="sum(n_tokens)")
    )
    task_offsets = select_columns(
        task_totals, "task", before="sum(size) OVER (ORDER BY task) - size"
    )
    return select_columns(
        manifest.join(F.broadcast(task_offsets), "task"),
        "name n_tokens",
        start="before + start_in_task",
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's global ``start`` position, ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""

    def decode_shard(matrix: WaveletMatrix, start: int) -> dict:
        lengths = np.diff(matrix.doc_ends, prepend=0)
        ids = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(matrix.tokens(), matrix.doc_ends[:-1])
        ]
        doc_ids = pa.array(matrix.doc_ids, pa.int64())
        return {
            "doc_id": doc_ids,
            "start": start + matrix.doc_ends - lengths,
            "n_tokens": lengths,
            "ids": ids,
        }

    return _map_shards(
        spark,
        folder,
        decode_shard,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Return the ``count`` of each requested ``token`` across all shards without decoding them."""
    unique_tokens = np.unique(np.asarray(tokens, np.int64))

    def count_in_shard(matrix: WaveletMatrix, _: int) -> dict:
        return {
            "token": unique_tokens,
            "count": pa.array(map(matrix.count, unique_tokens), pa.int64()),
        }

    shard_counts = _map_shards(
        spark, folder, count_in_shard, "token BIGINT, count BIGINT"
    )
    return shard_counts.groupBy("token").agg(*to_aliased_columns(count="sum(count)"))


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return the ``doc_id``, in-document ``offset`` and global ``position`` of every occurrence of ``token``."""

    def find_in_shard(matrix: WaveletMatrix, start: int) -> dict:
        positions = matrix.positions(token)
        return _resolve_document_offsets(matrix, positions) | {
            "position": start + positions
        }

    return _map_shards(spark, folder, find_in_shard, _POSITION_SCHEMA)


def tokens_at(spark: SparkSession, folder: str, positions: DataFrame) -> DataFrame:
    """Look up the ``token``, ``doc_id`` and in-document ``offset`` for each distinct global ``position``.

    Use this to sample tokens or read the context around ``find_token`` matches. Only shards and blocks containing
    a requested position are read. Null and out-of-range positions are dropped, and other columns are ignored.
    """
    folder_uri = FileSystem(spark, folder).qualified(folder)

    def lookup_in_shard(group: pa.Table) -> pa.Table:
        fs, root = ArrowFileSystem.from_uri(folder_uri)
        local_positions = group["inside"].to_numpy()
        with fs.open_input_file(f"{root}/{group['name'][0]}") as file:
            matrix = WaveletMatrix(file)
            tokens = matrix.tokens_at(local_positions)
        return pa.table(
            _resolve_document_offsets(matrix, local_positions)
            | {"position": group["position"], "token": tokens}
        )

    cells_expr = f"explode(sequence(start DIV {_CELL_TOKENS}, (start + n_tokens - 1) DIV {_CELL_TOKENS}))"
    lookups = with_columns(
        select_columns(positions, position="bigint(position)").distinct(),
        cell=f"position DIV {_CELL_TOKENS}",
    )
    candidates = lookups.join(
        with_columns(list_shards(spark, folder), cell=cells_expr), "cell"
    )
    matches = candidates.filter("start <= position AND position < start + n_tokens")
    # Positions are deduplicated, so each group is bounded by the size of its shard.
    by_shard = select_columns(
        matches, "name position", inside="position - start"
    ).repartition(get_shuffle_partitions(spark), "name")
    return by_shard.groupBy("name").applyInArrow(
        lookup_in_shard, f"{_POSITION_SCHEMA}, token BIGINT"
    )


def _resolve_document_offsets(matrix: WaveletMatrix, positions: np.ndarray) -> dict:
    """Map shard-local positions to their ``doc_id`` and in-document ``offset``."""
    doc_indices = matrix.doc_ends.searchsorted(positions, "right")
    doc_ids = pa.array(matrix.doc_ids, pa.int64()).take(doc_indices)
    return {
        "doc_id": doc_ids,
        "offset": positions - np.append(0, matrix.doc_ends)[doc_indices],
    }


def _split_into_shards(
    documents: Iterator[EncodedDocument], shard_tokens: int
) -> Iterator[list[EncodedDocument]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _map_shards(
    spark: SparkSession,
    folder: str,
    read: Callable[[WaveletMatrix, int], dict],
    schema: str,
) -> DataFrame:
    """Apply ``read`` to each shard and its start position, and return the resulting columns as a DataFrame."""
    folder_uri = FileSystem(spark, folder).qualified(folder)

    def read_shards(shards: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(folder_uri)
        for shard in shards.to_pylist():
            with fs.open_input_file(f"{root}/{shard['name']}") as file:
                yield pa.record_batch(read(WaveletMatrix(file), shard["start"]))

    return map_arrow_batches(
        list_shards(spark, folder).repartition(get_shuffle_partitions(spark)),
        read_shards,
        schema,
    )

"""Harmonic bin packing of documents into training sequences.

A piece longer than ``1/(k+1)`` and at most ``1/k`` of the capacity belongs to size class ``k``, and a sequence of
that class is emitted once it holds ``k`` pieces. This requires no search or coordination, so each partition is
packed independently without a shuffle. Two kinds of split reduce padding. A piece that would underfill its slot is
split into a prefix that exactly fills a slot of the next class and a remainder that is reclassified. At the end of
a partition, the pieces of all open sequences are packed contiguously.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hireloom.functions.sql import to_aliased_columns, select_columns
from hireloom.llm.tokens import ID_TYPE, EncodedDocument, map_encoded
from hireloom.session import materialize

_IDS_PER_BATCH = 1 << 20
_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    slack: float = 0.05,
) -> DataFrame:
    """Tokenize and pack ``docs(doc_id, text)``, returning one row per piece.

    Every token, including each document's ``eos_id``, appears in exactly one piece. ``ids`` holds ``length``
    little-endian 32-bit integers, located at ``start`` within the document's ``doc_tokens`` tokens and at ``offset``
    in sequence ``sequence_id``. Padding is at most ``slack * capacity``, except in each partition's last sequence.
    With a ``slack`` of 0.5, a document that fits in a sequence is never split to meet this limit.

    Sequence ids are unique but not consecutive. All rows are packed, including duplicates and rows with a null id.
    Null text is treated as empty. Other columns are ignored.
    """
    if capacity < 1 or not 0 <= slack < 1:
        raise ValueError("capacity must be positive and slack a share of it")

    def pack_partition(
        documents: Iterator[EncodedDocument],
    ) -> Iterator[pa.RecordBatch]:
        indexed_sequences = enumerate(
            harmonic_sequences(documents, capacity, slack),
            TaskContext.get().partitionId() << 32,
        )
        return map(
            _to_piece_batch, batched(indexed_sequences, _IDS_PER_BATCH // capacity + 1)
        )

    # Materialize because packing depends on row order within a partition, which may change on recomputation.
    return materialize(
        map_encoded(docs, tokenizer_file, eos_id, pack_partition, _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, unpadded ``n_tokens`` and ``piece_offsets``."""
    sorted_pieces_sql = "array_sort(collect_list(struct(offset, ids)))"
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        *to_aliased_columns(pieces=sorted_pieces_sql, n_tokens="sum(length)")
    )
    concat_ids_sql = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    padded_ids_sql = f"rpad({concat_ids_sql}, {capacity * ID_TYPE.itemsize}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}')"
    return select_columns(
        sequences_df,
        "sequence_id n_tokens",
        piece_offsets="pieces.offset",
        ids=padded_ids_sql,
    )


def harmonic_sequences(
    documents: Iterable[EncodedDocument], capacity: int, slack: float
) -> Iterator[list[Piece]]:
    """Pack one partition's documents, keeping at most one open sequence per size class."""
    open_sequences = defaultdict(list)
    for doc_id, ids in documents:
        remainder = Piece(doc_id, len(ids), 0, ids)
        while len(remainder.ids):
            piece, remainder = remainder.cut(
                _longest_packable_length(len(remainder.ids), capacity, slack)
            )
            size_class = capacity // len(piece.ids)
            # Copy the slice so a buffered piece does not keep the whole batch's ids in memory.
            open_sequences[size_class].append(piece._replace(ids=piece.ids.copy()))
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
    yield from _pack_contiguously(
        chain.from_iterable(open_sequences.values()), capacity
    )


def _longest_packable_length(length: int, capacity: int, slack: float) -> int:
    """Return the longest prefix length, up to ``length``, whose size class fills a sequence to within ``slack``."""
    while capacity % length > slack * capacity:
        length = capacity // (capacity // length + 1)
    return length


def _pack_contiguously(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    sequence, remaining_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(
                min(remaining_capacity, len(remainder.ids))
            )
            sequence.append(piece)
            remaining_capacity -= len(piece.ids)
            if not remaining_capacity:
                yield sequence
                sequence, remaining_capacity = [], capacity
    if sequence:
        yield sequence


def _to_piece_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.astype(ID_TYPE).tobytes(),
                )
            )
            offset += len(ids)
    *int_columns, ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in _PIECE_SCHEMA.split(",")]
    )

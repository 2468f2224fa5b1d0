"""Tests for encoding, sequence packing and token shards, using the tokenizer's output as the reference."""

import io
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from hireloom.llm import packing, token_shards
from hireloom.llm.queries import packed_pieces, read, token_shard_contents
from hireloom.llm.tokens import ColumnEncoder, tokenizer_path
from hireloom.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text, end_id: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(4)
    fragments = [
        *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000'.,!|<0a",
        " ",
        " the",
        "s",
        "ll",
        "é",
        "ß",
        "я",
        "語",
        "の",
        "\u0301",
    ]
    fragments += ["\U0001f600", "<|endoftext|>", "\n\n", "ª", "²"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6_000)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = ColumnEncoder(tokenizer)
    for column in (pa.array(texts)[1:], pa.array(["", ""])):
        ids, offsets = encoder.encode(column)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in column.to_pylist()
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def sequence_sizes(pieces):
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


def test_packing_query_covers_each_token_once_with_low_padding(
    spark, test_data, encode
):
    data_dir = str(test_data / "sf0.01")
    tokens_by_doc = {
        row.doc_id: encode(row.text, 1)
        for row in read(spark, data_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, data_dir).orderBy("start").collect()
    packed_counts = defaultdict(int)
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 2048
    assert sum(sizes) > 0.97 * 2048 * len(sizes)


def test_sequence_of_size_class_k_contains_k_pieces():
    def get_piece_lengths(sizes, slack):
        docs = [(None, np.zeros(size, "<u4")) for size in sizes]
        return [
            [len(piece.ids) for piece in sequence]
            for sequence in packing.harmonic_sequences(docs, 12, slack)
        ]

    assert get_piece_lengths([5, 4, 7, 4, 6, 4, 12], 0.5) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
    ]
    assert get_piece_lengths([7, 19, 4, 4, 3], 0) == [
        [12],
        [6, 6],
        [1, 1, 4, 4, 2],
        [1],
    ]


def test_edge_case_documents_are_packed_and_padded(spark, encode):
    pieces = packing.pack(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        tokenizer_path(),
        1,
        capacity=100,
    )
    assert max(sequence_sizes(pieces.collect())) == 100
    token_counts = Counter()
    for sequence in packing.build_padded_sequences(
        pieces, pad_id=70_000, capacity=100
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (100 - sequence.n_tokens)
        token_counts.update(ids[: sequence.n_tokens])
    assert token_counts == Counter(
        np.concatenate([encode(text, 1) for _, text in EDGE_CASE_DOCUMENTS]).tolist()
    )


def serialize_token_matrix(tokens):
    write_matrix(buffer := io.BytesIO(), tokens, [None], [len(tokens)])
    return buffer.getvalue()


@pytest.mark.parametrize(
    "length, vocabulary", [(1, 1), (BLOCK_BITS, 256), (3 * BLOCK_BITS + 5, 100_000)]
)
def test_wavelet_matrix_access_rank_and_select_match_linear_scan(length, vocabulary):
    rng = np.random.default_rng(5)
    tokens = (
        rng.integers(vocabulary, size=length) * rng.integers(5, size=length).clip(0, 1)
        + 7
    ).astype("<u4")
    matrix = WaveletMatrix(io.BytesIO(serialize_token_matrix(tokens)))
    assert np.array_equal(matrix.tokens(), tokens)
    for query_positions in (rng.integers(length, size=5_000), np.arange(0)):
        assert np.array_equal(
            matrix.tokens_at(query_positions), tokens[query_positions]
        )
    for position in [0, length - 1, *rng.integers(length, size=12).tolist()]:
        token = tokens[position]
        occurrences = np.flatnonzero(tokens == token).tolist()
        assert matrix.token_at(position) == token
        assert (matrix.count(token), matrix.count(token, 0, position)) == (
            len(occurrences),
            occurrences.index(position),
        )
        assert matrix.positions(token).tolist() == occurrences
        assert matrix.positions(token, slice(1, 2)).tolist() == occurrences[1:2]
    assert (matrix.count(3), matrix.positions(3).tolist()) == (0, [])
    with pytest.raises(IndexError):
        matrix.token_at(length)


def test_shard_is_smaller_than_raw_ids_and_detects_corruption(encode):
    tokens = encode(prose(6, 100_000), 2)
    content = bytearray(serialize_token_matrix(tokens))
    assert len(content) < 1.5 * len(tokens)
    content[-20] ^= 1  # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(io.BytesIO(content)).tokens()


def test_shard_query_matches_tokenizer_output(spark, test_data, encode):
    data_dir = str(test_data / "sf0.001")
    encoded = {
        row.doc_id: encode(row.text, 2)
        for row in read(spark, data_dir, "documents").orderBy("doc_id").collect()
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert to_multiset(token_shard_contents(spark, data_dir)) == Counter(expected)


def test_edge_case_documents_round_trip_and_are_searchable_across_small_shards(
    spark, tmp_path, encode
):
    shard_dir = str(tmp_path / "token shards")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS[::-1]))
    token_shards.write_shards(docs, shard_dir, tokenizer_path(), 2, shard_tokens=100)
    rows = token_shards.read_documents(spark, shard_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    expected = Counter(
        (doc_id, encode(text, 2).tobytes()) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected

    assert to_multiset(
        token_shards.count_tokens(spark, shard_dir, [2, 60_000])
    ) == Counter([(2, len(rows)), (60_000, 0)])
    end_positions = Counter(
        (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1) for row in rows
    )
    assert to_multiset(token_shards.find_token(spark, shard_dir, 2)) == end_positions


def test_tokens_are_read_by_position_across_shards_and_cells(
    spark, tmp_path, encode, monkeypatch
):
    monkeypatch.setattr(token_shards, "_CELL_TOKENS", 64)
    rows = [
        (1, prose(1, 90)),
        (2, None),
        (3, prose(3, 5)),
        (4, prose(4, 40)),
        (None, prose(5, 20)),
    ]
    token_shards.write_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path(), 2, shard_tokens=50
    )
    all_tokens = [
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode(text, 2).tolist())
    ]
    positions = [*range(0, len(all_tokens), 3), len(all_tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*positions, 0, 0, None, -1, len(all_tokens), 2**62]],
        "position BIGINT",
    )
    actual = token_shards.tokens_at(
        spark, str(tmp_path), with_conflicting_columns(positions_df)
    )
    assert to_multiset(actual, "position", "doc_id", "offset", "token") == Counter(
        {(pos, *all_tokens[pos]) for pos in positions}
    )


def test_empty_tables(spark, tmp_path):
    assert packing.pack(documents(spark, []), tokenizer_path(), 1).collect() == []
    token_shards.write_shards(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert token_shards.read_documents(spark, str(tmp_path)).collect() == []
    assert (
        token_shards.tokens_at(
            spark, str(tmp_path), spark.range(3).toDF("position")
        ).collect()
        == []
    )

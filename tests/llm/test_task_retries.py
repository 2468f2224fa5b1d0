"""Operators that assign IDs or write files inside tasks must produce complete results after a mid-task failure.

The shared test session has task retries disabled, so these jobs run in a separate process.
"""

import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from hireloom.llm import packing, token_shards, web_archives
from hireloom.llm.tokens import ID_TYPE, tokenizer_path
from hireloom.session import build_session
from tests.llm.support import documents, prose

ROWS = [(doc_id, prose(doc_id, 20 + doc_id)) for doc_id in range(60)]
END_ID, CAPACITY = 2, 128


def run_with_failures(folder: str) -> dict:
    """Pack, shard and archive the rows, injecting a failure partway through each task's first attempt."""
    write_matrix = token_shards.write_matrix
    harmonic_sequences = packing.harmonic_sequences
    format_page_record = web_archives._format_page_record
    iter_gzip_members = web_archives._iter_gzip_members

    def fail_first_attempt(step: str) -> None:
        if not TaskContext.get().attemptNumber():
            Path(folder, f"{step}.failed").touch()
            raise OSError("made to fail for the test")

    def flaky_write_matrix(file, tokens, doc_ids, doc_ends):
        if any(doc_id % 10 == 9 for doc_id in doc_ids):
            fail_first_attempt("shards")
        write_matrix(file, tokens, doc_ids, doc_ends)

    def flaky_harmonic_sequences(*args):
        yield from harmonic_sequences(*args)
        fail_first_attempt("packing")

    def flaky_format_record(page, date):
        if page["page_id"] % 10 == 9:
            fail_first_attempt("archiving")
        return format_page_record(page, date)

    def flaky_iter_members(*args):
        yield from iter_gzip_members(*args)
        fail_first_attempt("normalising")

    web_archives._format_page_record, web_archives._iter_gzip_members = (
        flaky_format_record,
        flaky_iter_members,
    )
    token_shards.write_matrix, packing.harmonic_sequences = (
        flaky_write_matrix,
        flaky_harmonic_sequences,
    )
    packing._IDS_PER_BATCH = CAPACITY
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    with build_session("local[3, 2]", conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs = documents(spark, ROWS)
        token_shards.write_shards(
            docs, folder, tokenizer_path(), END_ID, shard_tokens=300
        )
        pages = docs.selectExpr(
            "doc_id AS page_id", "'https://site.example/' AS url", "text AS html"
        )
        web_archives.normalise_archives(
            web_archives.write_archives(pages, f"{folder}/streams"),
            f"{folder}/seekable",
        )
        return {
            "archived": web_archives.read_pages(spark, f"{folder}/seekable").collect(),
            "pieces": packing.pack(docs, tokenizer_path(), END_ID, CAPACITY).collect(),
            "stored": token_shards.read_documents(spark, folder)
            .orderBy("start")
            .collect(),
            "n_unlisted": len(list(Path(folder).glob("*.wavelet")))
            - token_shards.list_shards(spark, folder).count(),
            "failed": {marker.stem for marker in Path(folder).glob("*.failed")},
        }


@pytest.fixture(scope="module")
def outcome(tmp_path_factory):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            run_with_failures, str(tmp_path_factory.mktemp("retries"))
        ).result()


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for _, text in ROWS
    ]
    return [np.array(token_ids, ID_TYPE).tobytes() for token_ids in encoded_docs]


def test_shards_from_failed_attempts_are_ignored(outcome, expected):
    assert "shards" in outcome["failed"] and outcome["n_unlisted"] > 0
    assert [(row.doc_id, bytes(row.ids)) for row in outcome["stored"]] == list(
        enumerate(expected)
    )


def test_packing_retry_does_not_drop_or_duplicate_pieces(outcome, expected):
    assert "packing" in outcome["failed"]
    reassembled = [b""] * len(ROWS)
    next_offsets = Counter()
    for piece in sorted(outcome["pieces"], key=lambda piece: piece.start):
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == expected
    for piece in sorted(outcome["pieces"], key=lambda piece: piece.offset):
        assert (
            piece.offset == next_offsets[piece.sequence_id] <= CAPACITY - piece.length
        )
        next_offsets[piece.sequence_id] += piece.length


def test_archives_from_failed_attempts_are_ignored(outcome):
    assert {"archiving", "normalising"} <= outcome["failed"]
    assert sorted((page.page_id, page.html) for page in outcome["archived"]) == ROWS

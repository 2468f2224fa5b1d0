from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hireloom.llm.queries import TABLES
from hireloom.llm.tokens import ID_TYPE, tokenizer_path
from hireloom.session import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    with_conflicting_columns,
)

PASSAGE, ITEM = prose(100, 60), prose(101, 25)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        documents = [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
        ]
        for name, table_rows in {
            "documents": documents,
            "labels": [],
            "benchmark": [(1, ITEM)],
        }.items():
            spark.createDataFrame(table_rows, TABLES[name]).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    rows = [
        (1, f"{prose(1, 30)} {PASSAGE}"),
        (2, f"{PASSAGE} {prose(2, 40)}"),
        (3, "spam " * 50),
    ]
    rows += [
        (4, prose(4, 900)),
        (5, prose(4, 900).upper().replace("É", "é")),
        (6, f"{prose(6, 30)} {ITEM}"),
    ]
    data_dir = corpus(rows + EDGE_CASE_DOCUMENTS)
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    dropped_ids_by_stage = [[3, 900, 901, 902, 903, 904, None], [5, 906, None], [], [6]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        assert to_multiset(result_df, "doc_id") + Counter(
            (doc_id,) for doc_id in dropped_ids
        ) == to_multiset(docs, "doc_id")
        docs = result_df
    assert to_multiset(docs.filter("doc_id = 2"), "text", "n_chars") == Counter(
        [(prose(2, 40), len(prose(2, 40)))]
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert to_multiset(packed_df.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


@pytest.mark.parametrize(
    "name, lost",
    [
        ("simhash_near_dedup", [901, 902, 906, None, None]),
        ("substring_dedup", [None]),
        ("benchmark_decontamination", []),
        ("packing", []),
    ],
)
def test_downstream_stages_handle_edge_cases_in_isolation(spark, corpus, name, lost):
    data_dir = corpus(EDGE_CASE_DOCUMENTS)
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).filter(
        "start = 0" if name == "packing" else "true"
    )
    assert to_multiset(result_df, "doc_id") + Counter(
        (doc_id,) for doc_id in lost
    ) == to_multiset(docs, "doc_id")


def test_packed_chunks_decode_to_expected_texts(spark, corpus):
    expected = {1: f"{prose(1, 30)} {PASSAGE}", 2: prose(2, 40), 4: prose(4, 2_000)}
    rows = expected | {
        2: f"{PASSAGE} {prose(2, 40)}",
        3: "spam " * 50,
        5: expected[4],
        6: f"{prose(6, 30)} {ITEM}",
    }
    token_ids = dict.fromkeys(expected, b"")
    for chunk in (
        corpus_pipeline.run(spark, corpus(rows.items())).orderBy("start").collect()
    ):
        token_ids[chunk.doc_id] += chunk.ids
    decode = Tokenizer.from_file(tokenizer_path()).decode
    assert {
        doc_id: decode(np.frombuffer(buffer, ID_TYPE)[:-1].tolist())
        for doc_id, buffer in token_ids.items()
    } == expected


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []

import random
from collections import Counter
from itertools import combinations

import pytest

from hireloom.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from hireloom.llm.queries import benchmark_contamination, read
from hireloom.llm.spaced_seeds import OverlapRule, tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id BIGINT, text STRING").coalesce(1)


def replace_words(text, positions):
    """Corrupt a test text by replacing the words at the given positions with a placeholder."""
    return " ".join(
        "other" if index in positions else word
        for index, word in enumerate(text.split())
    )


def reference_overlaps(text, item):
    doc_words, item_words = text.split(), item.split()
    size, max_substitutions = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), len(item_words) >= 7)
    )
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + size], item_words[j : j + size]))
        <= max_substitutions
        for i in range(len(doc_words) - size + 1)
        for j in range(len(item_words) - size + 1)
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = prose(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (doc_id, f"{prose(2, 5)} {replace_words(item, positions)} end")
        for doc_id, positions in enumerate(edits)
    ]
    result_df = detect_contamination(documents(spark, rows), items(spark, [(1, item)]))
    assert to_multiset(result_df, "doc_id", "contaminated") == Counter(
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(edits)
    )


def test_rejects_masks_that_would_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_overlaps_match_brute_force_with_small_blocks(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 40))) for _ in range(90)]
    texts += [" ".join(rng.choices("abc", k=size)) for size in range(1, 13)]
    rows = list(enumerate(texts[:80]))
    benchmark = list(enumerate(texts[80:]))
    expected = Counter(
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in benchmark
        if reference_overlaps(text, item)
    )
    assert len(expected) > 5
    overlaps_df = find_overlaps(
        documents(spark, rows), items(spark, benchmark), block_bytes=250
    )
    assert to_multiset(overlaps_df, "doc_id", "item_id") == expected


def test_reports_longest_overlap_ignoring_case_and_punctuation(spark):
    long_item, short_item = prose(1, 30), prose(2, 8)
    benchmark = items(
        spark,
        [
            (7, long_item),
            (5, long_item),
            (6, short_item),
            (8, prose(3, 7)),
            (9, None),
            (None, ""),
        ],
    )
    rows = [
        (
            1,
            f"Quiz: “{replace_words(long_item, [10]).upper().replace(' ', ',\n')}” {short_item}",
        ),
        (2, replace_words(short_item, [3])),
        (3, prose(3, 7)),
        (4, replace_words(short_item, [3, 5])),
    ]
    no_match = (False, 0, None, None, None, None, None)
    expected = [
        (1, True, 2, 5, 1, 0, 30, 1),
        (2, True, 1, 6, 0, 0, 8, 1),
        (3, True, 1, 8, 0, 0, 7, 0),
        (4, *no_match),
    ]
    assert to_multiset(
        detect_contamination(documents(spark, rows), benchmark)
    ) == Counter(expected)


def test_reports_short_and_cjk_items_and_drops_by_min_tokens(spark):
    question = "一个长方形的长是宽的三倍，它的周长是四十八厘米，请问这个长方形的面积是多少平方厘米？"
    benchmark = items(spark, [(1, question), (2, prose(2, 12)), (3, "Yes."), (4, "?!")])
    rows = [
        (1, f"练习题{question.replace('三', '两')}答案见下"),
        (2, replace_words(prose(2, 12), [6])),
        (3, "oh yes"),
        (4, "no?!"),
    ]
    contaminated_df = detect_contamination(documents(spark, rows), benchmark).filter(
        "contaminated"
    )
    actual = to_multiset(
        contaminated_df, "doc_id", "item_id", "n_tokens", "n_substituted"
    )
    assert set(actual) == {(1, 1, 39, 1), (2, 2, 12, 1), (3, 3, 1, 0)}
    assert set(
        to_multiset(
            drop_contaminated(documents(spark, rows), benchmark, min_tokens=2), "doc_id"
        )
    ) == {(3,), (4,)}


def test_corpus_scan_count_is_independent_of_block_count(spark):
    def count_rows_read(block_bytes: int) -> int:
        counter = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        rows = [(i, prose(i, 20)) for i in range(50)]
        docs = documents(spark, rows)
        result_df = detect_contamination(
            docs.mapInArrow(count_batch_rows, docs.schema),
            items(spark, rows),
            block_bytes=block_bytes,
        )
        assert to_multiset(result_df, "n_items") == {(1,): 50}
        return counter.value

    assert count_rows_read(100) == count_rows_read(1 << 20) == 3 * 50


def test_shared_passage_matches_every_item_regardless_of_block_size(spark):
    instruction = prose(0, 14)
    benchmark = items(
        spark, [(i, f"{instruction} q{i} {prose(i, 12)}") for i in range(1, 6_001)]
    )
    full_match = (2, f"{instruction} q77 {prose(77, 12)}")
    docs = documents(
        spark,
        [
            (1, f"Note: {instruction}"),
            full_match,
            full_match,
            (3, " ".join(instruction.split()[:10])),
        ],
    )
    expected = [
        (1, 6_000, 1, 1, 14),
        (2, 6_000, 77, 0, 27),
        (2, 6_000, 77, 0, 27),
        (3, 0, None, None, None),
    ]
    for block_bytes in (700_000, 2_000_000):
        result_df = detect_contamination(docs, benchmark, block_bytes=block_bytes)
        assert to_multiset(
            result_df, "doc_id", "n_items", "item_id", "start", "n_tokens"
        ) == Counter(expected)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    item_texts = [
        b" ".join(tokens(row.text))
        for row in read(spark, data_dir, "benchmark").collect()
    ]
    doc_texts = {
        row.doc_id: b" ".join(tokens(row.text))
        for row in read(spark, data_dir, "documents").collect()
    }
    expected = Counter(
        (doc_id, any(item in text for item in item_texts))
        for doc_id, text in doc_texts.items()
    )
    assert (
        to_multiset(benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    leaked_texts = [prose(905, 70_000)[-200:], prose(908, 40), prose(909, 40)]
    clean_df = drop_contaminated(
        docs, items(spark, [(None, text) for text in leaked_texts])
    )
    assert clean_df.columns == docs.columns
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if not any(text in (row[1] or "") for text in leaked_texts)
    ]
    assert to_multiset(clean_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), items(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, prose(1, 20))]), items(spark, [])
        ).count()
        == 1
    )

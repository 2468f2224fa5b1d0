import math
import random
from collections import Counter
from itertools import combinations, permutations, product
from os.path import commonprefix

import duckdb
import pyarrow as pa
import pytest

from hireloom.llm.queries import substring_dedup
from hireloom.llm.rows import word_hashes
from hireloom.llm.statements import SUBSTRING_DEDUP
from hireloom.llm.substrings import (
    remove_repeated_spans,
    deduplicate_substrings,
    find_maximal_repeats,
)
from hireloom.llm.suffix_trees import find_heavy_prefixes, subtrees
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)


def split_words(text):
    return tuple((text or "").encode().split())


def reference_substring_dedup(rows, min_words):
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, words in sorted(ranked_docs, key=lambda row: row[1]):
        for start in range(len(words) - min_words + 1):
            first_seen_rank.setdefault(words[start : start + min_words], rank)
    result = Counter()
    for doc_id, rank, words in ranked_docs:
        starts = [
            start
            for start in range(len(words) - min_words + 1)
            if first_seen_rank[words[start : start + min_words]] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(min_words)
        }
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(w for pos, w in enumerate(words) if pos not in removed_positions),
        ] += 1
    return result


def outcome(result_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    )


def test_query_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.001"
    expected = (
        duckdb.read_parquet(str(data_dir / "documents.parquet"))
        .query("documents", SUBSTRING_DEDUP)
        .fetchall()
    )
    assert to_multiset(substring_dedup(spark, str(data_dir))) == Counter(expected)
    assert sum(n_removed for _, _, n_removed, _ in expected) > 0


@pytest.mark.parametrize("size, group_size", [(13, 200), (4, 4_000)])
def test_skewed_corpus_with_small_groups_matches_reference(spark, size, group_size):
    rng = random.Random(size)
    hot_passage = prose(0, 15)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], [6, 3, 1], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    rows = [
        (rng.getrandbits(40) - 2**39, f"{text} {hot_passage}" if i % 2 else text)
        for i, text in enumerate(texts)
    ]
    assert outcome(
        remove_repeated_spans(documents(spark, rows), size, group_size)
    ) == reference_substring_dedup(rows, size)


def test_only_heavy_prefixes_are_extended(spark):
    texts = [f"the end {prose(seed, 3)}" for seed in range(30)] + [
        f"the {prose(seed, 4)}" for seed in range(30, 60)
    ]
    rows = [
        (1, word_hashes(split_words(text)).astype("u4").tobytes()) for text in texts
    ]
    segments_df = spark.createDataFrame(rows, "n_windows INT, symbols BINARY")
    assert {
        length: len(prefixes)
        for length, prefixes in find_heavy_prefixes(segments_df, 5, 20).items()
    } == {1: 1, 2: 1}


def test_subtrees_returns_sorted_leaves_and_branching_depths():
    suffixes = [b"a b c", b"b b c", b"a b d", b"a bb c", b"a b c"]
    leaves, depths = subtrees(
        pa.table({"suffix": suffixes, "doc_key": [5, 4, 3, 2, 1], "start": [0] * 5}), 3
    )
    assert (leaves["doc_key"].to_pylist(), depths.tolist()) == (
        [1, 5, 3, 2, 4],
        [0, 3, 2, 1, 0],
    )


def test_repeats_are_maximal_and_reference_their_source(spark):
    passage = prose(1, 55)
    short_passage = prose(2, 12)
    rows = [
        (1, f"{prose(3, 4)} {passage} x {short_passage} y {passage}"),
        (2, f"{prose(4, 7)} {passage}\n{prose(5, 3)} {short_passage}"),
        (3, " ".join(passage.split()[10:23]).upper()),
    ]
    assert to_multiset(find_maximal_repeats(documents(spark, rows))) == Counter(
        [(2, 7, 55, 1, 4)]
    )


def test_reports_full_repeat_regardless_of_length_or_earlier_partial_matches(spark):
    passage = prose(1, 55)
    long_text = prose(2, 70_000)
    rows = [
        (1, " ".join(passage.split()[20:33])),
        (2, f"x {passage}"),
        (2, None),
        (3, f"y z {passage} y"),
    ]
    rows += [
        (4, long_text),
        (None, f"new {long_text} end"),
        (None, f"new {long_text} end"),
    ]
    expected = [(2, 21, 13, 1, 0), (3, 2, 55, 2, 1), (None, 1, 70_000, 4, 0)]
    assert to_multiset(find_maximal_repeats(documents(spark, rows))) == Counter(
        expected
    )


def test_random_corpus_repeats_are_maximal_and_cover_all_repeated_windows(spark):
    rng, min_words = random.Random(8), 5
    texts = [rng.choices("ab", [3, 1], k=rng.randint(0, 40)) for _ in range(25)]
    matches = set()
    for (source_id, source), (doc_id, words) in combinations(enumerate(texts), 2):
        for start, source_start in product(range(len(words)), range(len(source))):
            length = len(
                commonprefix(["".join(words[start:]), "".join(source[source_start:])])
            )
            if length >= min_words and not (
                start and source_start and words[start - 1] == source[source_start - 1]
            ):
                matches.add((doc_id, start, length, source_id, source_start))

    def get_windows(*rows):
        return {
            (doc_id, start + offset)
            for doc_id, start, length, *_ in rows
            for offset in range(length - min_words + 1)
        }

    repeats = to_multiset(
        find_maximal_repeats(
            documents(spark, [*enumerate(map(" ".join, texts))]), min_words
        )
    )
    assert set(repeats) <= matches and get_windows(*repeats) == get_windows(*matches)
    assert not any(
        get_windows(left) <= get_windows(right)
        for left, right in permutations(repeats.elements(), 2)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (990, f"new {prose(905, 70_000)} end"),
        (991, prose(908, 40)),
        (991, prose(908, 40)),
    ]
    assert outcome(
        remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    ) == reference_substring_dedup(rows, 13)


def test_deduplication_preserves_columns_and_whitespace_and_drops_emptied_documents(
    spark,
):
    passage = prose(1, 13)
    rows = [
        (1, f" {passage} "),
        (2, f"Title\n\n{passage}\nlast  line"),
        (3, passage),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], (2, "Title\n\nlast  line"), (4, None)]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []

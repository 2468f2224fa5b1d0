import random
import re
from collections import Counter

import pytest
import xxhash

from hireloom.llm.components import connected_components
from hireloom.llm.queries import read, simhash_groups
from hireloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints, max_distance=3):
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            frozenset({value}.union(*matching_groups))
        ]
    return set(groups)


def collect_groups(components_df):
    rows = components_df.collect()
    return {
        frozenset(node for node, root in rows if root == component_id)
        for component_id in {root for _, root in rows}
    }


def test_query_matches_all_pairs_comparison(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read(spark, data_dir, "documents").collect()
    }
    expected = Counter()
    for group in reference_groups(fingerprints.values()):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in group
        ]
        expected.update(
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        )
    assert to_multiset(simhash_groups(spark, data_dir)) == expected


def test_fingerprint_matches_reference_for_edge_cases_and_bit_ties():
    for text in [*(text for _, text in EDGE_CASE_DOCUMENTS), "A b", "a B c d", "É é É"]:
        assert fingerprint(text and text.encode()) % 2**64 == reference_fingerprint(
            text
        )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    base_fingerprint = -rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 26)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(300)
    }
    fingerprints_df = (
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint BIGINT"
        )
        .coalesce(2)
        .cache()
    )
    expected = {group for group in reference_groups(fingerprints) if len(group) > 1}
    assert len(expected) > 1
    assert (
        collect_groups(
            connected_components(
                find_near_duplicate_edges(fingerprints_df, 3, bucket_size=16)
            )
        )
        == expected
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (100, node) for node in range(100, 400)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_groups(components_df) == {
        frozenset(range(41)),
        frozenset(range(100, 400)),
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert to_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == Counter(
        [
            (900, 900),
            (901, 900),
            (902, 900),
            (None, 900),
            (903, 903),
            (904, 904),
            (905, 905),
        ]
        + [(906, 906), (906, 906), (None, 906), (907, 907), (907, 907), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [900, 903, 904, 905, 906, 907, 907, None]
    assert to_multiset(deduplicated_df, "doc_id", "root") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_max_distance_too_large_for_bucket_size(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 5, bucket_size=16)

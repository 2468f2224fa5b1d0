import random
from itertools import groupby

import pytest

from hireloom.operators import grouping, trees
from hireloom.operators.grouping import (
    join_null_safe,
    has_large_group,
    order_groups,
    with_row_number,
    top_per_group,
)
from tests.support import CLUSTER_LIKE_CONF, settings, values


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "7"}):
        yield


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("split", [True, False])
def test_running_aggregates_match_reference_implementation(spark, split):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    rows = [
        (rng.choice(keys), seq, rng.choice([None] * 30 + [*range(9)]))
        for seq in range(500)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        seen = []
        for row_number, (_, seq, value) in enumerate(group, 1):
            expected.append(
                (seq, row_number, max(seen, default=None), seen[-1] if seen else None)
            )
            seen += [] if value is None else [value]

    groups = order_groups(
        spark.createDataFrame(rows, "key STRING, seq INT, value INT"),
        ["key"],
        ["seq DESC"],
        split,
    )
    result_df = (
        groups.number("number")
        .max_before("peak", "value")
        .last_before("latest", "value")
        .rows
    )
    assert values(result_df, "seq number peak latest") == sorted(expected)


def test_global_row_numbers_are_consecutive(spark):
    assert values(
        with_row_number(spark.range(300), [], ["id % 3 DESC", "id"]), "rank id"
    ) == [
        (rank, id)
        for rank, id in enumerate(sorted(range(300), key=lambda id: -(id % 3)), 1)
    ]


def test_skewed_group_is_split_into_balanced_slices(spark):
    sliced_df = order_groups(
        spark.range(7000).selectExpr("'hot' AS key", "id"), ["key"], ["id"]
    ).sliced
    assert max(values(sliced_df.groupBy("_slice").count(), "count")) < 1500


def test_detects_groups_above_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LARGEST_WHOLE_GROUP", 5)
    assert [
        has_large_group(spark.range(size).selectExpr("id % 2 AS key"), ["key"])
        for size in (0, 10, 11)
    ] == [0, 0, 1]


def test_top_per_group_applies_small_limits_before_shuffle_and_supports_large_limits(
    spark,
):
    df = spark.range(3000).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(df, ["key"], ["id DESC"], 3)
    )
    assert values(top_per_group(df, ["key"], ["id"], 1200), "id") == list(range(2400))


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_null_safe(df, df.groupBy("key").count(), ["key"])
        )


def make_edge_case_graph() -> dict[str, str | None]:
    """Build a parent map with a 600-node chain, a 100-leaf fan-out, a cycle with a tail, a self-loop and an orphan."""
    chain = {f"n{i}": f"n{i - 1}" if i else None for i in range(600)}
    cycle = {f"r{i}": f"r{(i + 1) % 20}" for i in range(20)}
    return (
        chain
        | cycle
        | {f"c{child}": "n3" for child in range(100)}
        | {"tail": "r4", "self": "self", "orphan": "gone"}
    )


def trace_ancestors(parents: dict, node: str) -> tuple[list[str], bool]:
    path = [node]
    while parents[path[0]] in parents and parents[path[0]] not in path:
        path.insert(0, parents[path[0]])
    return path, parents[path[0]] is None


@pytest.mark.parametrize("near", ["place", "scatter"])
def test_tree_traversal_matches_reference_regardless_of_node_locality(spark, near):
    parents = make_edge_case_graph()
    rows = [
        (node, parent, index, index * 389 % 727)
        for index, (node, parent) in enumerate(parents.items())
    ]
    nodes_df = spark.createDataFrame(
        rows, "id STRING, parent STRING, place INT, scatter INT"
    )
    expected_ancestry = sorted(
        (node, *trace_ancestors(parents, node)) for node in parents
    )

    assert (
        values(trees.with_ancestry(nodes_df, "parent", [near]), "id path is_rooted")
        == expected_ancestry
    )
    expected_depths = [
        (node, len(path)) for node, path, is_rooted in expected_ancestry if is_rooted
    ]
    assert (
        values(trees.compute_rooted_depths(nodes_df, "parent", [near]), "id depth")
        == expected_depths
    )

"""Compare operators with brute-force results on inputs split into many partitions and batches."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from sessionmill.operators.components import connected_components
from sessionmill.operators.cooccurrence import find_frequent_pairs
from sessionmill.operators.forest import resolve_forest
from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningTotal,
    with_window_columns,
)
from sessionmill.session import configure
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_pieces")


@pytest.mark.parametrize("group", [["name"], []])
def test_window_columns_are_correct_across_partition_boundaries(spark, group):
    rng = Random(3)
    names = ["hot"] * 8 + [None, "a", "z"]
    rows = [
        (rng.choice(names), position, rng.randrange(9) if rng.random() < 0.03 else None)
        for position in rng.sample(range(400), 400)
    ]
    expected = []
    for name, position, value in rows:
        group_rows = [row for row in rows if row[0] == name or not group]
        non_null = sorted(row[1:] for row in group_rows if row[2] is not None)
        preceding = [
            item for item_position, item in non_null if item_position < position
        ]
        following = [
            item for item_position, item in non_null if item_position > position
        ]
        total = sum(preceding) + (value or 0)
        expected.append(
            (
                name,
                position,
                value,
                total,
                ([None] + preceding)[-1],
                (following + [None])[0],
            )
        )
    result_df = with_window_columns(
        make_df(spark, rows, "name string, place bigint, value bigint"),
        group,
        [F.col("place")],
        total=RunningTotal(F.coalesce("value", F.lit(0))),
        before=PreviousNonNull(F.col("value")),
        after=NextNonNull(F.col("value")),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(8000).withColumn("name", F.lit("hot"))
    numbered_df = with_window_columns(
        df, ["name"], [F.col("id")], number=RunningTotal(F.lit(1))
    )
    sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("number").alias("size")
    )
    assert max(row.size for row in sizes_df.collect()) < 2000


def test_skew_join_aggregate_splits_hot_key(spark, capsys):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = session.range(100_000, numPartitions=8).withColumn("key", join_key)
    counts_df = df.groupBy("key").count()
    joined_df = skew_join_aggregate(df, counts_df, ["key"]).agg(
        F.max("count"), F.max("id")
    )
    assert collect_rows(joined_df) == [(90_001, 99_999)]
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def get_ancestor_chain(node, parents: dict) -> list | None:
    """Return the node and its ancestors, or None if the chain contains a cycle."""
    chain = [node]
    while parents[chain[-1]] in parents:
        chain.append(parents[chain[-1]])
        if len(chain) > len(parents):
            return None
    return chain


def test_resolve_forest_handles_deep_chains_stars_orphans_and_cycles(spark):
    rng = Random(5)
    forests = {
        "deep": {
            n: n - rng.choice([1, 1, 1, 4]) if n > 3 else None for n in range(300)
        },
        "star": {n: 0 if n else 999 for n in range(80)},
        "ring": {n: (n + 1) % 64 for n in range(90)},
        "loop": {0: 0, 1: 0, 2: None},
        "random": {
            n: rng.choice([None, *rng.choices(range(130), k=12)]) for n in range(120)
        },
    }
    rows = [
        (
            scope,
            str(node),
            None if parent is None else str(parent),
            node + rng.randrange(20),
        )
        for scope, parents in forests.items()
        for node, parent in parents.items()
    ]
    nodes_df = make_df(
        spark, rows, "scope string, node string, parent string, near bigint"
    )
    forest = resolve_forest(nodes_df, nearness="near")

    expected_nodes, expected_paths = [], []
    for scope, parents in forests.items():
        chains = {node: get_ancestor_chain(node, parents) for node in parents}
        path_by_root = {
            chain[-1]: chain
            for node, chain in sorted(chains.items())
            if chain and node % 3
        }
        for node, chain in chains.items():
            if chain is None:
                expected_nodes.append((scope, str(node), None, None, None))
                continue
            root = chain[-1]
            expected_nodes.append(
                (scope, str(node), str(root), len(chain) - 1, parents[root] is not None)
            )
            expected_paths.append(
                (scope, str(node), node in path_by_root.get(root, []))
            )
    resolved_df = forest.nodes.select("scope", "node", "root", "depth", "dangling")
    assert_same_rows(collect_rows(resolved_df), expected_nodes)
    node_id = F.col("node").cast("int")
    flagged_df = forest.with_path_to(F.when(node_id % 3 > 0, node_id), "on_path")
    assert_same_rows(
        collect_rows(flagged_df.select("scope", "node", "on_path")), expected_paths
    )


def test_connected_components_handles_long_path_star_and_random_edges(spark):
    rng = Random(9)
    path = rng.sample(range(100), 100)
    pairs = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (500, 500),
    ]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges = [(f"{a:03d}", f"{b:03d}") for a, b in rng.sample(pairs, len(pairs))]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    components_df = connected_components(make_df(spark, edges, "a string, b string"))
    assert_same_rows(collect_rows(components_df), expected)


def test_frequent_pairs_are_exact_with_large_baskets_and_common_items(spark):
    rng = Random(2)
    rows = [(rng.randrange(40), rng.randrange(60)) for _ in range(260)]
    rows += [(100, item) for item in range(80)] + [
        (101, item) for item in range(30, 90)
    ]
    rows += [(basket, 0) for basket in range(40)]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[item].add(basket)
    expected = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b]))
        for a, b in combinations(sorted(baskets), 2)
        if len(baskets[a] & baskets[b]) > 1
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, rows, "basket bigint, item bigint"), tile_size=8
    )
    assert_same_rows(collect_rows(pairs_df), expected)


def test_pair_generation_skips_largest_basket(spark):
    # Generating all pairs for this basket would produce 20 billion rows.
    items_df = spark.range(200_000).withColumnRenamed("id", "item")
    large_basket_df = items_df.withColumn("basket", F.lit(-1))
    two_item_baskets_df = items_df.withColumn("basket", F.floor(F.col("item") / 2))
    assert (
        find_frequent_pairs(large_basket_df.union(two_item_baskets_df)).count()
        == 100_000
    )

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from rostermend.operators import graphs, joins
from rostermend.operators.as_of import with_next_event
from rostermend.operators.crowding import SKEW_ROW_THRESHOLD, SkewedKeys, changed
from rostermend.operators.graphs import (
    connected_components,
    find_reachable_items,
    cyclic_components,
)
from rostermend.operators.rows import (
    collapse_copies,
    expand_copies,
    latest_per_key,
    ensure_parallelism,
)
from rostermend.operators.similarity import find_similar_texts
from rostermend.storage.scratch import materialize
from tests.by_hand import edit_distance
from tests.support import to_multiset, create_df

EDGES_SCHEMA = "source string, target string"


def compute_shortest_distances(start, adjacency):
    """Return BFS distances from `start`, including `start` only if a cycle leads back to it."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {
            neighbor for node in frontier for neighbor in adjacency[node]
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def test_joins_match_nested_loop_reference(spark):
    rng = random.Random(1)
    left, right = (
        [(rng.choice(keys), rng.randrange(3)) for _ in range(30)]
        for keys in (["a", "b", "", None], ["b", "c", None])
    )
    desired_df = create_df(spark, "key string, wanted int", left)
    observed_df = create_df(spark, "key string, found int", right)
    matched = [
        (key, desired, observed)
        for key, desired in left
        for right_key, observed in right
        if key == right_key
    ]
    unmatched = [row for row in left if row[0] not in dict(right)]

    assert to_multiset(joins.missing(desired_df, observed_df, "key")) == to_multiset(
        unmatched
    )
    assert to_multiset(joins.present(desired_df, observed_df, "key")) == to_multiset(
        left
    ) - to_multiset(unmatched)
    assert to_multiset(
        joins.left_outer_join(desired_df, observed_df, "key")
    ) == to_multiset(matched + [(*r, None) for r in unmatched])
    changed_df = changed(
        desired_df, observed_df, "key", where=col("wanted") != col("found")
    )
    assert to_multiset(changed_df) == to_multiset(
        [row for row in matched if row[1] != row[2]]
    )


def test_skew_join_isolates_only_keys_above_threshold_and_preserves_rows(spark):
    regular_rows = [("a",)] * SKEW_ROW_THRESHOLD
    skewed_rows = [("b",)] * (SKEW_ROW_THRESHOLD + 1)
    desired_df = create_df(spark, "wanted string", [("a",), ("b",), ("c",), (None,)])

    def collect_join_inputs(*dfs):
        return [to_multiset(df) for df in dfs]

    def split_by_skew(rows):
        observed_df = create_df(spark, "key string", rows)
        skewed_keys = SkewedKeys(observed_df, "key")
        return skewed_keys.join(
            desired_df, observed_df, "wanted", collect_join_inputs, collect_join_inputs
        )

    assert split_by_skew(regular_rows) == [
        [to_multiset(desired_df), to_multiset(regular_rows)]
    ]
    assert split_by_skew(regular_rows + skewed_rows) == [
        [to_multiset([("a",), ("c",), (None,)]), to_multiset(regular_rows)],
        [to_multiset([("b",)]), to_multiset(skewed_rows)],
    ]


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(0, 100, 1, parallelism + 1)
    assert ensure_parallelism(partitioned_df) is partitioned_df


def test_expand_and_collapse_copies_round_trip_across_chunks(spark):
    counts = [("one", 1), (None, 2), ("chunk", 100_000), ("many", 250_001)]
    df = create_df(spark, "value string, n_copies bigint", counts)
    assert to_multiset(collapse_copies(expand_copies(df))) == to_multiset(counts)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "value string, key int, at int",
        [("old", 1, 1), (None, 1, 2), ("x", 2, 0)],
    )
    assert to_multiset(latest_per_key(df, ["key"], ["at"])) == to_multiset(
        [(None, 1, 2), ("x", 2, 0)]
    )


@pytest.mark.parametrize(
    "happenings", [("abd", 60), ("aaaaaaabd", 120)], ids=["few", "crowded"]
)
def test_as_of_join_finds_next_event_in_same_or_later_time_bucket(spark, happenings):
    rng = random.Random(2)
    start = datetime(1969, 12, 31, 23, 50, tzinfo=timezone.utc)
    rows, events = (
        [
            (rng.choice(keys), start + timedelta(seconds=20 * rng.randrange(90)))
            for _ in range(n)
        ]
        for keys, n in (("abc", 150), happenings)
    )

    def find_next_event_time(key, min_ts):
        return min(
            (ts for event_key, ts in events if event_key == key and ts >= min_ts),
            default=None,
        )

    expected = [(*row, find_next_event_time(*row)) for row in rows]
    input_dfs = (
        create_df(spark, "key string, at timestamp", side) for side in (rows, events)
    )
    assert to_multiset(
        with_next_event(*input_dfs, "key", "at", "next_at")
    ) == to_multiset(expected)


def create_items_df(spark, nodes):
    return create_df(
        spark,
        "node string, item string, depth int",
        [(node, node, 0) for node in nodes],
    )


def test_reachability_handles_long_chains_cycles_and_shortcuts(spark):
    edges = [(f"n{i}", f"n{i + 1}") for i in range(300)]
    edges += [(f"r{i}", f"r{(i + 1) % 200}") for i in range(200)]
    edges += [("n20", "n15"), ("n2", "n5"), ("loop", "loop"), ("n0", "n1")]
    adjacency = defaultdict(set)
    item_nodes = {"n300", "n17", "r0", "r77", "loop", "alone"}
    for source, target in edges:
        adjacency[source].add(target)
    expected = [
        (source, *node_distance)
        for source in adjacency.keys() | item_nodes
        for node_distance in (
            compute_shortest_distances(source, adjacency) | {source: 0}
        ).items()
        if node_distance[0] in item_nodes
    ]
    assert to_multiset(
        find_reachable_items(
            create_df(spark, EDGES_SCHEMA, edges), create_items_df(spark, item_nodes)
        )
    ) == to_multiset(expected)


def test_reachability_through_hub_does_not_materialize_all_node_pairs(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges = [
        edge for i in range(1000) for edge in ((f"up{i}", "hub"), ("hub", f"down{i}"))
    ]
    items_df = create_items_df(spark, [f"down{i}" for i in range(1000)]).withColumn(
        "item", lit("one")
    )
    assert (
        find_reachable_items(create_df(spark, EDGES_SCHEMA, edges), items_df).count()
        == 2001
    )
    # Each input row and each new result row is materialized exactly once.
    assert (
        sum(df.count() for df in materialized_dfs)
        == len(edges) + items_df.count() + 1001
    )


def test_connected_components_handles_chains_hubs_cycles_and_self_loops(spark):
    edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(200)]
    edges += [(f"hub{i}", "hub") for i in range(100)]
    edges += [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("loop", "loop"),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, EDGES_SCHEMA, edges)
    ).collect():
        components[component].add(node)
    nodes = {node for edge in edges for node in edge}
    prefixes = ("chain", "hub", "ring", "loop")
    expected = [
        {node for node in nodes if node.startswith(prefix)} for prefix in prefixes
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_cyclic_components_groups_mutually_reachable_nodes(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(75)]
    edges += [
        (f"{cycle}{i}", f"{cycle}{(i + 1) % 40}") for cycle in "ab" for i in range(40)
    ]
    edges += [("a0", "bridge"), ("bridge", "b0"), ("b1", "n1"), ("loop", "loop")]
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    reachable = {
        node: compute_shortest_distances(node, adjacency)
        for edge in edges
        for node in edge
    }
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    components = defaultdict(set)
    for node, component in cyclic_components(
        create_df(spark, EDGES_SCHEMA, edges)
    ).collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, expected - {frozenset()})
    )


@pytest.mark.parametrize(("max_edits", "crowding"), [(2, 1000), (2, 2), (1, 1)])
def test_similarity_join_finds_all_matches_regardless_of_bucket_splits(
    spark, max_edits, crowding
):
    rng = random.Random(3)
    left, right = (
        {
            (
                rng.choice("xxxy"),
                "".join(rng.choices("aabé\U0001f33f", k=rng.randrange(9))),
            )
            for _ in range(250)
        }
        for _ in range(2)
    )
    left.add(("x", "long" * 500))
    right.add(("x", "lung" + "long" * 499))
    expected = [
        (left_block, left_text, right_text, distance)
        for left_block, left_text in left
        for right_block, right_text in right
        if left_block == right_block
        and abs(len(left_text) - len(right_text)) <= max_edits
        if (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    input_dfs = (
        create_df(spark, "block string, text string", side) for side in (left, right)
    )
    assert to_multiset(
        find_similar_texts(*input_dfs, max_edits, crowding)
    ) == to_multiset(expected)

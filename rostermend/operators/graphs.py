"""Reachability and connected components for graphs with ``source`` to ``target`` edges.

Pointer jumping traverses long chains in few iterations. Each iteration is materialized to shared
scratch storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from rostermend.operators.joins import lookup, inner_join
from rostermend.operators.rows import union_by_name
from rostermend.storage.scratch import materialize

# Pointer jumping is not worth its cost on shallow graphs, and jumps would grow unbounded on cycles.
_ROUNDS_BEFORE_DOUBLING = 10
_MAX_JUMP_LENGTH = 2**24
_MAX_UNMERGED_ROUNDS = 16


def find_reachable_items(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``node`` with every direct or reachable ``item`` at its minimum ``depth``.

    Each round propagates the frontier to its parent nodes and keeps candidates that are new or have
    a lower depth, so only result rows are stored, never node pairs. To traverse long chains, each
    node also has one jump pointer to an ancestor, whose distance doubles every round.
    """
    parent_edges = edges.select(
        F.col("target").alias("node"), "source", lit(1).alias("length")
    )
    parent_edges = materialize(parent_edges.distinct(), "steps")
    jumps = parent_edges.groupBy("node", "length").agg(F.min("source").alias("source"))
    endpoints = parent_edges.select(
        posexplode(array("node", "source")).alias("end", "node")
    )
    node_roles = endpoints.groupBy("node").agg(
        (F.min("end") == 0).alias("is_nested"), (F.max("end") == 1).alias("nests")
    )
    items = materialize(lookup(items, node_roles, "node"), "items")
    # Only items of child nodes propagate, and only items of parent nodes can recur as candidates.
    child_items = items.filter("is_nested")
    parent_items = items.filter("nests")
    frontier, reached = child_items, []
    for round_no in count():
        candidates = [_propagate_items(frontier, parent_edges)]
        if round_no >= _ROUNDS_BEFORE_DOUBLING:
            jumps = materialize(_double_jumps(jumps), "leaps")
            candidates.append(
                _propagate_items(union_by_name([child_items, *reached]), jumps)
            )
        visited = union_by_name([parent_items, *reached]).withColumnRenamed(
            "depth", "known"
        )
        depths = union_by_name([*candidates, visited]).groupBy("node", "item")
        depths = depths.agg(
            F.min("depth").alias("depth"), F.min("known").alias("known")
        )
        frontier = materialize(
            depths.filter("known IS NULL OR depth < known").drop("known"), "reached"
        )
        if frontier.isEmpty():
            return _nearest(union_by_name([items, *reached]))
        reached.append(frontier)
        if len(reached) > _MAX_UNMERGED_ROUNDS:
            reached = [materialize(_nearest(union_by_name(reached)), "reached")]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative of its ``component``.

    Uses randomised contraction: each round merges every node into the minimum of itself and its
    neighbours under a new pseudo-random order. This shrinks any graph by a constant factor
    (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020). Neighbours of
    high-degree nodes are aggregated, never collected into a list.
    """
    merges: list[DataFrame] = []
    while True:
        merges.append(
            materialize(_find_min_neighbours(edges, seed=len(merges)), "merges")
        )
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break
    labels = merges.pop()
    for merge in reversed(merges):
        resolved = lookup(merge, labels.toDF("component", "final"), "component")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with a representative of its strongly connected ``component``.

    After trimming sources and sinks, each node is labelled with its minimum descendant and minimum
    ancestor under a pseudo-random order. Edges between different labels cannot be on a cycle and
    are dropped. A label whose two values are equal identifies a complete component, and the
    remaining edges are relabelled. Only one label is stored per node, so large cycles never expand
    into node pairs.
    """
    edges = materialize(edges.distinct(), "edges")
    components: list[DataFrame] = []
    while True:
        edges = _trim_dead_ends(edges)
        labels = _min_reachable_labels(edges, seed=len(components))
        labelled = lookup(edges, labels.toDF("source", "mark"), "source")
        labelled = lookup(labelled, labels.toDF("target", "rival"), "target")
        matched = materialize(
            labelled.filter(F.col("mark") == F.col("rival")).drop("rival"), "edges"
        )
        is_complete = F.col("mark.one") == F.col("mark.other")
        components.append(
            matched.filter(is_complete)
            .select("source", "mark.one")
            .toDF("node", "component")
        )
        edges = matched.filter(~is_complete).select("source", "target")
        if edges.isEmpty():
            return union_by_name(components).distinct()


def _propagate_items(rows: DataFrame, links: DataFrame) -> DataFrame:
    depth = (F.col("depth") + F.col("length")).alias("depth")
    return inner_join(rows, links, "node").select(
        F.col("source").alias("node"), "item", depth
    )


def _double_jumps(leaps: DataFrame) -> DataFrame:
    first_hops = leaps.filter(F.col("length") < _MAX_JUMP_LENGTH).select(
        "node", "source"
    )
    two_hops = lookup(first_hops.toDF("start", "node"), leaps, "node", how="inner")
    return two_hops.select("start", "source", F.col("length") * 2).toDF(
        "node", "source", "length"
    )


def _nearest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node", "item").agg(F.min("depth").alias("depth"))


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Remove source and sink nodes repeatedly while each pass drops at least 10% of the edges.

    This is much cheaper than label propagation and eliminates most of a tree-like graph.
    """
    n_edges = edges.count()
    while True:
        endpoints = edges.select(
            posexplode(array("source", "target")).alias("end", "node")
        )
        node_roles = endpoints.groupBy("node").agg(
            (F.min("end") < F.max("end")).alias("has_both")
        )
        internal_nodes = node_roles.filter("has_both").select("node")
        for endpoint in ("source", "target"):
            edges = lookup(edges, internal_nodes, (endpoint, "node"), how="inner")
        edges = materialize(edges, "edges")
        n_edges_before, n_edges = n_edges, edges.count()
        if n_edges == 0 or n_edges * 10 > n_edges_before * 9:
            return edges


def _hash_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def _min_reachable_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with ``mark``, the unordered pair of its minimum descendant and ancestor.

    In each round a node takes the minimum label from its neighbours and its current minimum node.
    """

    def make_edge(is_forward: bool, node_col: str, neighbour_col: str) -> Column:
        endpoints = F.col(node_col).alias("node"), F.col(neighbour_col).alias("asked")
        return struct(lit(is_forward).alias("is_forward"), *endpoints)

    directions = [
        make_edge(True, "source", "target"),
        make_edge(False, "target", "source"),
    ]
    self_loops = [
        make_edge(is_forward, col, col)
        for is_forward in (True, False)
        for col in edges.columns
    ]
    adjacency = edges.select(inline(array(*directions)))
    keys = ("is_forward", "node")
    labels = materialize(
        edges.select(inline(array(*directions, *self_loops)))
        .groupBy(*keys)
        .agg(
            F.min(_hash_rank("asked", seed)).alias("least"), lit(True).alias("is_news")
        ),
        "marks",
    )
    while not labels.filter("is_news").isEmpty():
        jumps = labels.select(
            *keys, F.col("least.node").alias("asked"), F.col("least").alias("old")
        )
        neighbour_labels = labels.select(*keys, "least").toDF(
            "is_forward", "asked", "least"
        )
        labels = materialize(
            lookup(
                union_by_name([adjacency, jumps]),
                neighbour_labels,
                "is_forward",
                "asked",
            )
            .groupBy(*keys)
            .agg(
                F.min("least").alias("least"),
                (F.min("least") < F.min("old")).alias("is_news"),
            ),
            "marks",
        )
    label_pair = struct(
        F.min("least.node").alias("one"), F.max("least.node").alias("other")
    )
    return labels.groupBy("node").agg(label_pair.alias("mark"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("source", "target")
    ranks = (_hash_rank(endpoint, seed) for endpoint in endpoints)
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), least(*ranks).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, dropping self-loops and duplicates."""
    relabelled = lookup(edges, merge.toDF("source", "one"), "source")
    relabelled = lookup(relabelled, merge.toDF("target", "other"), "target")
    return (
        relabelled.filter(F.col("one") != F.col("other"))
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rostermend.llm.kmeans_tree import KMeansTree
from rostermend.llm.nearest_neighbours import VectorIndex, assign_blocks
from tests.llm import corpus
from tests.support import to_multiset, create_df


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def compute_expected_neighbours(vectors, query_ids, k):
    norms = np.linalg.norm(vectors, axis=1)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / norms / norms[query_id]
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        yield from (
            (query_id, rank, i, float(scores[i]))
            for rank, i in enumerate(ranked_ids[:k], 1)
        )


@pytest.fixture(scope="module")
def vectors():
    """Generate loosely clustered vectors, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    points[::3] = points[0]
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    return create_embeddings_df(spark, enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(table):
    return VectorIndex(
        table, sample_size=1500, branching=6, leaf_size=12, pack_size=300, block_size=25
    )


def test_traversal_visits_each_leaf_once_and_prioritizes_assigned_leaf(vectors):
    tree = KMeansTree(vectors, branching=4, leaf_size=20, seed=0)
    traversals = [list(tree.best_bins(vector)) for vector in vectors[:60]]
    assert all(sorted(order) == list(range(tree.n_leaves)) for order in traversals)
    positions = [
        order.index(leaf)
        for order, leaf in zip(traversals, tree.leaves_of(vectors[:60]))
    ]
    assert tree.n_leaves > 100
    assert np.median(positions) == 0


def test_exhaustive_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    index, table, vectors
):
    actual = index.search(table.filter("vec_id % 50 = 0"), 5, index.n_leaves)
    assert to_multiset(actual) == to_multiset(
        compute_expected_neighbours(vectors, range(0, 3000, 50), 5)
    )


def test_calibrated_search_meets_target_recall_on_held_out_queries(
    index, table, vectors
):
    n_visits = index.calibrate(table.filter("vec_id % 3 = 1"), 5, recall=0.95)
    assert 1 < n_visits < index.n_leaves / 3
    actual = index.search(table.filter("vec_id % 15 = 2"), 5, n_visits).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in compute_expected_neighbours(
            vectors, range(2, 3000, 15), 5
        )
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


def test_pack_is_replicated_only_to_query_blocks_that_probe_it(spark):
    schema = "pack bigint, vec_id bigint, vector string"
    probes = create_df(
        spark, schema, [(0, query_id, "v") for query_id in range(25)] + [(1, 0, "v")]
    )
    packs = create_df(spark, schema, [(pack, 100 + pack, "v") for pack in range(3)])
    probes, packs = assign_blocks(probes, packs, block_size=10)
    assert to_multiset(packs.select("pack", "block")) == to_multiset(
        [(0, 0), (0, 1), (0, 2), (1, 0)]
    )
    assert probes.join(packs, ["pack", "block"]).count() == 26


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 5000,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    df = corpus.with_conflicting_columns(df, "vector", "leaf", "score")
    index = VectorIndex(df, leaf_size=1)
    actual = defaultdict(list)
    for query_id, _, vec_id, score in sorted(index.search(df, 5, n_visits=1).collect()):
        actual[query_id].append((vec_id, round(score, 9)))
    assert actual == {
        0: [(2, 0.6), (2, 0.6), (1, -1)],
        1: [(2, -0.6), (2, -0.6), (0, -1)],
        2: [(0, 0.6), (1, -0.6)],
    }

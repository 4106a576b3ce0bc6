"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A query traverses
the tree in best-bin-first order and is compared only with the leaves it probes. The probe count is
calibrated by increasing it until a sample of the queries reaches the target recall.

The leaves are concatenated and split into equal-sized partitions called *packs*, so a very large
leaf spans several. Each task compares one pack with one block of the queries that probe it and
returns only the top k per query. A pack is therefore replicated once per query block, and skipped
if no query probes it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rostermend.llm.kmeans_tree import KMeansTree, unit
from rostermend.llm.workers import arrow_schema, flat_map, share
from rostermend.session import task_count
from rostermend.storage.scratch import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, leaf int, score double"

_VECTORS_PER_MATMUL = 256
_PAIRS_PER_RESCORING = 8192
# Rounding in a matrix product varies by position, so scores this close to the cutoff are rescored.
_ROUNDING_TOLERANCE = 1e-9


class VectorIndex:
    """An index over a table of (``vec_id``, ``embedding``), materialized in the shared directory.

    The tree is fitted on about ``sample_size`` vectors; only these are collected to the driver. A
    row is excluded if its id or vector is null, if the vector is zero or contains a null or
    non-finite value, or if its dimension is not the most common one. Duplicate rows are separate
    candidates. Other columns are ignored, and an empty index returns no results. Each task compares
    about ``pack_size`` rows with about ``block_size`` queries at a time; neither affects results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_size: int = 32_768,
        branching: int = 32,
        leaf_size: int = 32,
        pack_size: int = 8192,
        seed: int = 0,
        block_size: int = 2048,
    ):
        self._spark = vectors.sparkSession
        self._seed = seed
        self._pack_size = pack_size
        self._block_size = block_size
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        self._length, n_rows = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 1)
        vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == self._length
        )
        sample = self._sample(vectors, sample_size, n_rows).toArrow().sort_by("lot")
        self._tree = KMeansTree(
            _to_matrix(sample, self._length), branching, leaf_size, seed
        )
        self._shared_tree = share(self._spark, self._tree)

        assign_leaves = partial(_assign_leaves, self._shared_tree, self._length)
        indexed = vectors.mapInArrow(
            assign_leaves, "vec_id long, vector array<double>, leaf int"
        )
        indexed = indexed.withColumn("serial", monotonically_increasing_id())
        self._rows = materialize(indexed, "index")
        self._leaf_sizes = np.zeros(self._tree.n_leaves, np.int64)
        for leaf, size in self._rows.groupBy("leaf").count().collect():
            self._leaf_sizes[leaf] = size

    @property
    def n_leaves(self) -> int:
        return self._tree.n_leaves

    def search(self, queries: DataFrame, k: int, n_visits: int) -> DataFrame:
        """Find the ``k`` nearest rows in each query's first ``n_visits`` leaves, excluding its id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity in
        double precision. Ties go to the smaller id. A query probes additional leaves until it has
        ``k`` candidates. Queries use the same schema as the indexed rows; queries with the same id
        share one result list.
        """
        return self._nearest(self._queries(queries), k, n_visits).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> int:
        """Return the minimum ``n_visits`` that reaches ``recall`` on about ``sample_size`` queries.

        The ground truth comes from an exhaustive search of all leaves.
        """
        queries = self._queries(queries)
        sample = materialize(
            self._sample(queries, sample_size, queries.count()), "queries"
        )
        ground_truth = self._nearest(sample.drop("lot"), k, self.n_leaves).groupBy(
            "query_id"
        )
        leaves_by_query = dict(ground_truth.agg(collect_list("leaf")).collect())
        traversals = [
            (self._tree.best_bins(np.array(vector)), leaves_by_query.pop(query_id))
            for query_id, vector, _ in sorted(sample.collect())
            if query_id in leaves_by_query
        ]
        n_required = recall * sum(len(leaves) for _, leaves in traversals)
        n_visits = n_found = 0
        while n_found < n_required and n_visits < self.n_leaves:
            n_found += sum(
                leaves.count(next(traversal)) for traversal, leaves in traversals
            )
            n_visits += 1
        return n_visits

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("vector") == self._length
        )
        return materialize(valid_queries.distinct(), "queries")

    def _sample(self, df: DataFrame, size: int, n_rows: int) -> DataFrame:
        row_hash = xxhash64(lit(self._seed), "vec_id", "vector")
        sampled = df.withColumn("lot", row_hash).filter(
            pmod("lot", lit(max(n_rows, 1))) < size
        )
        return sampled.distinct()

    def _nearest(self, queries: DataFrame, k: int, n_visits: int) -> DataFrame:
        if k < 1:
            raise ValueError("k must be positive")
        probes = flat_map(
            queries.repartition(task_count(self._spark), "vec_id"),
            partial(
                _generate_probes,
                self._shared_tree,
                self._leaf_sizes,
                self._pack_size,
                k,
                n_visits,
            ),
            "pack long, vec_id long, vector array<double>, leaves array<int>",
        )
        probes, packs = assign_blocks(
            materialize(probes, "visits"), self._packs(), self._block_size
        )
        search_pack = partial(
            _search_top_k, self._length, k, arrow_schema(_RESULT_SCHEMA)
        )
        cogrouped = probes.groupBy("pack", "block").cogroup(
            packs.groupBy("pack", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda asking, pack: search_pack(asking, pack), _RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
        )
        return ranked.filter(col("rank") <= k)

    def _packs(self) -> DataFrame:
        sizes = self._leaf_sizes
        starts = sizes.cumsum() - sizes
        layout = pa.table({"leaf": range(len(sizes)), "start": starts, "size": sizes})
        # The layout is safe to broadcast because the sample size bounds the number of leaves.
        df = self._rows.join(broadcast(self._spark.createDataFrame(layout)), "leaf")
        position = col("start") + pmod(xxhash64("serial"), "size")
        pack = floor(position / self._pack_size).alias("pack")
        return df.select(pack, "vec_id", "vector", "leaf")


def assign_blocks(
    probes: DataFrame, packs: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each probe with a ``block`` and replicate each ``pack`` across all of its blocks."""
    block_counts = probes.groupBy("pack").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block_counts = materialize(block_counts, "demand")
    probe_block = pmod(xxhash64("vec_id", "vector"), "n_blocks")
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    return (
        probes.join(block_counts, "pack")
        .withColumn("block", probe_block)
        .drop("n_blocks"),
        packs.join(block_counts, "pack")
        .withColumn("block", all_blocks)
        .drop("n_blocks"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    df = df.select(col("vec_id").cast("long"), vector.alias("vector"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    # Drops zero and non-finite vectors: log(0) is null, and Spark orders NaN above infinity.
    return df.filter(isnotnull("vec_id") & (log(squared_norm) < math.inf))


def _to_matrix(table: pa.Table, length: int) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).reshape(-1, length)


def _assign_leaves(
    tree: Broadcast, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = tree.value.leaves_of(_to_matrix(pa.table(batch), length))
        yield batch.append_column("leaf", pa.array(leaves))


def _generate_probes(
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    pack_size: int,
    k: int,
    n_visits: int,
    query_id: int,
    vector: list[float],
) -> Iterator[tuple]:
    """Yield one row per pack that the query probes, with the leaves to search in that pack."""
    probed_leaves, n_candidates = [], 0
    for count, leaf in enumerate(tree.value.best_bins(np.array(vector))):
        if count >= n_visits and n_candidates > k:
            break
        if leaf_sizes[leaf]:
            probed_leaves.append(leaf)
            n_candidates += leaf_sizes[leaf]
    leaves = np.sort(np.array(probed_leaves, np.int32))
    ends = leaf_sizes.cumsum()[leaves]
    first_packs = (ends - leaf_sizes[leaves]) // pack_size
    last_packs = (ends - 1) // pack_size
    pack_ranges = set(zip(first_packs.tolist(), last_packs.tolist(), strict=True))
    for pack in {
        pack for first, last in pack_ranges for pack in range(first, last + 1)
    }:
        leaf_slice = slice(
            last_packs.searchsorted(pack), first_packs.searchsorted(pack, "right")
        )
        yield pack, query_id, vector, leaves[leaf_slice].tolist()


def _search_top_k(
    length: int, k: int, schema: pa.Schema, asking: pa.Table, pack: pa.Table
) -> pa.Table:
    """Return the pack's top ``k`` rows for each query in ``asking``, within its probed leaves."""
    if not len(asking) or not len(pack):
        return schema.empty_table()
    pack = pack.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    queries = unit(_to_matrix(asking, length))
    vectors = unit(_to_matrix(pack, length))
    query_ids = asking["vec_id"].to_numpy()
    vec_ids = pack["vec_id"].to_numpy()
    best_scores = np.full((len(asking), k), -np.inf)
    best_rows = np.zeros((len(asking), k), np.int64)

    for query_idx, row_idx in _iter_leaf_batches(
        asking["leaves"].combine_chunks(), pack["leaf"].to_numpy()
    ):
        scores = queries[query_idx] @ vectors[row_idx].T
        scores[query_ids[query_idx, None] == vec_ids[row_idx]] = -np.inf
        scores = np.hstack((best_scores[query_idx], scores))
        cutoff = (
            np.maximum(np.partition(scores, -k, axis=1)[:, [-k]], -1)
            - _ROUNDING_TOLERANCE
        )
        rescore_pairs = np.argwhere(scores[:, k:] >= cutoff)
        for start in range(0, len(rescore_pairs), _PAIRS_PER_RESCORING):
            i, j = rescore_pairs[start : start + _PAIRS_PER_RESCORING].T
            scores[i, j + k] = (queries[query_idx[i]] * vectors[row_idx[j]]).sum(axis=1)
        rescored = np.unique(rescore_pairs[:, 0])
        query_idx = query_idx[rescored]
        scores = scores[rescored]
        candidates = np.hstack(
            (best_rows[query_idx], np.tile(row_idx, (len(query_idx), 1)))
        )
        order = np.lexsort((vec_ids[candidates], -scores))[:, :k]
        best_scores[query_idx] = np.take_along_axis(scores, order, axis=1)
        best_rows[query_idx] = np.take_along_axis(candidates, order, axis=1)

    is_found = np.isfinite(best_scores)
    row_idx = best_rows[is_found]
    result_query_ids = query_ids.repeat(is_found.sum(axis=1))
    columns = [
        result_query_ids,
        vec_ids[row_idx],
        pack["leaf"].take(row_idx),
        best_scores[is_found],
    ]
    return pa.table(columns, schema=schema)


def _iter_leaf_batches(
    query_leaves: pa.ListArray, row_leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, row index batch) per probed leaf. ``row_leaves`` must be sorted."""
    probed_leaves = query_leaves.flatten().to_numpy()
    order = probed_leaves.argsort(kind="stable")
    probed_leaves = probed_leaves[order]
    query_idx = query_leaves.value_parent_indices().to_numpy()[order]
    for leaf in np.unique(probed_leaves):
        leaf_start, leaf_end = row_leaves.searchsorted([leaf, leaf + 1])
        leaf_query_idx = query_idx[slice(*probed_leaves.searchsorted([leaf, leaf + 1]))]
        for start in range(leaf_start, leaf_end, _VECTORS_PER_MATMUL):
            yield leaf_query_idx, np.arange(
                start, min(start + _VECTORS_PER_MATMUL, leaf_end)
            )

"""Executor-side tile processing for ``llm.jaccard_join``. Candidate pairs are only built here."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from rostermend.llm.minhash import MinHasher, shingles

TILE_KEY = ("band", "bucket", "low", "high")
# Sentinel band value for tiles that compare texts within one connected component.
WITHIN_COMPONENT = -1

PAIR_SCHEMA = "one long, other long, similarity double"
STAR_EDGE_SCHEMA = "source binary, target binary, n_links long"

_PAIRS_PER_CHUNK = 2**16
_BYTES_PER_COMPARISON = 2**24


def prune(hasher: MinHasher, rows: pa.Table) -> pa.Table:
    """Filter a batch of complete tiles to the rows that belong to at least one candidate pair."""
    rows = rows.sort_by([(name, "ascending") for name in (*TILE_KEY, "block")])
    is_candidate = np.zeros(len(rows), bool)
    for pairs in _iter_candidate_pairs(hasher, rows):
        is_candidate[pairs] = True
    return rows.filter(is_candidate)


def verify_tile(
    hasher: MinHasher, format_links: Callable, schema: pa.Schema, tile: pa.Table
) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity and return the formatted links.

    Shingles are dictionary-encoded and intersected as bitsets, which rules out hash collisions.
    """
    tile = tile.sort_by("block")
    vocabulary: dict[tuple, int] = {}
    shingle_sets = (
        shingles(text, hasher.shingle_words) for text in tile["text"].to_pylist()
    )
    shingle_ids = [
        [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingle_set]
        for shingle_set in shingle_sets
    ]
    bitsets = np.zeros((len(tile), math.ceil(len(vocabulary) / 64)), np.uint64)
    for bitset, ids in zip(bitsets, shingle_ids, strict=True):
        flags = np.zeros(len(bitset) * 64, bool)
        flags[ids] = True
        bitset[:] = np.packbits(flags).view(np.uint64)

    pairs = np.concatenate(list(_iter_candidate_pairs(hasher, tile)))
    chunks = np.array_split(
        pairs, len(pairs) * bitsets[0].nbytes // _BYTES_PER_COMPARISON + 1
    )
    n_common = np.concatenate(
        [
            np.bitwise_count(bitsets[chunk[:, 0]] & bitsets[chunk[:, 1]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    similarity = n_common / (
        np.array([len(ids) for ids in shingle_ids])[pairs].sum(axis=1) - n_common
    )
    is_link = similarity >= hasher.threshold
    return pa.table(
        format_links(tile, pairs[is_link], similarity[is_link]), schema=schema
    )


def as_pairs(tile: pa.Table, links: np.ndarray, similarity: np.ndarray) -> list:
    return [tile["doc"].take(links[:, 0]), tile["doc"].take(links[:, 1]), similarity]


def as_stars(tile: pa.Table, links: np.ndarray, _similarity: np.ndarray) -> list:
    """Return one star edge per linked text.

    Each edge holds the text's digest, its component root's digest and its neighbours' total rows.
    """
    nodes = links.ravel()
    neighbours = links[:, ::-1].ravel()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, nodes, tile["n_rows"].to_numpy()[neighbours])
    roots = np.arange(len(tile))
    while (roots[nodes] != roots[neighbours]).any():
        np.minimum.at(roots, nodes, roots[neighbours])
        roots = roots[roots]
    linked = np.flatnonzero(n_links)
    return [
        tile["digest"].take(linked),
        tile["digest"].take(roots[linked]),
        n_links[linked],
    ]


def _iter_candidate_pairs(hasher: MinHasher, rows: pa.Table) -> Iterator[np.ndarray]:
    """Yield chunks of row index pairs that pass pruning. Rows must be sorted by tile and block."""
    *tile_key, block, component = (
        rows[name].to_numpy() for name in (*TILE_KEY, "block", "family")
    )
    band, _, low, high = tile_key
    # Pair each row with the later rows of a single-block tile, or else with the tile's other block.
    starts = np.where(
        low == high, np.arange(len(rows)) + 1, _run_ends(*tile_key, block)
    )
    pair_counts = _run_ends(*tile_key) - starts
    signatures = hasher.stack(rows["signature"].to_pylist())
    split_points = np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(rows)), split_points):
        sizes = pair_counts[chunk]
        right_indices = (starts[chunk] - sizes.cumsum() + sizes).repeat(
            sizes
        ) + np.arange(sizes.sum())
        pairs = np.column_stack((chunk.repeat(sizes), right_indices))
        left, right = pairs.T
        pairs = pairs[
            (band[left] == WITHIN_COMPONENT) | (component[left] != component[right])
        ]
        yield hasher.prune(signatures, hasher.first_met_in(signatures, pairs, band))


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values in ``columns``."""
    stacked = np.column_stack(columns)
    ends = np.append(
        np.flatnonzero((stacked[1:] != stacked[:-1]).any(axis=1)) + 1, len(stacked)
    )
    return ends.repeat(np.diff(ends, prepend=0))

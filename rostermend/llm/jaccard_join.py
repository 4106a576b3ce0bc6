"""Near-duplicate detection by a Jaccard similarity self-join on word shingles.

Identical texts are deduplicated first. Texts whose MinHash signatures match in a band share an LSH
bucket and become candidates. A Bayesian test on the signatures prunes unlikely pairs, and only the
remaining texts are fetched and compared exactly, so there are no false positives. A verified pair
is a *link*.

Each bucket is split into blocks of bounded size, and a *tile* of two blocks is one unit of work.
Pairs are generated only within a tile, and count only in the first band in which they collide.

A very large group of near duplicates produces an oversized bucket in every band. Small random
blocks of these buckets are compared first, which merges the group into one connected component
(the ``family`` column) in linear time. The buckets then only need cross-component comparisons.
Pairs within a component are compared once, and only if all links are requested.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from rostermend.llm import jaccard_tiles
from rostermend.llm.corpus import (
    KEY,
    as_doc_id,
    join_findings,
    materialize_corpus_steps,
    digest,
    key_columns,
    pack_distinct_documents,
    unpack,
    to_utf8_bytes,
)
from rostermend.llm.jaccard_tiles import (
    PAIR_SCHEMA,
    STAR_EDGE_SCHEMA,
    TILE_KEY,
    WITHIN_COMPONENT,
    as_pairs,
    as_stars,
)
from rostermend.llm.minhash import BYTES_PER_VALUE, MinHasher
from rostermend.llm.workers import arrow_schema, apply_arrow_udf
from rostermend.operators.graphs import connected_components
from rostermend.operators.joins import lookup
from rostermend.operators.rows import union_by_name
from rostermend.storage.scratch import materialize

_BUCKET_KEY = ("band", "bucket")

_ROWS_PER_PRUNING_CALL = 1024
_SMALL_BLOCKS_PER_BLOCK = 8
# Up to this many blocks, replicating each signature per block is cheaper than finding components.
_MAX_DIRECTLY_TILED_BLOCKS = 8


class JaccardJoin:
    """Links texts whose ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Words are case-sensitive and delimited by ASCII whitespace. A text with fewer words than a
    shingle forms a single shingle. Null, empty and blank texts are never linked. The false negative
    rate is about ``tolerance`` at the threshold, and far lower for more similar pairs.
    ``block_texts`` and ``block_words`` are soft limits on the texts and words per block; they do
    not affect the result.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        tolerance: float = 1e-7,
        block_texts: int = 512,
        block_words: int = 200_000,
    ):
        self._hasher = MinHasher(threshold, shingle_words, tolerance)
        self._block_texts = block_texts
        self._block_words = block_words

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return one row per link between distinct texts: ``doc_id``, ``other_id``, ``similarity``.

        Each text is identified by its smallest document id. Use ``classes`` for very large groups
        of near duplicates, where the number of links grows quadratically.
        """

        def build_pairs() -> DataFrame:
            texts = self._distinct(self._signed(docs))
            links = self._links(docs, texts, as_pairs, PAIR_SCHEMA, needs_all=True)
            return links.select(
                as_doc_id(least("one", "other")).alias("doc_id"),
                as_doc_id(greatest("one", "other")).alias("other_id"),
                "similarity",
            )

        return materialize_corpus_steps(docs.sparkSession, "similar-pairs", build_pairs)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the smallest id in the connected component) and ``n_links`` to each row.

        ``n_links`` counts the other rows with a similar text, including identical texts and
        duplicate rows. A row without links uses its own id as ``class_id``. Empty input gives empty
        output. See ``llm.corpus`` for how ids and other columns are handled.
        """
        return unpack(
            join_findings(docs, self._linked(docs, needs_all=True)),
            class_id=as_doc_id(coalesce("first.doc", "doc")),
            n_links=coalesce("n_links", lit(0)),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping one unchanged row for the earliest in each class."""
        duplicates = self._linked(docs, needs_all=False).filter(
            struct(*KEY) > col("first")
        )
        return unpack(
            pack_distinct_documents(docs).join(duplicates, list(KEY), "left_anti")
        )

    def _linked(self, docs: DataFrame, needs_all: bool) -> DataFrame:
        """Return each linked document's ``n_links`` and the ``first`` document of its class.

        If ``needs_all`` is false, the classes are the same but the counts are not reliable.
        """

        def build_classes() -> DataFrame:
            signatures = self._signed(docs)
            texts = self._distinct(signatures)
            star_edges = materialize(
                self._links(docs, texts, as_stars, STAR_EDGE_SCHEMA, needs_all), "stars"
            )
            link_counts = star_edges.groupBy("source").agg(
                F.sum("n_links").alias("n_near")
            )
            linked = lookup(
                texts.select("digest", *KEY, "n_rows"),
                link_counts,
                ("digest", "source"),
            )
            linked = lookup(
                linked, _find_components(star_edges), ("digest", "node")
            ).select(
                "digest",
                struct(*KEY).alias("earliest"),
                coalesce("component", "digest").alias("component"),
                (col("n_rows") - 1 + coalesce("n_near", lit(0))).alias("n_links"),
            )
            linked = materialize(linked.filter("n_links > 0"), "linked")
            first_docs = linked.groupBy("component").agg(
                F.min("earliest").alias("first")
            )
            members = signatures.join(lookup(linked, first_docs, "component"), "digest")
            return members.select(*KEY, "first", "n_links").distinct()

        return materialize_corpus_steps(docs.sparkSession, "classes", build_classes)

    def _signed(self, docs: DataFrame) -> DataFrame:
        minhash_col = apply_arrow_udf(
            self._hasher.sign, "n_words long, signature binary", to_utf8_bytes()
        )
        rows = docs.select(
            *key_columns(), digest("text").alias("digest"), minhash_col.alias("signed")
        )
        return materialize(
            rows.select(*KEY, "digest", "signed.*").filter("n_words > 0"), "signed"
        )

    @staticmethod
    def _distinct(signatures: DataFrame) -> DataFrame:
        """Return one row per text, with its earliest document key and a singleton ``family``."""
        texts = signatures.groupBy("digest", "tie", "n_words", "signature").agg(
            F.min("doc").alias("doc"), count("*").alias("n_rows")
        )
        return materialize(texts, "texts").withColumn("family", xxhash64("digest"))

    def _links(
        self,
        docs: DataFrame,
        texts: DataFrame,
        format_links: Callable,
        ddl: str,
        needs_all: bool,
    ) -> DataFrame:
        """Find links and convert them to output rows with ``format_links``.

        If ``needs_all`` is false, links that do not affect the classes may be skipped.
        """
        members = self._bucket_members(texts)
        is_oversized = col("n_blocks") > _MAX_DIRECTLY_TILED_BLOCKS
        oversized = members.filter(is_oversized)
        tiles = [self._pruned(_assign_all_tiles(members.filter(~is_oversized)), texts)]
        texts = _lookup_texts(texts, docs, union_by_name([oversized, *tiles]))
        if oversized.isEmpty():
            return self._verified(tiles[0], texts, format_links, ddl)

        star_edges = self._verified(
            self._pruned(_assign_small_block_tiles(oversized), texts),
            texts,
            as_stars,
            STAR_EDGE_SCHEMA,
        )
        star_edges = materialize(star_edges, "stars")
        components = lookup(
            texts, _find_components(star_edges), ("digest", "node"), how="inner"
        )
        components = materialize(
            components.select(*KEY, "n_words", xxhash64("component").alias("kin")),
            "kin",
        )
        if needs_all:
            components = materialize(
                _filter_dense_components(components, oversized), "kin"
            )
        texts = lookup(texts, components.drop("n_words"), *KEY)
        texts = texts.withColumn("family", coalesce("kin", "family"))

        pending_members = [_flag_largest_component(oversized, components)]
        if needs_all:
            within_component_cols = {
                "band": lit(WITHIN_COMPONENT),
                "is_settled": lit(False),
            }
            pending_members.append(
                components.withColumnRenamed("kin", "bucket").withColumns(
                    within_component_cols
                )
            )
        tiles.append(self._pruned(self._tiled(union_by_name(pending_members)), texts))
        links = self._verified(union_by_name(tiles), texts, format_links, ddl)
        return links if needs_all else links.union(star_edges)

    def _bucket_members(self, texts: DataFrame) -> DataFrame:
        """Return a row per text and ``band`` with its ``bucket`` and ``n_blocks``.

        Buckets that contain a single text are dropped.
        """
        band_bytes = self._hasher.band_size * BYTES_PER_VALUE
        band = explode(sequence(lit(0), lit(self._hasher.n_bands - 1)))
        bucket = xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        )
        banded = texts.withColumn("band", band).withColumn("bucket", bucket)
        bucket_sizes = banded.groupBy("bucket").agg(
            count("*").alias("n_texts"), self._n_blocks(lit(True)).alias("n_blocks")
        )
        members = banded.join(
            materialize(bucket_sizes.filter("n_texts > 1"), "buckets"), "bucket"
        )
        return materialize(
            members.select(*_BUCKET_KEY, *KEY, "n_words", "n_blocks"), "members"
        )

    def _n_blocks(self, condition: Column) -> Column:
        n_texts = count_if(condition)
        n_words = F.sum(when(condition, col("n_words")))
        blocks_needed = greatest(
            n_texts / self._block_texts, n_words / self._block_words
        )
        return least(ceil(blocks_needed), n_texts)

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Replicate each member to its block's tiles, skipping pairs of ``is_settled`` blocks."""
        members = materialize(members, "members")
        is_settled = col("is_settled")
        block_counts = members.groupBy(*_BUCKET_KEY).agg(
            self._n_blocks(~is_settled).alias("n_open"),
            self._n_blocks(is_settled).alias("n_done"),
        )
        key_hash = xxhash64(*KEY)
        n_open = col("n_open")
        n_done = col("n_done")
        block = when(is_settled, n_open + pmod(key_hash, n_done)).otherwise(
            pmod(key_hash, n_open)
        )
        n_partners = when(is_settled, n_open).otherwise(n_open + n_done)
        rows = lookup(
            members, block_counts.filter(n_open > 0), *_BUCKET_KEY, how="inner"
        )
        rows = rows.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        return _assign_tiles(rows, block, col("partner"))

    def _pruned(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep the tile members that belong to at least one pair that passes the Bayesian test."""
        hasher = self._hasher
        rows = tiles.join(texts.select(*KEY, "signature", "family"), list(KEY))
        # Most tiles contain only two texts, so batch many tiles into each UDF call.
        n_calls = max(1, math.ceil(tiles.count() / _ROWS_PER_PRUNING_CALL))
        rows = rows.withColumn("call", pmod(xxhash64(*TILE_KEY), lit(n_calls)))
        candidates = rows.groupBy("call").applyInArrow(
            lambda batch: jaccard_tiles.prune(hasher, batch), rows.schema
        )
        return materialize(candidates.select(*tiles.columns), "candidates")

    def _verified(
        self, tiles: DataFrame, texts: DataFrame, format_links: Callable, ddl: str
    ) -> DataFrame:
        hasher, schema = self._hasher, arrow_schema(ddl)
        texts_by_tile = tiles.join(texts, list(KEY)).groupBy(*TILE_KEY)
        return texts_by_tile.applyInArrow(
            lambda tile: jaccard_tiles.verify_tile(hasher, format_links, schema, tile),
            ddl,
        )


def _assign_tiles(
    members: DataFrame, block: Column, partner_block: Column
) -> DataFrame:
    low = least(block, partner_block).alias("low")
    high = greatest(block, partner_block).alias("high")
    return members.select(*_BUCKET_KEY, low, high, block.alias("block"), *KEY)


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    rows = members.withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
    return _assign_tiles(rows, pmod(xxhash64(*KEY), "n_blocks"), col("partner"))


def _assign_small_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to small single-block tiles, hashed independently for each band."""
    block = pmod(xxhash64("band", *KEY), col("n_blocks") * _SMALL_BLOCKS_PER_BLOCK)
    return _assign_tiles(members, block, block)


def _lookup_texts(
    texts: DataFrame, docs: DataFrame, candidates: DataFrame
) -> DataFrame:
    texts = materialize(
        texts.join(candidates.select(*KEY).distinct(), list(KEY)), "wanted"
    )
    matched_docs = docs.select(*key_columns(), to_utf8_bytes().alias("text")).join(
        texts, list(KEY), "left_semi"
    )
    return materialize(lookup(texts, matched_docs.distinct(), *KEY), "wanted-texts")


def _find_components(star_edges: DataFrame) -> DataFrame:
    return connected_components(star_edges.filter("source != target").drop("n_links"))


def _filter_dense_components(
    components: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Drop sparse components, such as long chains, that have more pairs than their buckets do."""
    member_counts = (
        bucket_members.join(components, list(KEY)).groupBy("kin", "bucket").count()
    )
    pair_counts = member_counts.groupBy("kin").agg(
        F.sum(F.pow("count", 2)).alias("n_pairs")
    )
    sizes = components.groupBy("kin").count().join(pair_counts, "kin")
    return lookup(
        components,
        sizes.filter("pow(count, 2) <= n_pairs").select("kin"),
        "kin",
        how="inner",
    )


def _flag_largest_component(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    members = bucket_members.join(components.drop("n_words"), list(KEY), "left")
    member_counts = members.dropna(subset="kin").groupBy(*_BUCKET_KEY, "kin").count()
    largest = member_counts.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "kin"))["kin"].alias("largest")
    )
    is_settled = (col("kin") == col("largest")).eqNullSafe(True).alias("is_settled")
    return lookup(members, largest, *_BUCKET_KEY).select(
        *_BUCKET_KEY, *KEY, "n_words", is_settled
    )

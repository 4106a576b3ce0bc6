"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Text that may be duplicated later is partitioned into reference shards of bounded size, and a suffix
automaton is built for each. The automata are distributed to tasks, which stream documents through
them to compute matching statistics. Every maximal match that meets the length threshold is removed.

Streaming every document through every shard would be quadratic, so the text is routed first. Each
threshold-length window has an *anchor*: the minimum hash among its n-grams of half that length
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows with the same anchor form a
*piece*. Identical windows have identical anchors, so it is enough to co-locate pieces by anchor,
and pieces with a unique anchor can be skipped. Hashes are only used for routing; the automata
compare the actual words.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    flatten,
    floor,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rostermend.llm.corpus import (
    KEY,
    join_findings,
    materialize_corpus_steps,
    key_columns,
    unpack,
    to_utf8_bytes,
)
from rostermend.llm.fingerprints import RollingHasher
from rostermend.llm.suffix_automaton import Passage, SuffixAutomaton, build_automaton
from rostermend.llm.workers import (
    arrow_schema,
    apply_arrow_udf,
    flat_map,
    iter_row_tuples,
)
from rostermend.session import SHUFFLE_PARTITIONS
from rostermend.storage.scratch import materialize, materialize_steps

_PASSAGE_COLUMNS = (*KEY, "start", "text")
_SPAN_SCHEMA = "doc long, tie long, start int, end int"
_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

# Together these bound how much reference text is co-located with any one section of a document.
_WORDS_PER_HOME = 512
_MAX_VARIANTS_PER_ANCHOR = 32

_STREAMED_BYTES_PER_TASK = 8 * 2**20

# An anchor or shard is salted only if it exceeds one share, a fraction of an average partition.
# There cannot be more skewed keys than shares, so the table of skewed keys is safe to broadcast.
_SHARES_PER_PARTITION = 16
_SLOTS_PER_SHARE = 64
_PIECES_PER_RUN = 1024

# Bit flags for the roles of a piece.
_STREAMED, _REFERENCE, _SCATTERED = 1, 2, 4


def remove_repeated_spans(
    docs_df: DataFrame,
    min_words: int = 20,
    shard_words: int = 250_000,
    most_broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``n_words``, ``n_removed`` and ``spans``.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier,
    in the same or a previous document. Matching uses the original input and ignores whitespace.
    ``spans`` lists the maximal removed ranges as zero-based word offsets ``start`` and ``end``
    (exclusive). Retained words keep their trailing whitespace.

    ``shard_words`` sets the size of the reference shards. Their automata are broadcast if the total
    size is at most ``most_broadcast_bytes``. Otherwise each is shuffled only to the tasks that need
    it. Neither parameter affects the result.

    Null text stays null and has no words; text with all its words removed becomes empty. No rows
    are dropped. See ``llm.corpus`` for how IDs, duplicate rows and other columns are handled.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")

    def find_duplicate_spans() -> DataFrame:
        texts_df = docs_df.select(*key_columns(), to_utf8_bytes().alias("text"))
        passages_df = _route_passages_to_shards(texts_df, min_words, shard_words)
        automata_df = _build_automata(passages_df.filter("is_reference"))
        spans_df = _find_matching_spans(
            passages_df.filter("NOT is_reference"),
            automata_df,
            min_words,
            most_broadcast_bytes,
        )
        return spans_df.groupBy(*KEY).agg(
            collect_set(array("start", "end")).alias("spans")
        )

    joined_df = join_findings(
        docs_df,
        materialize_corpus_steps(
            docs_df.sparkSession, "repeated-spans", find_duplicate_spans
        ),
    )
    ddl = "kept binary, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
    return unpack(
        joined_df.select(
            "row",
            apply_arrow_udf(
                _remove_spans, ddl, to_utf8_bytes("row.text"), "spans"
            ).alias("cut"),
        ),
        text=coalesce(col("cut.kept").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        spans=col("cut.spans"),
    )


def _route_passages_to_shards(
    texts_df: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return the passages to index in each ``shard`` (``is_reference``) or to match against it."""

    def find_shared_pieces() -> DataFrame:
        ddl = "doc long, tie long, start int, size int, anchor long, wording long"
        pieces_df = materialize(
            flat_map(texts_df, partial(_split_into_pieces, min_words), ddl), "pieces"
        )
        return _assign_homes_and_roles(_salt_hot_anchors(pieces_df))

    def build_passages() -> DataFrame:
        pieces_df = materialize_steps(
            texts_df.sparkSession, "shared-pieces", find_shared_pieces
        )
        routes_df, n_shards = _build_shard_routes(pieces_df, min_words, shard_words)
        return flat_map(
            texts_df.join(materialize(routes_df, "routes"), list(KEY)),
            partial(_extract_passages, min_words, n_shards),
            "shard long, is_reference boolean, doc long, tie long, start int, text binary",
        )

    return materialize_steps(texts_df.sparkSession, "passages", build_passages)


def _split_into_pieces(
    min_words: int, doc: int, tie: int, text: bytes
) -> Iterator[tuple]:
    if len(words := text.split()) < min_words:
        return
    hasher = RollingHasher.of_words(words)
    ngram_hashes = hasher.windows((min_words + 1) // 2)
    n_windows = len(words) - min_words + 1
    shape = (n_windows, len(ngram_hashes) - n_windows + 1)
    strides = ngram_hashes.strides * 2
    anchor_idx = np.ndarray(shape, np.int64, ngram_hashes, strides=strides).argmin(
        1
    ) + np.arange(n_windows)
    bounds = np.concatenate(
        ([0], np.flatnonzero(anchor_idx[1:] != anchor_idx[:-1]) + 1, [n_windows])
    )
    starts = bounds[:-1]
    ends = bounds[1:] + (min_words - 1)
    anchors = ngram_hashes[anchor_idx[starts]]
    content_hashes = hasher.between(starts, ends)
    yield doc, tie, starts, ends - starts, anchors, content_hashes


def _salt_hot_anchors(pieces_df: DataFrame) -> DataFrame:
    """Add a salt column, ``lot``, that is set for hot anchors and null otherwise.

    Anchors are counted by hash bucket so that the counts combine map-side before the shuffle. An
    anchor in the same bucket as a hot anchor is salted too, which does not affect the result.
    """
    n_buckets = _SLOTS_PER_SHARE * _target_split_count(pieces_df.sparkSession)
    pieces_df = pieces_df.withColumn("slot", pmod(xxhash64("anchor"), lit(n_buckets)))
    bucket_counts_df = materialize(pieces_df.groupBy("slot").count(), "slots")
    threshold = _skew_threshold(bucket_counts_df, "count", at_least=_PIECES_PER_RUN)
    salt_counts_df = bucket_counts_df.select(
        "slot", ceil(col("count") / threshold).alias("n_lots")
    )
    hot_buckets_df = F.broadcast(salt_counts_df.filter("n_lots > 1"))
    # Give adjacent pieces the same salt so that a duplicated passage is still streamed as a unit.
    run_hash = xxhash64(floor(monotonically_increasing_id() / _PIECES_PER_RUN))
    salted_df = pieces_df.withColumn("lot", run_hash).join(
        hot_buckets_df, "slot", "left"
    )
    return salted_df.withColumn("lot", pmod("lot", "n_lots")).drop("slot", "n_lots")


def _assign_homes_and_roles(pieces_df: DataFrame) -> DataFrame:
    """Return the pieces that share an anchor, with ``roles`` flags and a ``home`` routing hash.

    An anchor's home is its first occurrence, which keeps the pieces of a duplicated passage
    together. Only the first piece of each text variant (``wording``) is reference text, so
    duplicates do not grow a shard. An anchor with many variants, such as a boilerplate phrase,
    still would. In that case each variant gets its own home and is also scattered by window hash,
    so that it can match the other variants. Salted anchors are matched across salts the same way.
    """
    salted_key = ("anchor", "lot")
    variant_key = ("wording", "size")
    position_key = (*KEY, "start")
    anchor_window = Window.partitionBy(*salted_key)
    ordered_window = Window.partitionBy(*salted_key, *variant_key).orderBy(
        *position_key
    )
    variant_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("place")
    first_pos = col("first")
    is_skewed = col("is_crowded")
    is_salted = col("lot").isNotNull()
    has_many_variants = (
        count_if("is_first").over(anchor_window) > _MAX_VARIANTS_PER_ANCHOR
    )
    # All the window functions reuse a single shuffle and sort.
    shared_df = (
        pieces_df.repartition(*salted_key)
        .sortWithinPartitions(*salted_key, *variant_key, *position_key)
        .withColumn("is_shared", is_salted | (count("*").over(anchor_window) > 1))
        .filter("is_shared")
        .withColumn("place", struct(*position_key))
        .withColumns(
            {
                "is_first": row_number().over(ordered_window) == 1,
                "first": first(position).over(variant_window),
                "last": last(position).over(variant_window),
            }
        )
        .withColumns(
            {
                "opening": F.min(first_pos).over(anchor_window),
                "closing": F.max(first_pos).over(anchor_window),
                "is_crowded": is_salted | has_many_variants,
            }
        )
    )
    home = when(is_skewed, first_pos).otherwise(col("opening"))
    is_needed_later = (first_pos < col("last")) | (
        ~is_skewed & (first_pos < col("closing"))
    )
    role_conditions = {
        _STREAMED: first_pos > home,
        _REFERENCE: is_needed_later,
        _SCATTERED: is_skewed,
    }
    roles = sum(
        condition.cast("int") * role for role, condition in role_conditions.items()
    )
    # A variant's first piece covers all duplicate rows of its document.
    return shared_df.filter(col("is_first") | (position > first_pos)).select(
        *position_key,
        "size",
        when(col("is_first"), roles).otherwise(_STREAMED).alias("roles"),
        xxhash64(home.withField("start", floor(home["start"] / _WORDS_PER_HOME))).alias(
            "home"
        ),
    )


def _build_shard_routes(
    pieces_df: DataFrame, min_words: int, shard_words: int
) -> tuple[DataFrame, int]:
    """Return per-document ``routes`` (start, size, shard, roles per piece) and the shard count."""

    def sum_words_for_role(role: int, n_words: Column) -> Column:
        return F.sum(when(col("roles").bitwiseAND(role) > 0, n_words).otherwise(0))

    window_words = (col("size") - min_words + 1) * min_words
    reference_words = sum_words_for_role(_REFERENCE, col("size")) + sum_words_for_role(
        _SCATTERED, window_words
    )
    (max_words,) = pieces_df.agg(reference_words).first()
    n_shards = math.ceil((max_words or 1) / shard_words)

    route = array("start", "size", pmod("home", lit(n_shards)).cast("int"), "roles")
    return (
        pieces_df.groupBy(*KEY).agg(flatten(collect_set(route)).alias("routes")),
        n_shards,
    )


def _extract_passages(
    min_words: int, n_shards: int, doc: int, tie: int, text: bytes, routes: list[int]
) -> Iterator[tuple]:
    words = text.split()
    window_shards = None
    spans_by_target = defaultdict(list)
    for start, size, shard, roles in zip(*[iter(routes)] * 4, strict=True):
        if roles & _STREAMED:
            spans_by_target[shard, False].append((start, start + size))
        if roles & _REFERENCE:
            spans_by_target[shard, True].append((start, start + size))
        if roles & _SCATTERED:
            if window_shards is None:
                window_shards = (
                    RollingHasher.of_words(words).windows(min_words) % n_shards
                )
            for offset in range(start, start + size - min_words + 1):
                for is_reference in (False, True):
                    spans_by_target[int(window_shards[offset]), is_reference].append(
                        (offset, offset + min_words)
                    )
    for (shard, is_reference), spans in spans_by_target.items():
        for start, end in _merge_spans(sorted(spans)):
            yield shard, is_reference, doc, tie, start, b" ".join(words[start:end])


def _build_automata(references_df: DataFrame) -> DataFrame:
    """Build a serialized ``automaton`` for each ``shard``, with its size in ``n_bytes``."""
    ddl = "shard long, automaton binary, n_bytes long"
    schema = arrow_schema(ddl)

    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        automaton = build_automaton(iter_row_tuples(passages.select(_PASSAGE_COLUMNS)))
        return pa.table(
            [passages["shard"][:1], [automaton], [len(automaton)]], schema=schema
        )

    earliest_df = references_df.groupBy("shard", "text").agg(
        F.min(struct(*KEY, "start")).alias("at")
    )
    shard_groups = earliest_df.select("shard", "at.*", "text").groupBy("shard")
    return materialize(
        shard_groups.applyInArrow(build_shard_automaton, ddl), "automata", group_rows=8
    )


def _find_matching_spans(
    passages_df: DataFrame,
    automata_df: DataFrame,
    min_words: int,
    most_broadcast_bytes: int,
) -> DataFrame:
    """Match passages against their shard's automaton, salting hot shards (``lane``) across tasks."""
    shard_bytes = F.sum(F.length("text")).alias("load")
    shard_sizes_df = materialize(passages_df.groupBy("shard").agg(shard_bytes), "loads")
    threshold = _skew_threshold(
        shard_sizes_df, "load", at_least=_STREAMED_BYTES_PER_TASK
    )
    salt_counts_df = shard_sizes_df.select(
        "shard", ceil(col("load") / threshold).alias("n_lanes")
    )
    hot_shards_df = F.broadcast(salt_counts_df.filter("n_lanes > 1"))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_shards_df, "shard", "left").fillna({"n_lanes": 1})

    row_id = monotonically_increasing_id()
    salted_df = add_salt_count(passages_df.withColumn("lane", xxhash64(row_id)))
    salted_df = salted_df.select(
        "shard", pmod("lane", "n_lanes").alias("lane"), *_PASSAGE_COLUMNS
    )

    (n_bytes,) = automata_df.agg(F.sum("n_bytes")).first()
    automata_df = automata_df.select("shard", "automaton")
    broadcast = None
    if (n_bytes or 0) <= most_broadcast_bytes:
        broadcast = passages_df.sparkSession.sparkContext.broadcast(
            dict(automata_df.collect())
        )
        salted_df = salted_df.withColumn("automaton", lit(None).cast("binary"))
    else:
        salt = explode(sequence(lit(0), col("n_lanes") - 1)).alias("lane")
        replicated_df = add_salt_count(automata_df).select("shard", salt, "automaton")
        salted_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)

    # Replicated automaton rows have a null doc, so they sort just before their shard's passages.
    salted_df = salted_df.repartition("shard", "lane").sortWithinPartitions(
        "shard", "doc"
    )
    matcher = _ShardMatcher(min_words, broadcast)
    return flat_map(
        salted_df.select("shard", "automaton", *_PASSAGE_COLUMNS), matcher, _SPAN_SCHEMA
    )


def _target_split_count(spark: SparkSession) -> int:
    return _SHARES_PER_PARTITION * int(spark.conf.get(SHUFFLE_PARTITIONS))


def _skew_threshold(sizes_df: DataFrame, column: str, at_least: int) -> int:
    """Return the size above which a key is salted, based on the total of ``column``."""
    (total,) = sizes_df.agg(F.sum(column)).first()
    return max(
        math.ceil((total or 0) / _target_split_count(sizes_df.sparkSession)), at_least
    )


class _ShardMatcher:
    """Matches rows sorted by shard, keeping one automaton loaded at a time."""

    def __init__(self, min_words: int, broadcast: Broadcast | None):
        self._min_words = min_words
        self._broadcast = broadcast
        self._shard = self._automaton = None

    def __call__(
        self, shard: int, automaton_bytes: bytes | None, *passage: *Passage
    ) -> Iterator[tuple]:
        if shard != self._shard:
            self._shard = shard
            self._automaton = SuffixAutomaton(
                automaton_bytes or self._broadcast.value[shard]
            )
        if automaton_bytes is None:
            doc, tie, start, _ = passage
            lengths = enumerate(self._automaton.matching_statistics(passage), start + 1)
            matches = (
                (end - length, end)
                for end, length in lengths
                if length >= self._min_words
            )
            for span in _merge_spans(matches):
                yield doc, tie, *span


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    if not spans:
        return None, len(text.split()), 0, []
    words, spans = _WORD_AND_SPACE.findall(text), _merge_spans(sorted(spans))
    retained_starts = [0, *(end for _, end in spans)]
    retained_ends = [*(start for start, _ in spans), len(words)]
    segments = [
        b"".join(words[start:end])
        for start, end in zip(retained_starts, retained_ends, strict=True)
    ]
    indent = text[: len(text) - len(text.lstrip())] if segments[0] else b""
    return (
        indent + b"".join(segments),
        len(words),
        sum(end - start for start, end in spans),
        spans,
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    starts, ends = [], []
    for start, end in spans:
        if not ends or start > ends[-1]:
            starts.append(start)
            ends.append(end)
        elif end > ends[-1]:
            ends[-1] = end
    return list(zip(starts, ends, strict=True))

"""Exact and fuzzy line-level deduplication by edit distance.

Two lines within ``k`` edits become identical after deleting at most ``k`` characters from each.
Lines are therefore joined on the hashes of these deletion variants, and each candidate pair is then
verified by edit distance (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries",
2007).

A line has as many variants as characters, so two lossless filters run first. Identical lines are
deduplicated to their first occurrence. Lines that share no segment with another line are then
skipped, since ``k`` edits leave at least one of ``k + 1`` segments unchanged.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rostermend.llm.corpus import (
    KEY,
    WORD_PATTERN,
    join_findings,
    materialize_corpus_steps,
    digest,
    key_columns,
    unpack,
)
from rostermend.llm.fingerprints import RollingHasher
from rostermend.llm.workers import apply_arrow_udf, flat_map
from rostermend.operators.rows import union_by_name
from rostermend.session import task_count
from rostermend.storage.scratch import materialize

_LINE_KEY = (*KEY, "line_no")


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove duplicate lines from each ``text`` and add ``n_lines`` and ``removed_lines``.

    A line is removed if an earlier line, in the same or another document, is within ``max_edits``
    code point insertions, deletions or substitutions. Comparisons use the original input, so a
    removed line still causes its own later duplicates to be removed. Lines are split on ``\\n`` and
    numbered from 0. Lines that are blank or shorter than ``min_chars`` are ignored. Each candidate
    line costs O(length ** ``max_edits``), so keep ``max_edits`` at 1 unless all lines are short.

    A null text stays null and has no lines; a text with all lines removed becomes empty. Every row
    is returned. See ``llm.corpus`` for how ids, duplicate rows and other columns are handled.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    find_duplicates = partial(_find_duplicate_lines, docs, max_edits, min_chars)
    rows = join_findings(
        docs,
        materialize_corpus_steps(docs.sparkSession, "repeated-lines", find_duplicates),
    )
    removed_line_nos = coalesce("removed_lines", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so each text is split only once, even if Spark inlines
    # this expression into a downstream filter.
    lines = split("row.text", "\n")
    text = when(size(removed_line_nos) > 0, transform(array(lines), rebuild_text)[0])
    return unpack(
        rows,
        text=text.otherwise(col("row.text")),
        n_lines=coalesce(array_size(lines), lit(0)),
        removed_lines=removed_line_nos,
    )


def within_edits(one: str, other: str, edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``edits``. Linear in the string length."""
    if abs(len(one) - len(other)) > edits:
        return False
    if one == other or edits == 0:
        return one == other
    prefix_len = len(commonprefix((one, other)))
    return any(
        within_edits(
            one[prefix_len + left_skip :], other[prefix_len + right_skip :], edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return ``removed_lines`` for each document that contains duplicate lines."""
    lines = (
        docs.select(*key_columns(), "text")
        .select(*KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("length", length("line"))
        .filter(col("line").rlike(WORD_PATTERN) & (col("length") >= min_chars))
        .select(struct(*_LINE_KEY).alias("place"), "line", "length")
    )
    line_hashes = materialize(
        lines.select(
            "place", digest("line").alias("digest"), _segment_hashes(max_edits)
        ),
        "lines",
    )
    first_occurrences = line_hashes.groupBy("digest").agg(
        F.min(struct("place", "segments")).alias("earliest"),
        count("*").alias("n_places"),
    )
    distinct_lines = materialize(
        first_occurrences.select("digest", "earliest.*", "n_places"), "distinct-lines"
    )
    repeated_lines = distinct_lines.filter("n_places > 1").select(
        "digest", col("place").alias("earliest")
    )
    duplicates = (
        line_hashes.join(repeated_lines, "digest")
        .filter("place > earliest")
        .select("place")
    )
    if max_edits:
        candidates = lines.join(
            _find_lines_with_shared_segment(distinct_lines), "place", "left_semi"
        )
        candidates = candidates.select(
            "place", make_valid_utf8("line").alias("line")
        ).distinct()
        duplicates = duplicates.union(
            _find_near_duplicates(materialize(candidates, "suspects"), max_edits)
        )
    line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
    return duplicates.select("place.*").groupBy(*KEY).agg(line_numbers)


def _segment_hashes(max_edits: int) -> Column:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    Segments are generated for each possible length of the shorter line. The prefix and suffix are
    anchored to the ends of the line; inner segments may shift, so they are hashed at each offset.
    """
    hashes = []
    for shorter_len in (
        col("length") - length_diff for length_diff in range(max_edits + 1)
    ):
        segment_len = floor(shorter_len / (max_edits + 1)).cast("int")
        segments = [
            (0, left("line", segment_len)),
            (max_edits, right("line", segment_len)),
        ] + [
            (index, substring("line", segment_len * index + 1 + offset, segment_len))
            for index in range(1, max_edits)
            for offset in range(-max_edits, max_edits + 1)
        ]
        hashes += [
            xxhash64(shorter_len, lit(index), segment) for index, segment in segments
        ]
    return array_distinct(array(*hashes)).alias("segments")


def _find_lines_with_shared_segment(distinct_lines: DataFrame) -> DataFrame:
    segments = distinct_lines.select("place", explode("segments").alias("segment"))
    shared_segments = (
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    line_keys = segments.join(
        materialize(shared_segments, "segments"), "segment"
    ).select("place")
    return materialize(line_keys.distinct(), "places")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the key (``place``) of each distinct line within ``max_edits`` of an earlier line."""
    variants = flat_map(
        lines.select("place.*", "line").repartition(
            task_count(lines.sparkSession), *_LINE_KEY
        ),
        partial(_generate_deletion_variants, max_edits=max_edits),
        "doc long, tie long, line_no int, n_deleted int, gaps long, variant long",
    ).select(struct(*_LINE_KEY).alias("place"), "n_deleted", "gaps", "variant")
    # Lines are distinct, so window partitions are bounded by line length and alphabet size, not by
    # corpus size.
    variants_with_counts = variants.withColumn(
        "n_rows", count("*").over(Window.partitionBy("variant"))
    )
    shared_variants = materialize(
        variants_with_counts.filter("n_rows > 1").drop("n_rows"), "variants"
    )
    pairs = _generate_candidate_pairs(shared_variants, max_edits).join(lines, "place")
    pairs = pairs.join(lines.toDF("leader", "earlier_line"), "leader")
    is_near_duplicate = apply_arrow_udf(
        partial(within_edits, edits=max_edits), "boolean", "line", "earlier_line"
    )
    return (
        pairs.select("place", is_near_duplicate.alias("is_near"))
        .filter("is_near")
        .select("place")
    )


def _generate_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line (``place``) with earlier representatives (``leader``) of its variants.

    This avoids a full self-join per variant. The distance between two lines that share a variant
    depends only on their deletion positions (``gaps``), so the earliest line with the same gaps
    represents the group. Lines that both used all ``max_edits`` deletions must also match on gaps.
    """
    representatives = variants.groupBy("variant", "n_deleted", "gaps").agg(
        F.min("place").alias("leader")
    )
    representatives = materialize(representatives, "leaders")
    has_edits_left = col("n_deleted") < max_edits
    candidate_dfs = (
        variants.join(representatives, ["variant", "n_deleted", "gaps"]),
        variants.join(representatives.filter(has_edits_left), "variant"),
        variants.filter(has_edits_left).join(representatives, "variant"),
    )
    pairs = union_by_name(df.select("place", "leader") for df in candidate_dfs)
    return pairs.filter("leader < place").distinct()


def _generate_deletion_variants(
    doc: int, tie: int, line_no: int, line: str, max_edits: int
) -> Iterator[tuple]:
    """Yield batches of deletion variant hashes, each covering all positions of the last deletion."""
    yield doc, tie, line_no, 0, np.zeros(1, np.int64), RollingHasher.of_characters(
        line
    ).whole()
    for n_prior_deletions in range(max_edits):
        for deleted_positions in combinations(range(len(line)), n_prior_deletions):
            gaps = tuple(position - i for i, position in enumerate(deleted_positions))
            variant = line
            for gap in gaps:
                variant = variant[:gap] + variant[gap + 1 :]
            last_gaps = np.arange(max(gaps, default=0), len(variant))
            hashes = RollingHasher.of_characters(variant).deletions()[last_gaps]
            yield doc, tie, line_no, n_prior_deletions + 1, last_gaps ^ (
                hash(gaps) if gaps else 0
            ), hashes

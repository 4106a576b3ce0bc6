"""Exact edit-distance similarity join that avoids all-pairs comparison within a block.

If a string is split into ``max_edits + 1`` segments, at least one segment appears unchanged, at
nearly the same position, in any match (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are
therefore only compared within buckets that share a segment.

A common segment, such as a frequent surname, produces a skewed bucket. Removing the shared segment
from two similar strings leaves two similar remainders, so skewed buckets are split repeatedly by
the same rule until they are small. No matching pair is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from rostermend.operators.joins import missing, inner_join, present
from rostermend.operators.rows import union_by_name
from rostermend.storage.scratch import materialize

# A bucket is skewed if it would need more than this many comparisons per string.
COMPARISONS_PER_TEXT = 16


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    skew_threshold: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return distinct ``left_text``, ``right_text`` pairs within ``max_edits``, per ``block``.

    Both inputs have the columns ``block`` and ``text``. ``distance`` is the Levenshtein distance
    in code points.
    """
    entries = _bucket_by_length(left, right, max_edits)
    unskewed_parts = []
    while True:
        entries = _bucket_by_segment(entries, max_edits)
        skewed = materialize(
            _find_skewed_buckets(entries, max_edits, skew_threshold), "crowded-buckets"
        )
        if skewed.isEmpty():
            break
        unskewed_parts.append(missing(entries, skewed, "bucket"))
        entries = materialize(
            present(entries, skewed, "bucket").distinct(), "crowded-texts"
        )
    entries = union_by_name([*unskewed_parts, entries])

    def select_side(is_left: bool, alias: str) -> DataFrame:
        texts = entries.filter(col("is_left") == is_left)
        return texts.select("block", "bucket", col("text").alias(alias))

    distance = levenshtein("left_text", "right_text", max_edits)
    return (
        inner_join(
            select_side(True, "left_text"),
            select_side(False, "right_text"),
            "bucket",
            "block",
        )
        .select("block", "left_text", "right_text", distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _bucket_by_length(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Bucket both inputs by block and ``size``, the length of the candidate right-side strings."""

    def build_entries(texts: DataFrame, is_left: bool) -> DataFrame:
        length = F.length("text")
        tolerance = max_edits if is_left else 0
        sizes = sequence(greatest(length - tolerance, lit(0)), length + tolerance)
        deduped = texts.select("block", "text").distinct()
        return deduped.select(
            "*", lit(is_left).alias("is_left"), explode(sizes).alias("size")
        )

    return union_by_name(
        [build_entries(left, True), build_entries(right, False)]
    ).withColumns({"bucket": xxhash64("block", "size"), "rest": col("text")})


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per segment and remove that segment from ``rest``.

    Left-side strings emit every candidate position of a segment. For segment ``n``, it is enough
    to allow ``n`` edits before it and the remaining edits after it.
    """
    segment_idx = col("number")
    shift = col("shift")
    size = col("size")
    rest = col("rest")
    max_shift = when(col("is_left"), segment_idx).otherwise(0)
    start, end = (
        (size * i / (max_edits + 1)).cast("int") for i in (segment_idx, segment_idx + 1)
    )
    in_bounds = (start + shift >= 0) & (end + shift <= F.length(rest))
    within_edit_limit = F.abs(F.length(rest) - size - shift) <= max_edits - segment_idx
    position, width = start + shift + 1, end - start
    return (
        entries.withColumn("number", explode(lit(list(range(max_edits + 1)))))
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .filter(in_bounds & within_edit_limit)
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment_idx, substr(rest, position, width)
                ),
                "rest": overlay(rest, lit(""), position, width),
                "size": size - width,
            }
        )
        .drop("number", "shift")
    )


def _find_skewed_buckets(
    entries: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Return skewed buckets, except those too short to split, where nearly every pair matches."""
    n_left = count_if("is_left").cast("double")
    n_right = count_if(~col("is_left"))
    return (
        entries.filter(col("size") > max_edits)
        .groupBy("bucket")
        .agg(
            (n_left * n_right > skew_threshold * (n_left + n_right)).alias("is_crowded")
        )
        .filter("is_crowded")
    )

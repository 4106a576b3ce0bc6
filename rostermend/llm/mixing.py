"""Mix sources to target weights by systematic sampling (Madow, 1949). Uses no Python UDFs.

Bernoulli sampling would miss a source's target by the square root of its size. Systematic sampling
takes the cumulative sum of the documents' expected copy counts, adds one random offset and emits a
copy at every integer boundary, which reduces the error to about one document.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from rostermend.llm.corpus import (
    KEY,
    key_columns,
    pack_distinct_documents,
    pack,
    unpack,
    word_count,
)
from rostermend.llm.prefix_sums import prefix_sums, ranks
from rostermend.operators.joins import lookup
from rostermend.storage.scratch import materialize, materialize_steps

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(18, 12)"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = ranks(sources, by=[], order=[isnull("source"), "source"])
    weight = lit([float(weight) for weight in cycle])[col("before") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total_share: float = 1.0,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan columns ``size``, ``n_copies``, ``source_size`` and ``target``.

    A ``total_share`` fraction of the total size is allocated to the sources by their ``weights``
    (``source``, ``weight``). Each target is capped at ``most_copies`` times the source size, and
    the excess is redistributed by weight. ``size`` defaults to the word count. Each source is
    sampled in size order, so that the word count, and not only the document count, is near target.

    Null is treated as a regular source. A null text or size counts as 0. A source with no positive
    weight, or of size 0, gets target 0 and no copies; multiple weights for a source are summed.
    Duplicate rows are sampled individually. Results are deterministic for a given input and seed,
    regardless of partitioning. Empty input gives an empty plan, and existing columns with the
    output names are overwritten.
    """
    if total_share < 0 or most_copies < 1:
        raise ValueError(
            "total_share must not be negative, and most_copies must be positive"
        )
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    df = pack(docs, "source", size.alias("size"))
    sources = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    df = lookup(
        df, _compute_target_sizes(sources, weights, total_share, most_copies), "source"
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_copies = least(sampling_rate, lit(most_copies)).cast(_DECIMAL_TYPE)
    tiebreaker = xxhash64(lit(seed), "row.doc_id")
    df = prefix_sums(df, expected_copies, by=["source"], order=["size", tiebreaker])
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    start = col("before") + offset
    n_copies = (floor(start + expected_copies) - floor(start)).cast("int")
    return unpack(df, "size", "source_size", "target", n_copies=n_copies)


def mix_documents(docs: DataFrame, weights: DataFrame, **options: Any) -> DataFrame:
    """Return each document ``n_copies`` times, as computed by ``plan_mix`` with ``options``.

    The plan uses only sizes, so words are counted once and texts are shuffled once. Rows with the
    same id, text and source are returned as copies of one of them.
    """

    def compute_copy_counts() -> DataFrame:
        sizes = docs.select(
            *key_columns("source"), "doc_id", "source", word_count().alias("size")
        )
        plan = plan_mix(materialize(sizes, "sizes"), weights, col("size"), **options)
        return (
            plan.filter("n_copies > 0")
            .groupBy(*KEY)
            .agg(F.sum("n_copies").alias("n_copies"))
        )

    copy_counts = materialize_steps(docs.sparkSession, "copies", compute_copy_counts)
    sampled = pack_distinct_documents(docs, "source").join(copy_counts, list(KEY))
    return unpack(sampled.withColumn("copy", explode(sequence(lit(1), "n_copies"))))


def _compute_target_sizes(
    sources: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling, so uncapped sources absorb the excess of capped ones."""
    weights = weights.filter(col("weight") > 0).groupBy("source")
    weights = weights.agg(F.sum(col("weight").cast("decimal(27, 12)")).alias("weight"))
    sources = materialize(lookup(sources, weights, "source"), "sources")
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    max_size = col("source_size") * max_copies

    scale = 0.0
    while True:
        is_capped = weight * scale > max_size
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight"))).cast("double")
        (next_scale,) = sources.agg(try_divide(remaining, uncapped_weight)).first()
        if next_scale is None or next_scale <= scale:
            target = least(weight * scale, max_size.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale

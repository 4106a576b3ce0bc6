"""Distributed prefix sums and ranks over groups of any size.

A plain window would process each group in a single task. Here the table is range-partitioned into
equal-sized partitions. Each task processes its own partition, and only one subtotal per partition
and group is exchanged. Partitions are materialized first, so executor loss cannot change their
boundaries.

Ties are broken by row content, so reruns are deterministic. Even identical rows are spread across
tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from rostermend.operators.joins import lookup
from rostermend.storage.scratch import materialize, materialize_steps


def prefix_sums(
    df: DataFrame, amount: Column, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows of the same group."""
    partitioned = _range_partition_and_sort(df, by, order).withColumn("_amount", amount)
    subtotals = partitioned.groupBy(*by, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = subtotals.select(
        *by, "_range", _exclusive_prefix_sum(by, "_range").alias("_offset")
    )
    summed = partitioned.withColumn(
        "_within", _exclusive_prefix_sum([*by, "_range"], "_turn")
    )
    summed = lookup(summed, materialize(offsets, "offsets"), *by, "_range")
    return summed.select(*df.columns, (col("_offset") + col("_within")).alias("before"))


def ranks(df: DataFrame, by: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Add ``before``, the 0-based row number within each group. Rows are shuffled once."""
    partitioned = _range_partition_and_sort(df, by, order)
    subtotals = partitioned.groupBy(*by, "_range").agg(
        count("*").alias("_amount"), F.min("_turn").alias("_first")
    )
    offset = (_exclusive_prefix_sum(by, "_range") - col("_first")).alias("_offset")
    offsets = materialize(subtotals.select(*by, "_range", offset), "offsets")
    ranked = lookup(partitioned, offsets, *by, "_range")
    return ranked.select(*df.columns, (col("_offset") + col("_turn")).alias("before"))


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Sort rows, adding a partition id ``_range`` and a consecutive row id ``_turn`` within it."""
    content_hash = xxhash64(struct(*df.columns).cast("string"))
    # Sort first so that identical rows get the same serial numbers if their task is retried.
    presorted = df.withColumn(
        "_place", struct(*order, content_hash)
    ).sortWithinPartitions(*by, "_place")
    presorted = presorted.withColumn("_serial", monotonically_increasing_id())
    partitioned = presorted.repartitionByRange(*by, "_place", "_serial")
    numbered = partitioned.sortWithinPartitions(*by, "_place").select(
        *df.columns,
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_turn"),
    )
    return materialize_steps(df.sparkSession, "ranges", lambda: numbered)


def _exclusive_prefix_sum(by: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - col("_amount")

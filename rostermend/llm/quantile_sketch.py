"""Mergeable quantile sketches as plain tables (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, so every quantile is
accurate to within ``RELATIVE_ERROR``. Sketches merge by adding counts. The result therefore does
not depend on partitioning, and the stored sketch of an earlier crawl can be merged with a new one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, isnotnull, lit, log, when

RELATIVE_ERROR = 0.002

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Count ``n_values`` per group and ``bucket``. Zeros use the null bucket; nulls are dropped."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
    grouped = df.filter(isnotnull(value_col)).groupBy(*by, bucket.alias("bucket"))
    return grouped.agg(count("*").alias("n_values"))


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per ``by`` group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n_values").alias("n_values"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``n_values`` and one quantile column per entry in ``probabilities``.

    A quantile is the smallest value whose cumulative fraction reaches the given probability.
    """
    window = Window.partitionBy(*by)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    cdf = F.sum("n_values").over(window.orderBy("bucket")) / F.sum("n_values").over(
        window
    )
    buckets = merge(sketches, by).withColumns(
        {"value": coalesce(bucket_value, lit(0.0)), "reached": cdf}
    )
    return buckets.groupBy(*by).agg(
        F.sum("n_values").alias("n_values"),
        *(
            F.min(when(col("reached") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )

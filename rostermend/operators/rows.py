"""Operators to deduplicate, replicate, union and select rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from rostermend.session import task_count

COPIES = "n_copies"

_COPIES_PER_CHUNK = 100_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in the ``COPIES`` column."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row by its ``COPIES`` count, which must be positive.

    Counts are split into chunks and repartitioned first, to spread a large count across many tasks.
    """
    copies = col(COPIES)
    max_chunk_size = lit(_COPIES_PER_CHUNK)
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), copies - 1, max_chunk_size))
    )
    chunk_size = least(copies - col("_done"), max_chunk_size).cast("int")
    return (
        chunks.repartition(task_count(df.sparkSession))
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(COPIES, "_done", "_copy")
    )


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: its ``COPIES`` count, or 1 if that column is absent."""
    return col(COPIES) if COPIES in df.columns else lit(1)


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, treating null as a value."""
    return df.select(*columns).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, breaking ties on the remaining columns.

    Uses an aggregation rather than a window, so skewed keys are reduced before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    return spark.range(0, 1, 1, 1).select(inline(records.cast(ArrayType(row_type))))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions to run expensive per-row work on every core.

    Larger scans are returned unchanged, so at most one input partition per core is shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df

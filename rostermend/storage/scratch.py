"""Intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostermend.concurrency import run_concurrently
from rostermend.session import configured, is_local
from rostermend.storage.filesystem import FileSystem, escape_glob

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    folder = f"{_get_checkpoint_dir(spark)}/rostermend-{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(
    rows: DataFrame,
    label: str,
    reader: SparkSession | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch folder and read them back.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts the result if and only if it is small. ``reader`` reads the result
    in another session, e.g. to leave a stateful stream's session, where adaptive execution is off.
    ``group_rows`` caps the rows per Parquet row group, the smallest unit a task can read.
    """
    folder = scratch_folder(rows.sparkSession, label)
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    rows.write.options(**options).parquet(folder)
    return (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(escape_glob(folder))
    )


def materialize_by(rows: DataFrame, label: str, partition_column: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a low-cardinality column, which becomes the last column.

    Filters on that column benefit from partition pruning. Empty partition values become null.
    Each task sorts its rows by the column, so pass only the rows that are needed.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    rows.write.partitionBy(partition_column).parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize_all(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently and return them in argument order."""
    spark = next(iter(dfs_by_label.values())).sparkSession
    writes = (partial(materialize, df, label) for label, df in dfs_by_label.items())
    return run_concurrently(spark, *writes)


def materialize_steps(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate data.

    Each step's shuffle files are deleted as soon as the step is written. Intermediate scratch
    folders are deleted at the end.
    """
    folder = scratch_folder(spark, label)
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df = build_df()
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            FileSystem(spark, folder).remove_folder(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by multiple writes in the block. Lost partitions are recomputed.

    Use ``materialize`` for join results: Spark does not optimize skewed joins in a cached plan.
    """
    try:
        # Populate the cache eagerly so that concurrent writes do not each compute the rows.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rostermend-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()

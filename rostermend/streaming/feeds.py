"""Streaming readers for the input tables, and shared utilities for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rostermend.session import SHUFFLE_PARTITIONS, configured, task_count
from rostermend.storage.scratch import scratch_folder
from rostermend.tables import SCHEMAS, Tables

BACKFILL_BATCHES = 3
MAX_BACKFILL_FILES = 10_000


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores a file that is a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def backfill_feed(
    tables: Tables, table: str, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream an entire table in about ``n_batches`` micro-batches, or more if it is very large.

    A table with enough files is read in place. Otherwise it is first copied into smaller files.
    """
    df, folder = tables[table], tables.path(table)
    spark = df.sparkSession
    if len(df.inputFiles()) < max(n_batches, 2):
        folder = scratch_folder(spark, f"{table}-feed")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / n_batches), MAX_BACKFILL_FILES
    )
    return read_feed(spark, folder, table, files_per_batch)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column`` without a watermark. The state store retains every ID.

    Unlike an aggregation, streaming deduplication shuffles every row, so a heavily duplicated ID
    would overload one task. To limit this skew, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its output and checkpoint in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely. Without one, it
    processes the data available at startup and then stops.
    """

    FEEDS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *feeds: DataFrame) -> StreamingQuery:
        """Start or resume the job, given one stream per input table in ``FEEDS``."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def _run(self, stream: DataFrame, mode: str = "append") -> StreamingQuery:
        writer = (
            stream.writeStream.foreachBatch(self.store_batch)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
        )
        # The first run fixes the number of state partitions, and Spark never coalesces empty ones.
        with configured(self.spark, {SHUFFLE_PARTITIONS: str(task_count(self.spark))}):
            return writer.start()

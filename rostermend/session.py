"""Spark session builders and tuned default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution (AQE) split skewed join keys and regions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding both sorts, if all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing a few dozen region partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Use RocksDB because the streaming deduplication state can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cache more generated code: the same small query plans run for every batch, step and action.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xms2g",
    "spark.ui.showConsoleProgress": "false",
    # Skip local checksum files, which halves the file count of a change set.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Let a streaming query reuse code that was compiled before it started.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from spark-submit."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("rostermend").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        SHUFFLE_PARTITIONS: str(cores),
    }
    return get_session({**LOCAL_SETTINGS, **parallelism_conf, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for stages that AQE cannot size from their input."""
    cores = spark.sparkContext.defaultParallelism
    # On a cluster, defaultParallelism only counts the cores of executors registered so far.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Alerts on the command log for short time windows in which a region has a high failure rate."""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from rostermend.functions.text import region_key
from rostermend.history.commands import is_ok
from rostermend.storage.stored_table import KeyedTable
from rostermend.streaming.feeds import StreamJob, deduplicate_stream

WINDOW = "10 minutes"
MAX_FAILURE_RATE = Fraction(1, 5)


class ApplyFailures(StreamJob):
    """Counts deduplicated log entries per window and region, and upserts the updated counts."""

    FEEDS = ("apply_log",)

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/windows", merge=_latest_counts)

    def start(self, log: DataFrame) -> StreamingQuery:
        entries = log.select(
            "entry_id", "logged_at", "status", region_key().alias("region_key")
        )
        window_counts = (
            deduplicate_stream(entries, "entry_id")
            .groupBy(
                window("logged_at", WINDOW)["start"].alias("window_start"), "region_key"
            )
            .agg(count("*").alias("n_commands"), count_if(~is_ok()).alias("n_not_ok"))
        )
        self.table.start_empty(window_counts.schema)
        return self._run(window_counts, mode="update")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df)

    def result(self) -> DataFrame:
        n_failed = col("n_not_ok")
        n_total = col("n_commands")
        is_alert = (
            n_failed * MAX_FAILURE_RATE.denominator
            > n_total * MAX_FAILURE_RATE.numerator
        )
        return self.table.read().withColumn("is_alert", is_alert)


def _latest_counts(windows: DataFrame) -> DataFrame:
    """Return the latest counts per window and region, using max since counts never decrease."""
    return windows.groupBy("window_start", "region_key").agg(
        F.max("n_commands").alias("n_commands"), F.max("n_not_ok").alias("n_not_ok")
    )

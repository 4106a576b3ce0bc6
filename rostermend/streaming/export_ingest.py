"""Streaming ingestion of export files."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from rostermend.concurrency import run_concurrently
from rostermend.operators.rows import ensure_parallelism, union_by_name
from rostermend.sources.formats import EXPORT_FORMATS
from rostermend.sources.raw_files import (
    OK,
    accepted_records,
    check_files,
    rejected_files,
)
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.storage.stored_table import StoredTable
from rostermend.streaming.feeds import StreamJob

LEDGER = "files"
QUARANTINE = "quarantine"


class ExportIngest(StreamJob):
    """Appends valid files to one typed table per source and quarantines the rest.

    A ledger table lists every file. Each table records its last committed batch ID, so a replayed
    batch skips the tables that already have it. Grant files without a role default to ``role``.
    """

    FEEDS = ("export_files",)

    def __init__(
        self, spark: SparkSession, folder: str, role: str, interval: str | None = None
    ):
        super().__init__(spark, folder, interval)
        self.role = role

    @cached_property
    def tables(self) -> dict[str, StoredTable]:
        names = [*(export.source for export in EXPORT_FORMATS), QUARANTINE, LEDGER]
        return {
            name: StoredTable(self.spark, f"{self.folder}/{name}") for name in names
        }

    def start(self, files: DataFrame) -> StreamingQuery:
        for name, df in self._by_table(check_files(files)).items():
            self.tables[name].start_empty(df.schema)
        return self._run(files)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            validated_df = materialize(
                check_files(ensure_parallelism(batch_df)), "checked-files"
            )
            appends = [
                partial(self.tables[name].append, df, batch_id=batch_id)
                for name, df in self._by_table(validated_df).items()
                if self.tables[name].note("batch_id", -1) < batch_id
            ]
            run_concurrently(self.spark, *appends)

    def result(self) -> DataFrame:
        """Return the number of files and stored records per source and status."""
        files = (
            self.tables[LEDGER]
            .read()
            .select("source", "status", lit(True).alias("is_file"))
        )
        record_dfs = (
            self.tables[export.source]
            .read()
            .select(lit(export.source).alias("source"), lit(OK).alias("status"))
            for export in EXPORT_FORMATS
        )
        return (
            union_by_name([files, *record_dfs])
            .groupBy("source", "status")
            .agg(
                count("is_file").alias("n_files"),
                count_if(col("is_file").isNull()).alias("n_records"),
            )
        )

    def _by_table(self, validated_df: DataFrame) -> dict[str, DataFrame]:
        records_by_source = {
            export.source: accepted_records(validated_df, export, role=self.role)
            for export in EXPORT_FORMATS
        }
        ledger = validated_df.select(
            "file_id", "source", "received_at", "status", "n_records"
        )
        return {
            **records_by_source,
            QUARANTINE: rejected_files(validated_df),
            LEDGER: ledger,
        }

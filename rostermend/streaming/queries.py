"""Queries that backfill a streaming job from the input tables and return its final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostermend.concurrency import run_concurrently
from rostermend.storage.scratch import scratch_folder, scratch_scope
from rostermend.streaming.apply_failures import ApplyFailures
from rostermend.streaming.export_ingest import ExportIngest
from rostermend.streaming.feeds import StreamJob, backfill_feed
from rostermend.streaming.roster_state import RosterState
from rostermend.streaming.unapplied_changes import UnappliedChanges
from rostermend.streaming.user_changes import UserChanges
from rostermend.tables import Tables


def stream_roster_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current desired state of every edited user.

    One row per email address whose latest edit is not a delete. Late older edits have no effect.
    """
    job = RosterState(spark, scratch_folder(spark, "roster-state"))
    return _backfill(job, data_dir)


def stream_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the create or update that each edit requires, without waiting for the nightly run.

    One row per edit that needs a change, as read back from the change sets of all batches.
    """
    accounts = Tables(spark, data_dir).pupil_accounts()
    job = UserChanges(spark, scratch_folder(spark, "user-changes"), accounts)
    return _backfill(job, data_dir)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of the loaded and quarantined export files, and of the loaded records.

    One row per source and status. A valid file is fully loaded into its source's table exactly once.
    """
    job = ExportIngest(
        spark, scratch_folder(spark, "export-ingest"), Tables(spark, data_dir).role
    )
    return _backfill(job, data_dir)


def stream_apply_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return command counts per region and ten-minute window, flagging high failure rates.

    ``is_alert`` is true if over 20% failed or got no response. Late entries update their window.
    """
    job = ApplyFailures(spark, scratch_folder(spark, "apply-failures"))
    return _backfill(job, data_dir)


def stream_unapplied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that were not followed by an accepted command within two days.

    One row per unapplied upsert, with its deadline in ``due_at``. A late-arriving log entry still
    removes the matching edit from the result.
    """
    job = UnappliedChanges(spark, scratch_folder(spark, "unapplied-changes"))
    return _backfill(job, data_dir)


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    tables = Tables(job.spark, data_dir)
    backfills = (partial(backfill_feed, tables, name) for name in job.FEEDS)
    with scratch_scope(job.spark):
        job.start(*run_concurrently(job.spark, *backfills)).awaitTermination()
    return job.result()

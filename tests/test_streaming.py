"""Test that restarts, duplicate deliveries and late data do not change streaming results."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rostermend.streaming.apply_failures import ApplyFailures
from rostermend.streaming.export_ingest import ExportIngest
from rostermend.streaming.feeds import backfill_feed, read_feed
from rostermend.streaming.roster_state import RosterState
from rostermend.streaming.unapplied_changes import UnappliedChanges
from rostermend.streaming.user_changes import UserChanges
from rostermend.tables import Tables
from tests.support import Stop, create_arrow_table, to_multiset, column, read_rows

NOON = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)


def write_landing_file(folder, table, rows):
    landing_dir = Path(folder, "landing", table)
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


def process_available_data(job, folder):
    feeds = (
        read_feed(job.spark, f"{folder}/landing/{name}", name, 1) for name in job.FEEDS
    )
    job.start(*feeds).awaitTermination()
    return job.result()


def edit(change_id, op, offset_hours, **fields):
    timestamp = NOON + timedelta(hours=offset_hours)
    return dict(
        fields, change_id=change_id, op=op, changed_at=timestamp, received_at=timestamp
    )


@pytest.mark.parametrize(
    "kind", [RosterState, UserChanges, ExportIngest, ApplyFailures, UnappliedChanges]
)
def test_stream_restarted_after_batch_write_matches_single_batch_run(
    spark, awkward_tables, folder, kind
):
    job_kwargs = {
        UserChanges: {"accounts": Tables(spark, awkward_tables).pupil_accounts()},
        ExportIngest: {"role": "Desk"},
    }.get(kind, {})
    for table in kind.FEEDS:
        rows = read_rows(awkward_tables, table)
        write_landing_file(f"{folder}/whole", table, rows)
        write_landing_file(folder, table, rows[::2])
        write_landing_file(folder, table, rows[1::2])

    class CrashingJob(kind):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise Stop

    with pytest.raises(StreamingQueryException, match="Stop"):
        process_available_data(
            CrashingJob(spark, f"{folder}/job", **job_kwargs), folder
        )
    resumed_df = process_available_data(
        kind(spark, f"{folder}/job", **job_kwargs), folder
    )
    expected = to_multiset(
        process_available_data(
            kind(spark, f"{folder}/whole/job", **job_kwargs), f"{folder}/whole"
        )
    )
    assert expected
    assert to_multiset(resumed_df) == expected


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, folder):
    job = RosterState(spark, f"{folder}/job")
    newer_changes = [
        edit(1, "delete", 5, email="gone"),
        edit(2, "upsert", 5, email="kept", org="/new"),
    ]
    write_landing_file(folder, "roster_changes", newer_changes)
    assert column(process_available_data(job, folder), "org") == ["/new"]
    older_changes = [
        edit(3, "upsert", 0, email="gone"),
        edit(4, "upsert", 0, email="kept", org="/old"),
    ]
    write_landing_file(folder, "roster_changes", older_changes)
    assert column(process_available_data(job, folder), "org") == ["/new"]


def test_command_matches_change_regardless_of_arrival_order(spark, folder):
    def make_success_entry(address, delay):
        fields = {"action": "user_update", "status": "ok", "target_email": address}
        return {"logged_at": NOON + delay, **fields}

    job = UnappliedChanges(spark, f"{folder}/job")
    one_microsecond = timedelta(microseconds=1)
    initial_changes = [
        edit(1, "upsert", 0, email="just"),
        edit(2, "upsert", 0, email="missed"),
    ]
    write_landing_file(folder, "roster_changes", initial_changes)
    write_landing_file(
        folder,
        "apply_log",
        [
            make_success_entry("AHEAD", timedelta()),
            make_success_entry("missed", -one_microsecond),
        ],
    )
    assert column(process_available_data(job, folder), "email") == ["just", "missed"]
    write_landing_file(
        folder,
        "roster_changes",
        [*initial_changes, edit(3, "upsert", 0, email="ahead")],
    )
    max_delay = timedelta(hours=48)
    write_landing_file(
        folder,
        "apply_log",
        [
            make_success_entry("just", max_delay),
            make_success_entry("missed", max_delay + one_microsecond),
        ],
    )
    assert column(process_available_data(job, folder), "email") == ["missed"]


def test_backfill_processes_all_rows_in_multiple_batches(spark, awkward_tables, folder):
    tables = Tables(spark, awkward_tables)
    query = RosterState(spark, folder).start(backfill_feed(tables, "roster_changes"))
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == tables["roster_changes"].count()


def test_redeliveries_are_deduplicated_before_shuffle_and_counted_once(spark, folder):
    entries = [
        {"entry_id": entry_id, "logged_at": NOON} for entry_id in [1, 2, *[3] * 30_000]
    ]
    write_landing_file(folder, "apply_log", entries)
    job = ApplyFailures(spark, f"{folder}/job")
    query = job.start(read_feed(spark, f"{folder}/landing/apply_log", "apply_log", 1))
    query.awaitTermination()
    assert column(job.result(), "n_commands") == [3]
    (dedup_operator,) = (
        operator
        for operator in query.lastProgress.stateOperators
        if operator.numRowsTotal == 3
    )
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 10

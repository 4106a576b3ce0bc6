"""History reports that read from a directory of input tables.

Two of the reports persist a table, in ``work_dir`` if given or else in a new directory under the
shared scratch location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostermend.history import (
    command_audits,
    commands,
    periods,
    roster_edits,
    snapshots,
)
from rostermend.history.timelines import last_export
from rostermend.storage.scratch import scratch_folder
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables


def merge_roster_changes(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Merge the change feed into the stored ``roster`` and return it, avoiding a full export.

    The latest edit for an address replaces or deletes all of its rows, and replacement rows record
    its ``change_id``. Edits with no address are written to ``unaddressed``. The merge is idempotent.
    """
    tables = Tables(spark, data_dir)
    root = work_dir or scratch_folder(spark, "merge-roster")
    roster = tables.stored("roster", root)
    unaddressed = StoredTable(spark, f"{root}/unaddressed")
    roster_edits.merge_roster_changes(tables["roster_changes"], roster, unaddressed)
    return roster.read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive directory exports.

    Returns one row per export and address that was ``added``, ``removed`` or ``changed``. For
    changed addresses, ``changed_fields`` lists the fields that differ.
    """
    return snapshots.snapshot_diff(Tables(spark, data_dir)["account_snapshots"])


def account_history(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Update and return the account history (SCD Type 2), with one row per account version.

    The first run backfills from the older exports, and every run adds newer exports incrementally.
    ``valid_to`` is the first export after the validity period, or null for a current version.
    """
    archive = Tables(spark, data_dir)["account_snapshots"]
    history = StoredTable(spark, work_dir or scratch_folder(spark, "account-history"))
    if not history.exists():
        periods.update_history(
            archive.filter(col("exported_on") < last_export(archive)), history
        )
    periods.update_history(archive, history)
    return history.read()


def flapping_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose name, org unit or suspension status alternates between values.

    Returns one row per address and field that reverted to its previous value at least twice. This
    indicates conflicting roster rows or an admin repeatedly undoing the sync.
    """
    return snapshots.flapping_accounts(Tables(spark, data_dir)["account_snapshots"])


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archived exports for skipped accounts and truncation.

    Returns one row per export. A plan built from an export flagged ``is_suspect`` would treat
    existing users as new.
    """
    return snapshots.export_completeness(Tables(spark, data_dir)["account_snapshots"])


def unit_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each org unit's account count across exports to show where syncs moved users.

    Returns one row per export and unit, with arrivals and departures. Counts exclude child units.
    """
    return snapshots.unit_headcount_trend(Tables(spark, data_dir)["account_snapshots"])


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the changes that roll pupil accounts back to the latest archived export.

    Returns one row per address to ``recreate`` or ``revert``, with its archived values. Accounts
    created after that export are ignored.
    """
    tables = Tables(spark, data_dir)
    return snapshots.restore_plan(
        tables["account_snapshots"], tables["accounts"], tables.domain
    )


def apply_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the command outcomes of each nightly run.

    Returns one row per run, action and region, with counts of accepted, failed and unanswered
    commands, their first and last timestamps, and the most frequent error.
    """
    return commands.build_run_report(Tables(spark, data_dir)["apply_log"])


def apply_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commands that have not succeeded yet, although their change sets are retired.

    Returns one row per action, address and (for grants) org unit, with the number of attempts since
    its last success.
    """
    return commands.retry_queue(Tables(spark, data_dir)["apply_log"])


def change_apply_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each roster edit took to reach the directory.

    Returns one row per upsert. ``applied_at`` is the time of the first accepted create or update
    for its address since the edit was received, or null if there is none yet.
    """
    tables = Tables(spark, data_dir)
    return commands.change_apply_lag(tables["roster_changes"], tables["apply_log"])


def approx_touched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users changed by the sync, by region and week.

    A null region or week marks a total across that dimension, in which each user is counted once.
    """
    return commands.touched_accounts(Tables(spark, data_dir)["apply_log"])


def approx_apply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate command latency, for sizing the nightly batch window.

    Returns one row per action and region, with the median and the 95th and 99th percentiles.
    """
    return commands.command_latency(Tables(spark, data_dir)["apply_log"])


def verify_applied_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each address's latest accepted command with the next directory export.

    The ``verdict`` is ``confirmed``, ``no_account``, ``overtaken`` (by an unanswered command),
    ``not_applied`` or ``elsewhere``. An address that changed without a command is marked
    ``appeared``, ``vanished`` or ``moved``, which indicates a manual change.
    """
    tables = Tables(spark, data_dir)
    exports = tables["accounts"], tables["accounts_after_runs"]
    return command_audits.verify_applied_commands(tables["apply_log"], *exports)


def trace_accepted_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted command against the desired state at the time it ran.

    The ``verdict`` on its org unit is ``current``, ``outdated`` (a stale retry), ``deleted`` or
    ``unexplained``. ``change_id`` identifies the address's latest edit among those received by then.
    """
    tables = Tables(spark, data_dir)
    desired_state = tables["roster"], tables["roster_changes"], tables["wanted_grants"]
    return command_audits.trace_accepted_commands(tables["apply_log"], *desired_state)

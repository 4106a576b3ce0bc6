"""Entry points that run the jobs on a folder of input tables and return their stored output.

A job writes to ``work_dir``, which defaults to a new folder in the shared scratch space. Each table
stored there is initialised from the input table of the same name, which is never modified. Later
runs in the same folder continue from the stored table. If a job reads an export, the input table is
exported first.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from rostermend.concurrency import run_concurrently
from rostermend.jobs import applying, backlog, convergence, grant_sync
from rostermend.jobs.suspension_guard import guard_updates
from rostermend.jobs.user_sync import UserSync
from rostermend.operators.rows import union_by_name
from rostermend.plans import decisions, users
from rostermend.plans.actions import (
    ADMIN_CREATE,
    GROUP,
    USER_CREATE,
    USER_UPDATE,
    schema_of,
)
from rostermend.sources import exports, formats
from rostermend.sources.change_sets import (
    ChangePlan,
    read_changes,
    retire_change_set,
    write_changes,
)
from rostermend.storage.scratch import materialize, scratch_folder, scratch_scope
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables

# Sample tool reports for a simulated handover: mixed-case regions, unknown regions and a duplicate.
DRILL_REPORTS = (
    (USER_CREATE, "North"),
    (USER_CREATE, "007"),
    (USER_UPDATE, "NORTH"),
    (USER_UPDATE, "../x"),
    (GROUP, "North"),
    (ADMIN_CREATE, "South"),
    (ADMIN_CREATE, "Nowhere"),
    (USER_CREATE, "North"),
)


def read_region_changes(
    spark: SparkSession, data_dir: str, work_dir: str = "", region: str = "north"
) -> DataFrame:
    """Write the pending creates for all regions and read back one region's change set.

    This is the input to that region's apply step. Only its own files are read, and a region with
    no files returns no rows.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir or scratch_folder(spark, "region-changes")
    with scratch_scope(spark):
        creates = users.user_creates(tables["roster"], tables.pupil_accounts())
        write_changes({USER_CREATE: materialize(creates, "creates")}, output_dir)
    return read_changes(spark, output_dir, USER_CREATE, schema_of(USER_CREATE), region)


def mass_suspension_guard(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Report which regions' updates are quarantined because they would suspend too many pupils.

    Returns one row per region with active accounts. ``is_held`` is true if the roster would suspend
    more than 10% of them, which usually indicates a faulty export. That region's updates are
    written to ``held`` for review, and all other updates to ``passed``.
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "guard")
    return guard_updates(tables["roster"], tables.pupil_accounts(), job_dir)


def apply_user_changes(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Upsert the planned changes into the stored ``accounts`` and report the outcomes.

    Returns one row per action and address. ``outcome`` is ``applied`` or a rejection reason:
    ``no_address``, ``exists`` (a create for an existing address) or ``conflict`` (conflicting
    requests).
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "apply-users")
    requests = decisions.decide_actions(tables["roster"], tables.pupil_accounts())
    report = StoredTable(spark, f"{job_dir}/outcomes")
    return applying.apply_user_changes(
        requests, tables.stored("accounts", job_dir), report
    )


def sync_users(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Run the nightly user sync and return the stored ``accounts``.

    The sync exports the pupils' accounts, plans against the roster, and applies first the creates
    and then the updates from the files it wrote. Accounts are never deleted.
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "sync-users")
    sync = UserSync(tables.domain, tables.stored("accounts", job_dir), job_dir)
    with _temporary_exports(tables, formats.ROSTER) as (roster_path,):
        sync.run(roster_path)
    return sync.current_accounts()


def resume_user_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a user sync after one change set, resume it and return the accounts.

    This tests recovery on a copy of the accounts. The resumed run has neither the roster nor any
    in-memory state, and must produce the same rows as ``sync_users``.
    """
    tables = Tables(spark, data_dir)
    job_dir = scratch_folder(spark, "resume-users")
    accounts = StoredTable(spark, f"{job_dir}/accounts")
    accounts.replace(tables["accounts"])
    with _temporary_exports(tables, formats.ROSTER) as (roster_path,):
        UserSync(tables.domain, accounts, job_dir).run(roster_path, stop_after=1)
    restarted = UserSync(
        tables.domain, StoredTable(spark, f"{job_dir}/accounts"), job_dir
    )
    restarted.resume()
    return restarted.current_accounts()


def sync_group_members(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run the full user sync, including groups, and return the stored ``members``.

    After the creates and updates are stored, each planned group's regular members are replaced with
    the unsuspended accounts in its regions' subtrees. Returns one row per distinct group, member
    and role.
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "sync-groups")
    accounts = tables.stored("accounts", job_dir)
    members = tables.stored("members", job_dir)
    with _temporary_exports(tables, formats.ROSTER) as (roster_path,):
        UserSync(tables.domain, accounts, job_dir, members, tables.root_unit).run(
            roster_path
        )
    return members.read()


def sync_admin_grants(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run the admin sync and return the stored ``held_grants``, with new ones flagged ``is_new``.

    The sync exports the role's grants, plans the missing ones and adds them from the files it
    wrote. It is idempotent and never revokes a grant.
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "sync-grants")
    grants = tables.stored("held_grants", job_dir)
    with _temporary_exports(tables, formats.WANTED_GRANTS) as (desired_grants_path,):
        plan = grant_sync.sync_grants(desired_grants_path, grants, job_dir, tables.role)
    return grant_sync.flag_new_grants(grants.read(), plan)


def sync_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the accounts change over repeated syncs until they converge or cycle.

    Returns one row per sync with the same roster, up to the first that reproduces an earlier state,
    identified by ``same_as_state``. A match with any state other than the immediately preceding one
    indicates conflicting roster rows.
    """
    tables = Tables(spark, data_dir)
    return convergence.sync_until_stable(
        tables["roster"], tables["accounts"], tables.domain
    )


def replay_daily_syncs(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Replay the backlog of roster edits after an outage and report on each day's sync.

    Returns one row per UTC day with edits: the counts of created and changed addresses, and the
    resulting size of the stored ``accounts``. A later run resumes after the last completed day, or
    from the earliest day invalidated by a late-arriving edit.
    """
    tables = Tables(spark, data_dir)
    job_dir = work_dir or scratch_folder(spark, "backlog")
    accounts = tables.stored("accounts", job_dir)
    return backlog.replay_daily_syncs(
        tables["roster_changes"], accounts, job_dir, tables.domain
    )


@contextmanager
def _temporary_exports(
    tables: Tables, *wanted: formats.ExportFormat
) -> Iterator[list[str]]:
    """Write the exports and yield their paths. They contain passwords, so are deleted on exit."""

    def write(export_format: formats.ExportFormat) -> str:
        folder = scratch_folder(tables.spark, export_format.source)
        return exports.write_export(tables[export_format.source], export_format, folder)

    with scratch_scope(tables.spark):
        yield run_concurrently(
            tables.spark, *(partial(write, export_format) for export_format in wanted)
        )


def _union_user_actions(plan: ChangePlan) -> DataFrame:
    """Union the three user actions into one DataFrame with the roster's column names."""
    changes = plan.read_all().withColumn("email", coalesce("email", "primary_email"))
    return changes.select("action", "region_key", *formats.ROSTER.columns.values())

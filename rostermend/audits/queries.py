"""Audit queries over a directory of input tables.

The two validation queries write to ``work_dir``, or by default to a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rostermend.audits import grants, groups, inputs, units, users
from rostermend.plans.users import group_targets
from rostermend.storage.scratch import scratch_folder
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables


def validate_roster(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Validate every roster row before planning.

    ``problems`` lists why a row would fail, be omitted from all output files or be replanned
    nightly. Valid rows are written to ``valid`` and the rest, without passwords, to ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    checked = inputs.check_roster(
        tables["roster"], tables["org_units"], tables.domain, tables.root_unit
    )
    return _write_valid_and_quarantine(checked, work_dir).select(
        "email", "region", "problems", "is_valid"
    )


def validate_wanted_grants(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Validate every wanted grant before planning.

    ``problems`` flags unknown or suspended users, and units that are unknown or outside the
    region. Valid rows are written to ``valid`` and the rest to ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    checked = inputs.check_wanted_grants(
        tables["wanted_grants"],
        tables["accounts"],
        tables["org_units"],
        tables.root_unit,
    )
    return _write_valid_and_quarantine(checked, work_dir)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, which multiply planned changes, in all four inputs.

    Returns one row per table, lowercased address and, for grants, unit. ``n_versions`` is 1 for
    exact duplicates and greater than 1 for conflicting rows.
    """
    tables = Tables(spark, data_dir)
    unfiltered_tables = {
        name: tables[name] for name in ("roster", "accounts", "wanted_grants")
    }
    return inputs.duplicate_keys(
        {**unfiltered_tables, "held_grants": tables.managed_grants()}
    )


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses planned as new every night due to case or leading or trailing spaces.

    Returns one row per roster address and near-matching account, with the mismatch ``cause``.
    """
    tables = Tables(spark, data_dir)
    return inputs.near_miss_keys(tables["roster"], tables.pupil_accounts())


def estimate_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the address overlap between the roster and the directory as a quick sanity check.

    Returns one row of approximate distinct counts for each input, their union and their
    intersection. Low overlap suggests the wrong export or domain.
    """
    tables = Tables(spark, data_dir)
    return inputs.estimate_key_overlap(tables["roster"], tables.pupil_accounts())


def reconciliation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by region and status: to create, blocked, inactive, to update or in sync.

    The five counts cover every row of ``matched_users``. Blocked users have no account and are not
    eligible for one. ``drift_rate`` is the fraction of rows the next sync will change.
    """
    tables = Tables(spark, data_dir)
    return users.reconcile_users_by_region(tables["roster"], tables.pupil_accounts())


def user_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of every planned update.

    The result has one row per address, field, old value and new value, for use as an audit trail.
    """
    tables = Tables(spark, data_dir)
    return users.user_field_diffs(tables["roster"], tables.pupil_accounts())


def region_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned pupil transfers within and between regions.

    Returns one row per source and destination subtree, with null for units outside all regions.
    Moving to another subtree also changes a pupil's groups and admins.
    """
    tables = Tables(spark, data_dir)
    return users.region_transfers(
        tables["roster"], tables.pupil_accounts(), tables.root_unit
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pupil accounts whose normalized address is no longer in the roster.

    The sync never suspends or deletes them. ``n_groups`` counts the groups each still belongs to.
    """
    tables = Tables(spark, data_dir)
    return users.orphan_accounts(
        tables["roster"], tables.pupil_accounts(), tables["members"]
    )


def sample_creates_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each region's planned new accounts.

    Includes up to 20 addresses per region for manual review, with the region's ``n_planned``.
    """
    tables = Tables(spark, data_dir)
    return users.sample_creates(tables["roster"], tables.pupil_accounts(), seed=seed)


def initial_password_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned new accounts whose initial password is missing, too short or shared.

    Returns one row per address, region and set of ``risks``. ``must_change`` indicates whether a
    password change is required at first sign-in. The passwords themselves are not returned.
    """
    tables = Tables(spark, data_dir)
    return users.initial_password_risks(tables["roster"], tables.pupil_accounts())


def org_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each org unit and its subtree.

    Returns one row per unit. ``n_active`` counts the users a group sync or grant on it would cover.
    """
    tables = Tables(spark, data_dir)
    return units.org_unit_rollup(tables["org_units"], tables["accounts"])


def grant_reconciliation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wanted grants by region and status: held, incomplete, case mismatch, inherited or new.

    The five counts cover every wanted row. Only ``n_new`` grants expand access.
    ``n_misspelt`` and ``n_incomplete`` grants are replanned every night.
    """
    tables = Tables(spark, data_dir)
    return grants.reconcile_grants_by_region(
        tables["wanted_grants"], tables.managed_grants()
    )


def excess_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants that are held but no longer wanted.

    The sync never revokes them. To help prioritize cleanup, ``account_state`` shows whether the
    assignee is ``active``, ``suspended`` or ``missing``.
    """
    tables = Tables(spark, data_dir)
    held_grants = tables.managed_grants()
    return grants.excess_grants(
        held_grants, tables["wanted_grants"], tables["accounts"]
    )


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants made redundant by the same admin's grant on an ancestor unit.

    ``covered_by`` is the highest such unit. Revoking all of them leaves effective access unchanged.
    """
    return grants.redundant_grants(Tables(spark, data_dir).managed_grants())


def admin_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active pupils whose passwords each admin can reset.

    Returns one row per admin for access reviews. A pupil covered by overlapping grants counts once.
    """
    tables = Tables(spark, data_dir)
    return grants.admin_reach(tables.managed_grants(), tables.pupil_accounts())


def accounts_without_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active pupils whose password no admin can reset.

    ``is_planned`` indicates whether the next admin sync will add a grant that covers the pupil.
    """
    tables = Tables(spark, data_dir)
    return grants.accounts_without_admin(
        tables.pupil_accounts(), tables.managed_grants(), tables["wanted_grants"]
    )


def group_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups mapped to multiple regions.

    Per-region syncs of these groups would overwrite each other. Returns one row per group and
    region, with roster row and account counts to help identify the intended region.
    """
    tables = Tables(spark, data_dir)
    return groups.group_region_conflicts(
        tables["roster"], tables["accounts"], tables.root_unit
    )


def users_outside_their_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active users the sync will not add to the group assigned in the roster.

    Membership is determined by org unit, and their unit is outside all of the group's regions.
    Returns one row per address, group and unit.
    """
    tables = Tables(spark, data_dir)
    targets = group_targets(tables["roster"], tables.pupil_accounts())
    return groups.users_outside_their_group(tables["roster"], targets, tables.root_unit)


def stale_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspended or deleted pupils who are still group members.

    Returns one row per group, member and role, with the ``reason``. Includes the manually managed
    groups and the managers and owners that the sync does not modify.
    """
    tables = Tables(spark, data_dir)
    return groups.stale_members(
        tables["members"], tables.pupil_accounts(), tables.domain
    )


def nested_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand nested groups to any depth to find each group's effective members.

    Returns one row per group and user. ``depth`` is 1 for a direct member.
    """
    return groups.expand_nested_groups(Tables(spark, data_dir)["members"])


def group_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that are part of a membership cycle, which causes mail loops.

    Returns one row per group, with its strongly connected component's name (``ring``) and size.
    """
    return groups.find_group_cycles(Tables(spark, data_dir)["members"])


def _write_valid_and_quarantine(checked: DataFrame, work_dir: str) -> DataFrame:
    spark = checked.sparkSession
    out_dir = work_dir or scratch_folder(spark, "checked-rows")
    valid, quarantine = (
        StoredTable(spark, f"{out_dir}/{name}") for name in ("valid", "quarantine")
    )
    return inputs.quarantine_invalid_rows(checked, valid, quarantine)

"""Read-only queries that compute the plans from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rostermend.plans import accounts, decisions, groups, normalized, units, users
from rostermend.plans.actions import ADMIN_CREATE
from rostermend.sources.change_sets import count_changes
from rostermend.tables import Tables


def scoped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in the pupil domain.

    The match is case-insensitive. Subdomains and staff are excluded, so no plan modifies them.
    """
    return Tables(spark, data_dir).pupil_accounts()


def scoped_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing grants of the managed role.

    The role name must match exactly. A grant of another role never satisfies a desired grant.
    """
    return Tables(spark, data_dir).managed_grants()


def matched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each desired user joined to the matching account, without passwords.

    Use this to see why a user is or is not in a plan. There is one row per pair of roster row and
    account row, and one per unmatched roster row. ``account_exists``, ``want_suspended`` and
    ``is_live`` (not suspended on both sides) are never null.
    """
    tables = Tables(spark, data_dir)
    roster = tables["roster"].drop("password", "changepassword")
    return users.matched_users(roster, tables.pupil_accounts())


def live_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched users in scope for planning: all except those suspended on both sides.

    Leavers whose accounts are already suspended are not renamed or moved, and add no group target.
    """
    return users.live_users(matched_users(spark, data_dir))


def user_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts to create, with their regions.

    One row per roster row that has no account of exactly its address and whose ``suspended`` is
    exactly ``off``. The rows carry the initial passwords.
    """
    tables = Tables(spark, data_dir)
    return users.user_creates(tables["roster"], tables.pupil_accounts())


def user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to rename, move, suspend or reactivate.

    One row, with the roster's values, per live match whose names, unit or suspension differ. A null
    always counts as a difference. Passwords, regions and groups are not compared.
    """
    tables = Tables(spark, data_dir)
    return users.user_updates(tables["roster"], tables.pupil_accounts())


def group_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups to sync, with their regions.

    One row per group and region referenced by a live user, whether or not that user changes.
    """
    tables = Tables(spark, data_dir)
    return users.group_targets(tables["roster"], tables.pupil_accounts())


def normalized_user_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creates and updates not caused only by case, spaces, accent encoding or shared nulls.

    One row per distinct ``action`` and normalized user. Any additional changes in the exact-match
    plan are noise that recurs on every nightly run.
    """
    tables = Tables(spark, data_dir)
    return normalized.normalized_user_plan(
        tables["roster"], tables["accounts"], tables.domain
    )


def next_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the accounts table with the planned creates and updates upserted.

    Includes every account row from all domains, plus one per new address. No change set is written.
    """
    tables = Tables(spark, data_dir)
    requests = decisions.decide_actions(tables["roster"], tables.pupil_accounts())
    return accounts.with_requests_applied(tables["accounts"], requests)


def desired_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired members of each synced group, given the current directory state.

    One row per group and unsuspended account, from any domain, in the subtree of one of the group's
    regions. Addresses are lowercased.
    """
    tables = Tables(spark, data_dir)
    targets = group_targets(spark, data_dir)
    return groups.desired_members(targets, tables["accounts"], tables.root_unit)


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and removals for each synced group, given the current directory state.

    One row per group and member, with the ``action``. Managers and owners are never removed, and
    groups not referenced by the roster are left unchanged.
    """
    tables = Tables(spark, data_dir)
    targets = group_targets(spark, data_dir)
    return groups.membership_changes(
        targets, tables["accounts"], tables["members"], tables.root_unit
    )

"""Plan group membership: a group contains the unsuspended accounts in its regions' subtrees.

Membership is determined by org unit, not by the group in the user's roster row, and includes
accounts from all domains. Addresses are compared and returned in lowercase.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, lower, when

from rostermend.functions.org_paths import (
    is_ancestor_or_self,
    region_unit,
    explode_ancestor_units,
)
from rostermend.functions.text import is_non_empty
from rostermend.operators.joins import missing, inner_join, present
from rostermend.operators.rows import union_by_name
from rostermend.plans.scope import filter_active_accounts
from rostermend.storage.scratch import materialize

ADD = "add"
REMOVE = "remove"
MEMBER = "MEMBER"

_MEMBERSHIP_KEY = ("group_email", "member_email")


def lowercase_members(members: DataFrame) -> DataFrame:
    """Lowercase group and member addresses to match how the directory compares them."""
    return members.withColumns({name: lower(name) for name in _MEMBERSHIP_KEY})


def join_subtree_accounts(
    regions: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Join each row of ``regions`` to the ``member_email`` of every active account in its subtree.

    Materialize ``regions`` first: as long as it is small, this avoids shuffling the accounts.
    """
    account_units = (
        explode_ancestor_units(filter_active_accounts(accounts), "org_unit_path")
        .filter(
            col("primary_email").isNotNull()
            & is_ancestor_or_self(lit(root_unit), "unit")
        )
        .select("unit", lower("primary_email").alias("member_email"))
    )
    return inner_join(
        account_units, regions, ("unit", region_unit("region", root_unit))
    ).drop("unit")


def desired_members(
    targets: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Return the desired members of each target group, across all of its regions."""
    memberships = join_subtree_accounts(get_valid_targets(targets), accounts, root_unit)
    return memberships.select(*_MEMBERSHIP_KEY).distinct()


def membership_changes(
    targets: DataFrame, accounts: DataFrame, members: DataFrame, root_unit: str
) -> DataFrame:
    """Return the additions and removals that give each target group its desired members.

    Existing members are not added again, whatever their role, and only the ``MEMBER`` role is
    removed. Both sides are aggregated together by group and member, so large groups cause no skew.
    """
    targets = get_valid_targets(targets)
    desired = join_subtree_accounts(targets, accounts, root_unit).withColumn(
        "is_wanted", lit(True)
    )
    current = present(
        lowercase_members(members).dropna(subset="member_email"), targets, "group_email"
    )
    status = (
        union_by_name([desired, current.withColumn("is_wanted", lit(False))])
        .groupBy(*_MEMBERSHIP_KEY)
        .agg(
            bool_or("is_wanted").alias("is_wanted"),
            bool_or(~col("is_wanted")).alias("is_listed"),
            bool_or(col("role").eqNullSafe(MEMBER)).alias("is_plain"),
        )
    )
    should_remove = ~col("is_wanted") & col("is_plain")
    action = when(~col("is_listed"), ADD).when(should_remove, REMOVE)
    return status.select(*_MEMBERSHIP_KEY, action.alias("action")).dropna(
        subset="action"
    )


def apply_membership_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and deduplicate the memberships. Manager and owner roles are preserved."""
    with_role = changes.withColumn("role", lit(MEMBER))
    removals = with_role.filter(col("action") == REMOVE)
    retained = missing(lowercase_members(members), removals, *_MEMBERSHIP_KEY, "role")
    return retained.unionByName(
        with_role.filter(col("action") == ADD).drop("action")
    ).distinct()


def get_valid_targets(targets: DataFrame) -> DataFrame:
    """Return distinct targets with a group and a region, materialized so their size is known."""
    valid = targets.filter(is_non_empty("group_email", "region"))
    normalized = valid.select(lower("group_email").alias("group_email"), "region")
    return materialize(normalized.distinct(), "group-targets")

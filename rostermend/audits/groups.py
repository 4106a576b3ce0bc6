"""Group and membership audits. Email addresses are compared and returned in lowercase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, when

from rostermend.audits.inputs import suspension_by_address
from rostermend.functions.org_paths import region_unit, explode_ancestor_units
from rostermend.functions.text import in_domain, is_non_empty
from rostermend.operators.graphs import find_reachable_items, cyclic_components
from rostermend.operators.joins import lookup, missing, present
from rostermend.operators.rows import distinct_keys
from rostermend.plans import rules
from rostermend.plans.groups import (
    lowercase_members,
    join_subtree_accounts,
    get_valid_targets,
)
from rostermend.storage.scratch import materialize


def group_region_conflicts(
    roster: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Return groups mapped to multiple regions, with roster row and account counts per region."""
    group_regions = (
        roster.filter(is_non_empty("group_email", "region"))
        .groupBy(lower("group_email").alias("group_email"), "region")
        .agg(count("*").alias("n_roster_rows"))
    )
    region_counts = group_regions.groupBy("group_email").agg(
        count("n_roster_rows").alias("n_regions")
    )
    multi_region = region_counts.filter(col("n_regions") > 1)
    conflicts = materialize(
        lookup(group_regions, multi_region, "group_email", how="inner"),
        "group-conflicts",
    )
    account_counts = (
        join_subtree_accounts(distinct_keys(conflicts, "region"), accounts, root_unit)
        .groupBy("region")
        .agg(count_distinct("member_email").alias("n_subtree_accounts"))
    )
    return (
        lookup(conflicts, account_counts, "region")
        .select(
            "group_email", "region", "n_regions", "n_roster_rows", "n_subtree_accounts"
        )
        .fillna(0)
    )


def users_outside_their_group(
    roster: DataFrame, targets: DataFrame, root_unit: str
) -> DataFrame:
    """Return active users whose org unit is outside every region of their assigned group.

    Subtree membership is checked once per (group, unit) pair rather than once per user.
    """
    is_active = ~rules.want_suspended(rules.user_state())
    users = roster.filter(is_active & is_non_empty("email", "group_email")).select(
        "email", lower("group_email").alias("group_email"), "org"
    )
    ancestors = explode_ancestor_units(
        distinct_keys(users, "group_email", "org"), "org"
    )
    join_key = ("unit", region_unit("region", root_unit))
    covered = present(
        ancestors, get_valid_targets(targets), "group_email", join_key
    ).drop("unit")
    return missing(
        users, materialize(covered, "covered-places"), "group_email", "org"
    ).distinct()


def stale_members(members: DataFrame, accounts: DataFrame, domain: str) -> DataFrame:
    """Return memberships of deleted or suspended accounts in ``domain``, for any group and role."""
    memberships = lowercase_members(members.filter(in_domain("member_email", domain)))
    suspended = col("all_suspended")
    reason = when(suspended.isNull(), "no_account").when(suspended, "suspended")
    return (
        lookup(
            memberships, suspension_by_address(accounts), ("member_email", "address")
        )
        .select("group_email", "member_email", "role", reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def expand_nested_groups(members: DataFrame) -> DataFrame:
    """Return each group's direct and transitive user members with their minimum ``depth``."""
    group_edges, user_memberships = _split_group_edges_and_members(members)
    direct = user_memberships.toDF("node", "item").withColumn("depth", lit(1))
    return find_reachable_items(group_edges, direct).toDF(
        "group_email", "member_email", "depth"
    )


def find_group_cycles(members: DataFrame) -> DataFrame:
    """Return groups that are part of a membership cycle, which causes mail loops.

    ``ring`` identifies each strongly connected component by its minimum group email.
    """
    group_edges, _ = _split_group_edges_and_members(members)
    cyclic_groups = cyclic_components(group_edges).withColumnRenamed(
        "node", "group_email"
    )
    components = cyclic_groups.groupBy("component").agg(
        F.min("group_email").alias("ring"), count("*").alias("n_groups")
    )
    return lookup(cyclic_groups, components, "component").drop("component")


def _split_group_edges_and_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split memberships into group-to-group edges and direct non-group memberships."""
    edges = lowercase_members(members).select("group_email", "member_email")
    groups = materialize(distinct_keys(edges, "group_email"), "groups")
    join_key = ("member_email", "group_email")
    group_edges = present(edges, groups, join_key).toDF("source", "target")
    return group_edges, missing(
        edges.filter(col("member_email").isNotNull()), groups, join_key
    )

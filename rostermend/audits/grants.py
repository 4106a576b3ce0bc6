"""Access reviews for password reset permissions.

``held_grants`` contains the grants for one role and ``pupils`` the accounts for one domain.
Subtrees are resolved per distinct path to avoid joining individual pupils to admins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from rostermend.audits.inputs import suspension_by_address
from rostermend.functions.org_paths import explode_ancestor_units
from rostermend.functions.text import is_non_empty, region_key
from rostermend.operators.joins import lookup, missing, present
from rostermend.operators.rows import distinct_keys, union_by_name
from rostermend.plans.grants import grantable
from rostermend.plans.scope import filter_active_accounts
from rostermend.storage.scratch import materialize

_GRANT_KEY = ("assignee", "scope_unit")


def reconcile_grants_by_region(
    wanted_grants: DataFrame, held_grants: DataFrame
) -> DataFrame:
    """Count wanted grants by region and status. Each row gets the first matching status.

    ``n_held``: already held, so not planned. ``n_incomplete``: missing the email or org unit.
    ``n_misspelt``: held, but planned due to a case mismatch. ``n_covered``: inherited from a grant
    on an ancestor unit. ``n_new``: all other rows.
    """
    grants = _distinct_grants(held_grants.filter(col("assignee").isNotNull()))
    requested = wanted_grants.withColumn("assignee", lower("admin_email"))
    ancestors = explode_ancestor_units(
        distinct_keys(requested, "assignee", "org_unit"), "org_unit"
    )
    covered = present(ancestors, grants, "assignee", ("unit", "scope_unit")).drop(
        "unit"
    )
    effective_grants = (
        union_by_name(
            [covered.toDF(*_GRANT_KEY), grants.withColumn("is_exact", lit(True))]
        )
        .groupBy(*_GRANT_KEY)
        .agg(bool_or(col("is_exact").isNotNull()).alias("is_exact"))
    )
    status = (
        when(col("is_exact") & (col("admin_email") == col("assignee")), "n_held")
        .when(~is_non_empty("admin_email", "org_unit"), "n_incomplete")
        .when(col("is_exact"), "n_misspelt")
        .when(col("is_exact").isNotNull(), "n_covered")
        .otherwise("n_new")
    )
    count_columns = ("n_held", "n_incomplete", "n_misspelt", "n_covered", "n_new")
    return (
        lookup(requested, effective_grants, "assignee", ("org_unit", "scope_unit"))
        .groupBy(region_key().alias("region_key"))
        .agg(*(count_if(status == name).alias(name) for name in count_columns))
    )


def excess_grants(
    held_grants: DataFrame, wanted_grants: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return grants that are held but no longer wanted, with the assignee's account state."""
    grants = _distinct_grants(held_grants.filter(col("assignee").isNotNull()))
    admin_join_key = ("assignee", lower("admin_email"))
    excess = missing(grants, wanted_grants, admin_join_key, ("scope_unit", "org_unit"))
    suspended = col("all_suspended")
    state = (
        when(suspended.isNull(), "missing")
        .when(suspended, "suspended")
        .otherwise("active")
    )
    with_suspension = lookup(
        excess, suspension_by_address(accounts), ("assignee", "address")
    )
    return with_suspension.select(*_GRANT_KEY, state.alias("account_state"))


def redundant_grants(held_grants: DataFrame) -> DataFrame:
    """Return grants the assignee also inherits from an ancestor, with the highest such unit."""
    grants = _distinct_grants(held_grants.filter(is_non_empty(*_GRANT_KEY)))
    ancestors = explode_ancestor_units(grants, "scope_unit").filter(
        col("unit") != col("scope_unit")
    )
    held_ancestors = present(ancestors, grants, "assignee", ("unit", "scope_unit"))
    # Each ancestor path is a prefix of the next, so the lexicographic minimum is the highest unit.
    return held_ancestors.groupBy(*_GRANT_KEY).agg(F.min("unit").alias("covered_by"))


def admin_reach(held_grants: DataFrame, pupils: DataFrame) -> DataFrame:
    """Count the active pupils covered by each admin's org units.

    An admin's highest units have disjoint subtrees, so summing their sizes does not double count.
    """
    pupil_units = distinct_keys(
        filter_active_accounts(pupils), "primary_email", "org_unit_path"
    )
    path_counts = pupil_units.groupBy("org_unit_path").count()
    subtree_counts = (
        explode_ancestor_units(path_counts, "org_unit_path")
        .groupBy("unit")
        .agg(F.sum("count").alias("n_pupils"))
    )
    grants = _distinct_grants(held_grants.filter(is_non_empty(*_GRANT_KEY)))
    with_covered_by = lookup(grants, redundant_grants(held_grants), *_GRANT_KEY)
    with_counts = lookup(with_covered_by, subtree_counts, ("scope_unit", "unit"))
    pupil_count = when(col("covered_by").isNull(), col("n_pupils"))
    return with_counts.groupBy("assignee").agg(
        count("*").alias("n_units"),
        F.sum(coalesce(pupil_count, lit(0))).alias("n_pupils"),
    )


def accounts_without_admin(
    pupils: DataFrame, held_grants: DataFrame, wanted_grants: DataFrame
) -> DataFrame:
    """Return active pupils not covered by a held grant, flagging those a wanted grant covers."""
    pupil_units = filter_active_accounts(pupils).select(
        "primary_email", "org_unit_path"
    )
    planned = grantable(wanted_grants).withColumnRenamed("org_unit", "scope_unit")
    grants = [
        held_grants.filter(is_non_empty(*_GRANT_KEY)).select(
            "scope_unit", lit(True).alias("is_held")
        ),
        planned.select("scope_unit", lit(False).alias("is_held")),
    ]
    # True if any grant is held, false if grants are only wanted, and null if there are none.
    is_held = bool_or("is_held").alias("is_held")
    units = union_by_name(grants).groupBy("scope_unit").agg(is_held)
    paths = explode_ancestor_units(
        distinct_keys(pupil_units, "org_unit_path"), "org_unit_path"
    )
    coverage = (
        lookup(paths, units, ("unit", "scope_unit"))
        .groupBy("org_unit_path")
        .agg(is_held)
    )
    return (
        lookup(pupil_units, materialize(coverage, "path-cover"), "org_unit_path")
        .filter(~col("is_held").eqNullSafe(True))
        .select(
            "primary_email",
            "org_unit_path",
            col("is_held").isNotNull().alias("is_planned"),
        )
        .distinct()
    )


def _distinct_grants(held_grants: DataFrame) -> DataFrame:
    return distinct_keys(
        held_grants.withColumn("assignee", lower("assignee")), *_GRANT_KEY
    )

"""Audits of the user plan and of the accounts it does not manage.

``accounts`` is the export of a single domain.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    row_number,
    struct,
    when,
    xxhash64,
)

from rostermend.functions.org_paths import top_level_unit
from rostermend.functions.text import (
    differs,
    is_non_empty,
    normalize_address,
    concat_matching_names,
    region_key,
)
from rostermend.operators.joins import lookup, missing, inner_join, present
from rostermend.operators.rows import row_weight, union_by_name
from rostermend.plans import rules
from rostermend.plans.actions import USER_CREATE, USER_UPDATE
from rostermend.plans.decisions import find_skewed_addresses, decide_actions
from rostermend.plans.groups import lowercase_members
from rostermend.plans.scope import filter_accounts_with_address
from rostermend.plans.users import ADDRESS_JOIN_KEY, user_creates
from rostermend.storage.scratch import materialize

SAMPLE_SIZE = 20
MIN_PASSWORD_LENGTH = 8


def reconcile_users_by_region(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count roster users by sync status per region, with the fraction that needs a change."""
    decisions = decide_actions(roster, accounts)
    action = col("action")
    exists = col("account_exists")
    is_live = col("is_live")
    status_conditions = {
        "n_create": action == USER_CREATE,
        "n_blocked": ~exists & action.isNull(),
        "n_inactive": ~is_live,
        "n_update": action == USER_UPDATE,
        "n_in_sync": exists & is_live & action.isNull(),
    }
    counts = (
        F.sum(when(condition, row_weight(decisions)).otherwise(0)).alias(name)
        for name, condition in status_conditions.items()
    )
    n_drifted = col("n_create") + col("n_update")
    n_unchanged = col("n_blocked") + col("n_inactive") + col("n_in_sync")
    return (
        decisions.groupBy(region_key().alias("region_key"))
        .agg(*counts)
        .withColumn("drift_rate", n_drifted / (n_drifted + n_unchanged))
    )


def user_field_diffs(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the old and new value of every field that triggers an update."""
    compared = find_skewed_addresses(accounts).join(
        roster,
        filter_accounts_with_address(accounts),
        "email",
        _join_then_unpivot,
        _unpivot_then_join,
    )
    return (
        union_by_name(compared)
        .filter(differs(col("old_value"), col("new_value")))
        .distinct()
    )


def region_transfers(
    roster: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Count the accounts with a planned move, by source and destination region subtree."""
    moves = find_skewed_addresses(accounts).join(
        roster.select(
            "email", "org", rules.want_suspended(rules.user_state()).alias("leaves")
        ),
        filter_accounts_with_address(accounts).select(
            "primary_email", "org_unit_path", "is_suspended"
        ),
        "email",
        _find_moves,
        partial(_find_moves_by_min_max_path, root_unit=root_unit),
    )
    return (
        union_by_name(moves)
        .groupBy(
            top_level_unit("org_unit_path", root_unit).alias("from_branch"),
            top_level_unit("org", root_unit).alias("to_branch"),
        )
        .agg(count_distinct("email").alias("n_accounts"))
    )


def orphan_accounts(
    roster: DataFrame, accounts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return accounts whose normalized address is not in the roster, with their group counts."""
    normalized_key = (normalize_address("primary_email"), normalize_address("email"))
    orphans = materialize(
        missing(accounts, roster, normalized_key).distinct(), "orphans"
    )
    address = lower("primary_email")
    group_counts = (
        present(lowercase_members(members), orphans, ("member_email", address))
        .groupBy("member_email")
        .agg(count_distinct("group_email").alias("n_groups"))
    )
    return lookup(orphans, group_counts, (address, "member_email")).fillna(
        {"n_groups": 0}
    )


def sample_creates(
    roster: DataFrame, accounts: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each region's new addresses for manual review.

    Addresses are ranked by a seeded hash. Each task keeps only the top ``size`` rows per region
    before the shuffle, so a large region is never shuffled in full to a single partition.
    """
    candidates = (
        user_creates(roster, accounts)
        .filter(is_non_empty("email", "region"))
        .select(region_key().alias("region_key"), "email")
        .distinct()
    )
    seeded_hash = xxhash64(lit(seed), "region_key", "email")
    rank = row_number().over(
        Window.partitionBy("region_key").orderBy(seeded_hash, "email")
    )
    sampled = (
        candidates.withColumn("rank", rank).filter(col("rank") <= size).drop("rank")
    )
    planned_counts = candidates.groupBy("region_key").agg(count("*").alias("n_planned"))
    return lookup(sampled, planned_counts, "region_key")


def initial_password_risks(
    roster: DataFrame, accounts: DataFrame, min_length: int = MIN_PASSWORD_LENGTH
) -> DataFrame:
    """Find creates whose password is ``missing``, ``short`` or ``shared`` with another address."""
    users_with_email = roster.filter(is_non_empty("email"))
    address = normalize_address("email")
    shared_passwords = (
        users_with_email.filter(is_non_empty("password"))
        .groupBy("password")
        .agg((F.min(address) != F.max(address)).alias("is_shared"))
        .filter("is_shared")
    )
    risks = {
        "missing": ~is_non_empty("password"),
        "short": length("password").between(1, min_length - 1),
        "shared": col("is_shared"),
    }
    must_change = col("changepassword").eqNullSafe("on").alias("must_change")
    return (
        lookup(user_creates(users_with_email, accounts), shared_passwords, "password")
        .select(
            "email", "region", concat_matching_names(risks).alias("risks"), must_change
        )
        .dropna(subset="risks")
        .distinct()
    )


def _join_then_unpivot(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join users to accounts, then unpivot the pairs that need an update to one row per field."""
    needs_update = rules.needs_update(rules.user_state(), rules.account_state())
    pairs = inner_join(roster, accounts, ADDRESS_JOIN_KEY).filter(needs_update)
    return pairs.select("primary_email", _explode_fields("old_value", "new_value"))


def _unpivot_then_join(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unpivot and deduplicate both sides, then join the distinct values of each field.

    The join key excludes pairs that are suspended on both sides, so they are never generated.
    """
    should_suspend = rules.want_suspended(rules.user_state())
    join_states = explode(
        when(should_suspend, lit([False])).otherwise(lit([False, True]))
    )
    new_values = roster.withColumn("was_suspended", join_states).select(
        col("email").alias("primary_email"),
        "was_suspended",
        _explode_fields("new_value"),
    )
    was_suspended = col("is_suspended").eqNullSafe(True).alias("was_suspended")
    old_values = accounts.select(
        "primary_email", was_suspended, _explode_fields("old_value")
    )
    keys = ("primary_email", "was_suspended", "field")
    return inner_join(old_values.distinct(), new_values.distinct(), *keys).drop(
        "was_suspended"
    )


def _explode_fields(*value_cols: str) -> Column:
    """Emit one row per compared ``field``, with ``old_value``, ``new_value`` or both as strings."""
    fields = []
    for name, pair in rules.compared_fields(
        rules.user_state(), rules.account_state()
    ).items():
        values = dict(zip(("old_value", "new_value"), pair))
        string_values = (
            values[col_name].cast("string").alias(col_name) for col_name in value_cols
        )
        fields.append(struct(lit(name).alias("field"), *string_values))
    return inline(array(*fields))


def _find_moves(users: DataFrame, accounts: DataFrame) -> DataFrame:
    is_live = ~(col("leaves") & col("is_suspended").eqNullSafe(True))
    unit_differs = col("org") != col("org_unit_path")
    return inner_join(users, accounts, ADDRESS_JOIN_KEY).filter(is_live & unit_differs)


def _find_moves_by_min_max_path(
    users: DataFrame, accounts: DataFrame, root_unit: str
) -> DataFrame:
    """Find moves using only the min and max path per address, suspension flag and branch.

    This is sufficient: if any pair of paths differs, so does a pair of the min and max paths.
    """

    def get_min_max_paths(df: DataFrame) -> DataFrame:
        address, path, flag = df.columns
        by_branch = df.groupBy(address, flag, top_level_unit(path, root_unit))
        min_max_paths = by_branch.agg(
            explode(array(F.min(path), F.max(path))).alias(path)
        )
        return min_max_paths.select(*df.columns)

    return _find_moves(get_min_max_paths(users), get_min_max_paths(accounts))

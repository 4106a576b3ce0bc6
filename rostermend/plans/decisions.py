"""Determine the action for every desired user in a single pass over roster and directory.

This is the entry point for jobs and reports that need more than one of the three user plans. A
*match* is a roster row joined to one of its account rows, or the roster row alone if it has no
account. ``accounts`` is a single domain's export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rostermend.functions.text import differs, region_key
from rostermend.operators.crowding import SkewedKeys
from rostermend.operators.joins import lookup
from rostermend.operators.rows import COPIES, distinct_keys, union_by_name
from rostermend.plans import rules
from rostermend.plans.actions import COLUMNS, GROUP, USER_CREATE, USER_UPDATE
from rostermend.plans.rules import TEXT_FIELDS, account_state, user_state
from rostermend.plans.scope import filter_accounts_with_address
from rostermend.plans.users import ADDRESS_JOIN_KEY, create_payload, update_payload
from rostermend.storage.scratch import materialize, materialize_all, materialize_by


def find_skewed_addresses(accounts: DataFrame) -> SkewedKeys:
    """Find addresses with too many account rows to join directly to the roster."""
    return SkewedKeys(filter_accounts_with_address(accounts), "primary_email")


def decide_actions(
    roster: DataFrame, accounts: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Return the roster columns and the ``action`` (create, update or null) for every match.

    ``account_exists``, ``account_suspended`` and ``is_live`` describe the match and are never null.
    Matches on a skewed address are aggregated, and the ``COPIES`` column holds the number of
    matches each row represents. Pass ``skewed_keys`` when comparing several rosters against the
    same accounts.
    """
    skewed_keys = skewed_keys or find_skewed_addresses(accounts)
    parts = skewed_keys.join(
        roster,
        filter_accounts_with_address(accounts),
        "email",
        _decide_by_join,
        _decide_by_counts,
    )
    is_new = ~col("account_exists") & rules.can_create(user_state())
    action = when(is_new, USER_CREATE).when(col("is_outdated"), USER_UPDATE)
    is_live = ~(rules.want_suspended(user_state()) & col("account_suspended"))
    return (
        union_by_name(parts)
        .withColumns({"action": action, "is_live": is_live})
        .drop("is_outdated")
    )


def build_user_plans(roster: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    """Build creates, updates and group targets from decisions that are materialized once.

    Each plan is materialized separately, so counting or writing it does not rescan other users.
    """
    decisions = decide_actions(roster, accounts)
    # Unchanged rows keep only their group and region, which compress to almost nothing.
    user_columns = (
        when(col("action").isNotNull(), col(name)).alias(name)
        for name in COLUMNS[USER_CREATE]
        if name != "region"
    )
    live = decisions.filter("is_live").select(
        "action", *COLUMNS[GROUP], *user_columns, COPIES
    )
    live = materialize(live, "user-decisions")
    changes = materialize_by(
        live.filter(col("action").isNotNull()), "planned-changes", "action"
    )
    return {
        USER_CREATE: create_payload(changes.filter(col("action") == USER_CREATE)),
        USER_UPDATE: update_payload(
            changes.filter(col("action") == USER_UPDATE), COPIES
        ),
        GROUP: materialize(distinct_keys(live, *COLUMNS[GROUP]), "planned-groups"),
    }


def count_user_plans(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``n_rows`` that ``build_user_plans`` yields per ``action`` and ``region_key``.

    Does not materialize the plans or read passwords.
    """
    action_counts = [
        struct(
            lit(action).alias("action"),
            F.sum(when(col("action") == action, col(COPIES))).alias("n_rows"),
        )
        for action in (USER_CREATE, USER_UPDATE)
    ]
    target_count = struct(lit(GROUP).alias("action"), lit(1).alias("n_rows"))
    targets = (
        decide_actions(roster.drop("password"), accounts)
        .filter("is_live")
        .groupBy(*COLUMNS[GROUP])
    )
    return (
        targets.agg(inline(array(*action_counts, target_count)))
        .dropna(subset="n_rows")
        .groupBy("action", region_key().alias("region_key"))
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _decide_by_join(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Detect changes with a left join, shuffling only a hash of the account's names and unit."""
    observed, desired = zip(
        *rules.compared_fields(user_state(), account_state()).values()
    )
    account_hash = rules.fingerprint(observed).alias("found")
    accounts = accounts.select("primary_email", "is_suspended", account_hash)
    exists = col("primary_email").isNotNull()
    is_live = rules.is_live(user_state(), struct("is_suspended"))
    is_outdated = exists & is_live & differs(col("found"), rules.fingerprint(desired))
    return roster.join(accounts, col("email") == col("primary_email"), "left").select(
        *roster.columns,
        exists.alias("account_exists"),
        col("is_suspended").eqNullSafe(True).alias("account_suspended"),
        is_outdated.alias("is_outdated"),
        lit(1).cast("long").alias(COPIES),
    )


def _decide_by_counts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return up to three rows per roster row, counting its suspended, equal and other accounts.

    Pre-aggregating avoids a many-to-many join, so the cost stays linear even if both sides have
    many versions of the same address.
    """
    totals = accounts.groupBy("primary_email").agg(
        F.count("*").alias("n_accounts"), count_if("is_suspended").alias("n_suspended")
    )
    # An account can only be in sync if it is unsuspended, has no nulls and its values match.
    versions = (
        accounts.filter(~col("is_suspended"))
        .dropna(subset=list(TEXT_FIELDS.values()))
        .groupBy("primary_email", *TEXT_FIELDS.values())
        .agg(F.count("*").alias("n_equal"))
    )
    # Materialize the counts so their size is known up front. If Spark only found them to be small
    # after shuffling the roster, a single task would process a hot key's entire partition.
    totals, versions = materialize_all(totals=totals, versions=versions)
    with_counts = lookup(
        lookup(roster, totals, ADDRESS_JOIN_KEY),
        versions,
        ADDRESS_JOIN_KEY,
        *TEXT_FIELDS.items(),
    )

    def build_match(count: Column, is_suspended: bool, is_outdated: Column) -> Column:
        return struct(
            lit(True).alias("account_exists"),
            lit(is_suspended).alias("account_suspended"),
            is_outdated.alias("is_outdated"),
            count.alias(COPIES),
        )

    want_suspended = rules.want_suspended(user_state())
    n_suspended = col("n_suspended")
    n_equal = coalesce("n_equal", lit(0))
    n_other = col("n_accounts") - n_suspended - n_equal
    matches = array(
        build_match(n_suspended, is_suspended=True, is_outdated=~want_suspended),
        build_match(n_equal, is_suspended=False, is_outdated=want_suspended),
        build_match(n_other, is_suspended=False, is_outdated=lit(True)),
    )
    return with_counts.select(*roster.columns, inline(matches)).filter(col(COPIES) > 0)

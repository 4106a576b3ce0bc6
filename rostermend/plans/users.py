"""Plan which accounts to create or update and which groups to sync.

``accounts`` is a single domain's export. Addresses must match exactly, and a null address never
matches. Join keys are not assumed to be unique: duplicates on either side multiply the output rows.
Accounts that are not in the roster are never modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from rostermend.operators.crowding import changed
from rostermend.operators.joins import left_outer_join, missing
from rostermend.operators.rows import distinct_keys
from rostermend.plans import rules
from rostermend.plans.actions import COLUMNS, GROUP, USER_CREATE, USER_UPDATE
from rostermend.plans.rules import TEXT_FIELDS, account_state, user_state
from rostermend.plans.scope import filter_accounts_with_address

ADDRESS_JOIN_KEY = ("email", "primary_email")


def matched_users(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the roster to the accounts and add three status flags."""
    return left_outer_join(
        roster, filter_accounts_with_address(accounts), ADDRESS_JOIN_KEY
    ).withColumns(
        {
            "account_exists": col("primary_email").isNotNull(),
            "want_suspended": rules.want_suspended(user_state()),
            "is_live": rules.is_live(user_state(), account_state()),
        }
    )


def live_users(matches: DataFrame) -> DataFrame:
    """Filter the output of ``matched_users`` to exclude users suspended on both sides."""
    return matches.filter("is_live").drop("is_live")


def user_creates(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the active users who have no account."""
    active = roster.filter(rules.can_create(user_state()))
    return missing(
        create_payload(active), filter_accounts_with_address(accounts), ADDRESS_JOIN_KEY
    )


def user_updates(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per account row that must be renamed, moved, suspended or reactivated."""
    # Only the flag matters for a suspended account. Nulling the other fields turns all suspended
    # rows of an address into duplicates, so a roster row joins at most one row needing no update.
    masked_accounts = filter_accounts_with_address(accounts).select(
        "primary_email",
        "is_suspended",
        *(
            when(~col("is_suspended"), col(name)).alias(name)
            for name in TEXT_FIELDS.values()
        ),
    )
    is_outdated = rules.needs_update(user_state(), account_state())
    return update_payload(
        changed(roster, masked_accounts, ADDRESS_JOIN_KEY, where=is_outdated)
    )


def group_targets(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct groups and regions of all live users, including unchanged users."""
    all_suspended = (
        filter_accounts_with_address(accounts)
        .groupBy("primary_email")
        .agg(bool_and(col("is_suspended").eqNullSafe(True)).alias("is_suspended"))
        .filter("is_suspended")
    )
    # Active users are live regardless of directory state, so only the others need the join.
    want_suspended = rules.want_suspended(user_state())
    live_leavers = missing(
        roster.filter(want_suspended), all_suspended, ADDRESS_JOIN_KEY
    )
    return distinct_keys(
        roster.filter(~want_suspended).unionByName(live_leavers), *COLUMNS[GROUP]
    )


def create_payload(users: DataFrame, *extra: str) -> DataFrame:
    """Select the columns needed to create an account, plus the region to partition by."""
    return users.select(*COLUMNS[USER_CREATE], *extra)


def update_payload(users: DataFrame, *extra: str) -> DataFrame:
    """Build the update payload, which omits the password and never forces a password change."""
    payload = users.withColumns(
        {"primary_email": col("email"), "changepassword": lit("off")}
    )
    return payload.select(*COLUMNS[USER_UPDATE], *extra)

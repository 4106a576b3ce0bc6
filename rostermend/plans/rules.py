"""Rules for comparing a desired user with an account and computing the account's new state.

``user`` and ``account`` are structs built by ``user_state`` and ``account_state``, so the rules
work on joined rows, on aggregates and inside array functions. Predicates never return null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from rostermend.functions.text import any_differs

# Maps each compared roster text column to the corresponding directory column.
TEXT_FIELDS = {
    "firstname": "given_name",
    "lastname": "family_name",
    "org": "org_unit_path",
}
USER_FIELDS = (*TEXT_FIELDS, "suspended")
ACCOUNT_FIELDS = (*TEXT_FIELDS.values(), "is_suspended")


def user_state() -> Column:
    """Return the compared roster columns as a struct."""
    return struct(*USER_FIELDS)


def account_state() -> Column:
    """Return the compared account columns as a struct. Null fields in structs compare equal."""
    return struct(*ACCOUNT_FIELDS)


def want_suspended(user: Column) -> Column:
    """Check whether suspension is requested: the flag must be exactly ``on``."""
    return user["suspended"].eqNullSafe("on")


def can_create(user: Column) -> Column:
    """Check whether the flag is exactly ``off``. An invalid flag neither suspends nor creates."""
    return user["suspended"].eqNullSafe("off")


def is_live(user: Column, account: Column) -> Column:
    """Return false for users suspended on both sides, who are excluded from planning."""
    return ~(want_suspended(user) & account["is_suspended"].eqNullSafe(True))


def compared_fields(user: Column, account: Column) -> dict[str, tuple[Column, Column]]:
    """Map each compared field to its observed and desired values."""
    text_pairs = {
        user_col: (account[account_col], user[user_col])
        for user_col, account_col in TEXT_FIELDS.items()
    }
    return {**text_pairs, "suspended": (account["is_suspended"], want_suspended(user))}


def needs_update(user: Column, account: Column) -> Column:
    """Check whether a live user differs from the account. Nulls trigger an update on every run."""
    return is_live(user, account) & any_differs(compared_fields(user, account).values())


def fingerprint(values: Sequence[Column]) -> Column:
    """Return a 64-bit hash of one side's compared values, or null if any of them is null."""
    return when(reduce(and_, map(isnotnull, values)), xxhash64(*values))


def created_state(user: Column) -> Column:
    """Return the state of a new, unsuspended account with the user's names and unit."""
    return _to_account_struct(user, lit(False))


def parse_suspended_flag(user: Column) -> Column:
    """Parse an update's flag case-insensitively, as the directory does. Return null if invalid."""
    flag = lower(user["suspended"])
    return when(flag == "on", True).when(flag == "off", False)


def updated_state(user: Column, account: Column) -> Column:
    """Return the updated state, keeping the current suspension flag if the new one is invalid."""
    return _to_account_struct(
        user, coalesce(parse_suspended_flag(user), account["is_suspended"])
    )


def _to_account_struct(user: Column, is_suspended: Column) -> Column:
    text_columns = (
        user[user_col].alias(account_col)
        for user_col, account_col in TEXT_FIELDS.items()
    )
    return struct(*text_columns, is_suspended.alias("is_suspended"))

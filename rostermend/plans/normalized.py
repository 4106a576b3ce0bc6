"""Build a user plan that ignores insignificant formatting differences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim

from rostermend.functions.text import normalize_nfc, empty_strings_to_null, in_domain
from rostermend.plans.decisions import decide_actions
from rostermend.plans.rules import TEXT_FIELDS, USER_FIELDS
from rostermend.plans.scope import scoped_accounts


def normalized_user_plan(
    roster: DataFrame, accounts: DataFrame, domain: str
) -> DataFrame:
    """Return the distinct creates and updates that remain after normalizing both sides.

    The exact-match plan repeats some changes on every run: those caused by address casing, leading
    or trailing spaces, Unicode encoding of accents, or a value that is missing on both sides.
    """
    users = _normalize_columns(
        roster, list(TEXT_FIELDS), ["email", "suspended", "region"]
    )
    observed = _normalize_columns(
        accounts, list(TEXT_FIELDS.values()), ["primary_email"]
    )
    decisions = decide_actions(
        users.filter(in_domain("email", domain)),
        scoped_accounts(observed.fillna({"is_suspended": False}), domain),
    )
    changes = decisions.filter(col("action").isNotNull()).select(
        "action", "email", *USER_FIELDS, col("region").alias("region_key")
    )
    return empty_strings_to_null(changes).distinct()


def _normalize_columns(
    df: DataFrame, case_sensitive_cols: list[str], lowercase_cols: list[str]
) -> DataFrame:
    """Trim and NFC-normalize text, replacing nulls with empty strings so they compare equal."""
    normalized = {
        name: normalize_nfc(trim(coalesce(name, lit(""))))
        for name in case_sensitive_cols + lowercase_cols
    }
    return df.withColumns(normalized).withColumns(
        {name: lower(name) for name in lowercase_cols}
    )

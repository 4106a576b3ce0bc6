"""Filters that select the directory records managed by a sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostermend.functions.text import in_domain

ACCOUNT_COLUMNS = (
    "primary_email",
    "given_name",
    "family_name",
    "org_unit_path",
    "is_suspended",
)


def scoped_accounts(accounts: DataFrame, domain: str) -> DataFrame:
    """Return the accounts in ``domain``, with the columns compared during planning."""
    return accounts.filter(in_domain("primary_email", domain)).select(*ACCOUNT_COLUMNS)


def scoped_grants(grants: DataFrame, role: str) -> DataFrame:
    """Return the grants that match ``role`` exactly."""
    return grants.filter(col("role") == role)


def filter_active_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts whose ``is_suspended`` is false or null."""
    return accounts.filter(~col("is_suspended").eqNullSafe(True))


def filter_accounts_with_address(accounts: DataFrame) -> DataFrame:
    """Drop accounts with a null address, which can occur in CSV exports and never match."""
    return accounts.filter(col("primary_email").isNotNull())

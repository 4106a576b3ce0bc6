"""Apply creates and updates to the accounts table, which covers all domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from rostermend.functions.text import empty_strings_to_null, region_key
from rostermend.operators.joins import lookup, present
from rostermend.operators.rows import row_weight, union_by_name
from rostermend.plans import rules
from rostermend.plans.actions import USER_CREATE, USER_UPDATE
from rostermend.storage.scratch import materialize

APPLIED = "applied"
CONFLICT = "conflict"
EXISTS = "exists"
NO_ADDRESS = "no_address"


def combine_requests(creates: DataFrame, updates: DataFrame) -> DataFrame:
    """Union creates and updates into the format returned by ``decisions.decide_actions``."""
    plans = {
        USER_CREATE: creates,
        USER_UPDATE: updates.withColumnRenamed("primary_email", "email"),
    }
    return union_by_name(
        df.withColumn("action", lit(action)) for action, df in plans.items()
    )


def resolve_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per action and ``address``, with the ``user`` to store and the ``outcome``.

    Requests without a region cannot be routed and are dropped. Accounts are created with the
    lowercased address, unless it already exists (case-insensitive). Conflicting requests for an
    address are all rejected, even across regions, so the result does not depend on their order.
    ``region_key`` is the minimum region key for the address. Requests are aggregated and
    materialized first, so the accounts table is only needed to check which new addresses exist.
    """
    is_create = col("action") == USER_CREATE
    normalized = (
        empty_strings_to_null(requests.dropna(subset="action"))
        .dropna(subset="region")
        .select(
            "action",
            when(is_create, lower("email")).otherwise(col("email")).alias("address"),
            region_key().alias("region_key"),
            rules.user_state().alias("user"),
            row_weight(requests).alias("n_rows"),
        )
    )
    combined = normalized.groupBy("address", "action").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("region_key").alias("region_key"),
        F.min("user").alias("user"),
        (F.min("user") != F.max("user")).alias("is_disputed"),
    )
    combined = materialize(combined, "combined-requests")
    addresses = accounts.select(lower("primary_email").alias("address"))
    existing = present(addresses, combined.filter(is_create), "address").distinct()
    creates = lookup(
        combined.filter(is_create),
        existing.withColumn("is_taken", lit(True)),
        "address",
    )
    outcome = (
        when(col("address").isNull(), NO_ADDRESS)
        .when(col("is_taken"), EXISTS)
        .when(col("is_disputed"), CONFLICT)
        .otherwise(APPLIED)
    )
    resolved = union_by_name([creates, combined.filter(~is_create)])
    return resolved.withColumn("outcome", outcome).drop("is_disputed", "is_taken")


def alters_any_row(accounts: DataFrame, resolved: DataFrame) -> bool:
    """Return whether any applied update changes a row. Updates due to nulls can be no-ops."""
    updates = _filter_applied(resolved, USER_UPDATE)
    state = rules.account_state()
    updated = lookup(accounts, updates, ("primary_email", "address"), how="inner")
    return not updated.filter(
        rules.updated_state(col("user"), state) != state
    ).isEmpty()


def apply_creates(accounts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Append one unsuspended account per applied create."""
    created = _filter_applied(resolved, USER_CREATE).select(
        col("address").alias("primary_email"),
        rules.created_state(col("user")).alias("state"),
    )
    return union_by_name([accounts, created.select("primary_email", "state.*")])


def apply_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite every account row that matches an update, even with null values.

    ``updates`` must have one row per ``address``, with the ``user`` to store.
    """
    user = col("user")
    updated = rules.updated_state(user, rules.account_state())
    values = {
        name: when(user.isNotNull(), updated[name]).otherwise(col(name))
        for name in rules.ACCOUNT_FIELDS
    }
    joined = lookup(
        accounts, updates.select("address", "user"), ("primary_email", "address")
    )
    return joined.withColumns(values).drop("user")


def apply_resolved(accounts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Apply all creates, then all updates. Other columns pass through unchanged."""
    return apply_updates(
        apply_creates(accounts, resolved), _filter_applied(resolved, USER_UPDATE)
    )


def next_accounts(
    accounts: DataFrame, creates: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert creates and updates into the accounts. The operation is idempotent."""
    return with_requests_applied(accounts, combine_requests(creates, updates))


def with_requests_applied(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert like ``next_accounts``, from a single DataFrame with an ``action`` column."""
    resolved = materialize(resolve_requests(requests, accounts), "resolved-requests")
    return apply_resolved(accounts, resolved)


def _filter_applied(resolved: DataFrame, action: str) -> DataFrame:
    condition = (col("action") == action) & (col("outcome") == APPLIED)
    return resolved.filter(condition).select("address", "user")

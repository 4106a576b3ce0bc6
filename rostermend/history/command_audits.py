"""Audits that check whether accepted commands matched the desired state and took effect.

Addresses are compared in lowercase. Org units use exact, null-safe equality. Duplicate rows and
redeliveries do not affect either audit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rostermend.functions.text import is_non_empty
from rostermend.history.commands import is_ok
from rostermend.operators.as_of import with_min_future_value
from rostermend.operators.joins import lookup
from rostermend.operators.rows import union_by_name
from rostermend.plans.actions import ADMIN_CREATE, USER_CREATE, USER_UPDATE


def verify_applied_commands(
    log: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a ``verdict`` for each address that had a command accepted or changed without one.

    Both exports and the log are unioned and aggregated by address and org unit to avoid a join.
    """

    def tag_units(accounts: DataFrame, flag: str) -> DataFrame:
        address = lower("primary_email").alias("address")
        unit = col("org_unit_path")
        return accounts.select(address, unit.alias("org_unit"), lit(True).alias(flag))

    log_position = struct("logged_at", "entry_id")
    sent = log.filter(
        col("action").isin(USER_CREATE, USER_UPDATE) & is_non_empty("target_email")
    )
    commands = sent.filter(is_ok() | isnull("status")).select(
        lower("target_email").alias("address"),
        "org_unit",
        when(is_ok(), log_position).alias("accepted"),
        when(~is_ok(), log_position).alias("unanswered"),
    )
    per_unit = (
        union_by_name(
            [tag_units(before, "is_old"), tag_units(after, "is_new"), commands]
        )
        .groupBy("address", "org_unit")
        .agg(
            *((count(flag) > 0).alias(flag) for flag in ("is_old", "is_new")),
            *(F.max(name).alias(name) for name in ("accepted", "unanswered")),
        )
    )

    is_old = col("is_old")
    is_new = col("is_new")
    was_accepted = isnotnull("accepted")
    last_command = F.max(when(was_accepted, struct("accepted", "org_unit", "is_new")))
    command_verdict = (
        when(~bool_or(is_new), "no_account")
        .when(last_command["is_new"], "confirmed")
        .when(
            F.max(when(is_new, col("unanswered"))) > last_command["accepted"],
            "overtaken",
        )
        .when(bool_or(is_new & (is_old | was_accepted)), "not_applied")
        .otherwise("elsewhere")
    )
    manual_verdict = when(~bool_or(is_old), "appeared").when(
        ~bool_or(is_new), "vanished"
    )
    verdict = when(last_command.isNotNull(), command_verdict)
    verdict = verdict.when(bool_or(is_old != is_new), manual_verdict.otherwise("moved"))
    per_address = per_unit.groupBy("address").agg(
        last_command["accepted"]["entry_id"].alias("entry_id"),
        last_command["org_unit"].alias("org_unit"),
        verdict.alias("verdict"),
    )
    return per_address.dropna(subset="verdict")


def trace_accepted_commands(
    log: DataFrame, roster: DataFrame, changes: DataFrame, desired_grants: DataFrame
) -> DataFrame:
    """Return a ``verdict`` for each accepted command, based on the desired state at log time."""
    is_grant = col("is_grant")
    accepted = log.filter(is_ok()).select(
        "entry_id",
        "action",
        "target_email",
        coalesce(lower("target_email"), lit("")).alias("address"),
        "org_unit",
        (col("action") == ADMIN_CREATE).alias("is_grant"),
        _reverse_time("logged_at").alias("at"),
    )
    edits = changes.filter(is_non_empty("email")).withColumns(
        {"address": lower("email"), "at": _reverse_time("received_at")}
    )
    latest_first = _reverse_time("changed_at"), bitwise_not("change_id")
    edit = struct(*latest_first, "change_id", "op", "org").alias("edit")
    user_commands = accepted.filter(~is_grant).distinct()
    user_commands = with_min_future_value(
        user_commands, edits.select("address", "at", edit), "address", "at", "edit"
    )

    def select_desired_units(
        df: DataFrame, address: str, unit: str, is_grant: bool
    ) -> DataFrame:
        desired = df.filter(is_non_empty(address)).select(
            lower(address), unit, lit(is_grant)
        )
        return desired.toDF("address", "org", "is_grant").withColumn(
            "is_listed", lit(True)
        )

    upserts = edits.filter(col("op") == "upsert").select("address", "org", "at")
    desired = [
        select_desired_units(roster, "email", "org", is_grant=False),
        select_desired_units(desired_grants, "admin_email", "org_unit", is_grant=True),
        upserts.withColumn("is_grant", lit(False)),
    ]
    desired = union_by_name(desired).groupBy("address", "org", "is_grant")
    desired = desired.agg(
        bool_or("is_listed").alias("is_listed"), F.max("at").alias("first_known")
    )
    commands = union_by_name([user_commands, accepted.filter(is_grant).distinct()])
    is_current = when(isnull("edit"), col("is_listed"))
    verdict = (
        when(col("edit.op") == "delete", "deleted")
        .when(
            is_current.otherwise(col("edit.org").eqNullSafe(col("org_unit"))), "current"
        )
        .when(col("is_listed") | (col("first_known") >= col("at")), "outdated")
        .otherwise("unexplained")
    )
    return lookup(commands, desired, "address", ("org_unit", "org"), "is_grant").select(
        "entry_id", "action", "target_email", "edit.change_id", verdict.alias("verdict")
    )


def _reverse_time(timestamp_col: str) -> Column:
    """Negate a timestamp so that a forward as-of join finds the edits already received."""
    return timestamp_micros(-unix_micros(timestamp_col))

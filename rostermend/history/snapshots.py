"""Account and org unit reports built from the archived directory exports.

Addresses and text are compared exactly, using null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from rostermend.functions.text import in_domain, concat_matching_names
from rostermend.history.timelines import (
    ExportCalendar,
    last_export,
    presence_patterns,
    build_timelines,
    explode_state_changes,
)
from rostermend.operators.rows import union_by_name
from rostermend.plans.rules import ACCOUNT_FIELDS, account_state

MIN_FLAPPING_REVERSALS = 2


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the addresses added, removed or changed in each export, with the changed fields."""
    calendar = ExportCalendar.of(snapshots)
    curr, prev = col("state"), col("before")
    change_type = (
        when(prev.isNull(), "added").when(curr.isNull(), "removed").otherwise("changed")
    )
    changed_fields = concat_matching_names(
        {name: ~curr[name].eqNullSafe(prev[name]) for name in ACCOUNT_FIELDS}
    )
    return (
        explode_state_changes(build_timelines(snapshots, calendar))
        .filter(col("number") > 0)
        .select(
            calendar.day(col("number")).alias("exported_on"),
            "primary_email",
            change_type.alias("change"),
            when(curr != prev, changed_fields).alias("changed_fields"),
        )
    )


def flapping_accounts(
    snapshots: DataFrame, min_reversals: int = MIN_FLAPPING_REVERSALS
) -> DataFrame:
    """Find account fields that reverted to their previous value at least ``min_reversals`` times.

    Exports that do not contain the address are skipped.
    """
    curr, prev = col("state"), col("before")
    second_prev = get("states", col("number") - 2)

    def count_field_changes(name: str) -> Column:
        is_change = ~curr[name].eqNullSafe(prev[name])
        is_reversal = (
            is_change
            & second_prev.isNotNull()
            & curr[name].eqNullSafe(second_prev[name])
        )
        return struct(
            lit(name).alias("field"),
            count_if(is_change).alias("n_changes"),
            count_if(is_reversal).alias("n_returns"),
        )

    timelines = build_timelines(snapshots, ExportCalendar.of(snapshots))
    return (
        explode_state_changes(timelines.withColumn("states", array_compact("states")))
        .filter(col("number") > 0)
        .groupBy("primary_email")
        .agg(array(*map(count_field_changes, ACCOUNT_FIELDS)).alias("fields"))
        .select("primary_email", inline("fields"))
        .filter(col("n_returns") >= min_reversals)
    )


def export_completeness(snapshots: DataFrame) -> DataFrame:
    """Count the present, lost and skipped addresses in each export.

    An export smaller than 90% of the previous one is flagged as probably truncated.
    """
    is_present = col("is_here")
    was_present = col("was_here")
    appears_later = col("number") < array_max("seen")
    counts = (
        _presence_by_export(snapshots)
        .groupBy("exported_on")
        .agg(
            _count_addresses_where(is_present).alias("n_addresses"),
            _count_addresses_where(was_present & ~is_present).alias("n_lost"),
            _count_addresses_where(~is_present & appears_later).alias("n_skipped"),
            _count_addresses_where(was_present).alias("n_before"),
        )
    )
    size = col("n_addresses")
    prev_size = col("n_before")
    return counts.withColumns(
        {
            "size_ratio": try_divide(size, prev_size),
            "is_suspect": size * 10 < prev_size * 9,
        }
    ).drop("n_before")


def unit_headcount_trend(snapshots: DataFrame) -> DataFrame:
    """Count accounts, arrivals and departures per export and org unit, excluding child units."""
    is_present = col("is_here")
    was_present = col("was_here")
    return (
        _presence_by_export(snapshots, "org_unit_path")
        .dropna(subset="org_unit_path")
        .filter(is_present | was_present)
        .groupBy("exported_on", "org_unit_path")
        .agg(
            _count_addresses_where(is_present).alias("n_accounts"),
            _count_addresses_where(is_present & ~was_present).alias("n_arrived"),
            _count_addresses_where(was_present & ~is_present).alias("n_left"),
        )
    )


def restore_plan(snapshots: DataFrame, accounts: DataFrame, domain: str) -> DataFrame:
    """Plan a rollback of a domain's accounts to the latest export, ignoring newer accounts."""
    latest_snapshot = snapshots.filter(col("exported_on") == last_export(snapshots))
    combined = union_by_name(
        df.filter(in_domain("primary_email", domain)).select(
            "primary_email", account_state().alias(source)
        )
        for source, df in {"archived": latest_snapshot, "current": accounts}.items()
    )
    # At least one current row differs from the archive if and only if the min or max state does.
    states = combined.groupBy("primary_email").agg(
        F.min("archived").alias("archived"),
        F.min("current").alias("least"),
        F.max("current").alias("greatest"),
    )
    archived = col("archived")
    min_current = col("least")
    has_changed = (min_current != archived) | (col("greatest") != archived)
    action = (
        when(min_current.isNull(), "recreate")
        .when(has_changed, "revert")
        .alias("action")
    )
    return states.select(action, "primary_email", "archived.*").dropna(subset="action")


def _presence_by_export(snapshots: DataFrame, *group_cols: str) -> DataFrame:
    """Explode each presence pattern into one row per export.

    The rows run from the pattern's first appearance through the export after its last appearance.
    """
    calendar = ExportCalendar.of(snapshots)
    export_index = col("number")
    return (
        presence_patterns(snapshots, calendar, *group_cols)
        .withColumn(
            "number", explode(sequence(array_min("seen"), array_max("seen") + 1))
        )
        .withColumns(
            {
                "exported_on": calendar.day(export_index),
                "is_here": array_contains("seen", export_index),
                "was_here": array_contains("seen", export_index - 1),
            }
        )
        .dropna(subset="exported_on")
    )


def _count_addresses_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))

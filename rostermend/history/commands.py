"""Reports on the log of commands that the nightly runs sent to the directory.

A log entry can be delivered more than once. Redelivered rows are identical, so each report either
deduplicates on ``entry_id`` and the columns it needs, or is unaffected by duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    max_by,
    percentile_approx,
    struct,
    when,
)

from rostermend.functions.text import is_non_empty, region_key
from rostermend.functions.times import seconds_between, utc_week_start
from rostermend.history.roster_edits import addressed_upserts
from rostermend.operators.as_of import with_next_event
from rostermend.operators.joins import lookup
from rostermend.plans.actions import ADMIN_CREATE, GROUP, USER_CREATE, USER_UPDATE

# 2**14 registers give a standard error of 0.8% using at most 16 KiB per HLL sketch.
SKETCH_LG_K = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def is_ok() -> Column:
    """Return true if the directory accepted the command. A null status is neither ok nor failed."""
    return col("status").eqNullSafe("ok")


def has_failed() -> Column:
    """Return true if the directory rejected the command."""
    return col("status").eqNullSafe("failed")


def deduplicate_entries(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per log entry, with ``entry_id``, ``region_key`` and the given columns."""
    return log.select("entry_id", region_key().alias("region_key"), *columns).distinct()


def accepted_user_commands(log: DataFrame) -> DataFrame:
    """Return the lowercase ``address`` and log time of each accepted user create or update."""
    is_accepted = is_ok() & col("action").isin(USER_CREATE, USER_UPDATE)
    accepted = log.filter(is_accepted & is_non_empty("target_email"))
    return accepted.select(lower("target_email").alias("address"), "logged_at")


def build_run_report(log: DataFrame) -> DataFrame:
    """Summarize command outcomes by run, action and region, with the most frequent error."""
    group_keys = ("run_id", "action", "region_key")
    error = when(has_failed(), col("error_code")).alias("error")
    per_error = (
        deduplicate_entries(log, "run_id", "action", "status", "logged_at", error)
        .groupBy(*group_keys, "error")
        .agg(
            count("*").alias("n_commands"),
            count_if(is_ok()).alias("n_ok"),
            count_if(has_failed()).alias("n_failed"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    most_frequent_first = when(
        col("error").isNotNull(), struct(-col("n_failed"), "error")
    )
    return per_error.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("n_commands", "n_ok", "n_failed")),
        F.sum(col("n_commands") - col("n_ok") - col("n_failed")).alias("n_unanswered"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min(most_frequent_first)["error"].alias("top_error"),
    )


def retry_queue(log: DataFrame) -> DataFrame:
    """Return commands whose latest attempt did not succeed, with attempts since last success."""
    keys = ("action", "target_email", "grant_unit")
    entries = log.filter(is_non_empty("target_email")).withColumns(
        {
            "target_email": lower("target_email"),
            "grant_unit": when(col("action") == ADMIN_CREATE, col("org_unit")),
        }
    )
    log_position = struct("logged_at", "entry_id")
    successes = (
        entries.filter(is_ok()).groupBy(*keys).agg(F.max(log_position).alias("last_ok"))
    )
    attempts = entries.filter(~is_ok()).select(
        *keys, "logged_at", "entry_id", "error_code"
    )
    return (
        lookup(attempts.distinct(), successes, *keys)
        .filter(col("last_ok").isNull() | (log_position > col("last_ok")))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_attempts"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            max_by("error_code", log_position).alias("last_error"),
        )
    )


def change_apply_lag(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the lag from each edit to the first command accepted after the edit was received."""
    edits = addressed_upserts(changes).select(
        "change_id", "email", "changed_at", "received_at"
    )
    unique_edits = edits.distinct().withColumn("address", lower("email"))
    accepted = accepted_user_commands(log).withColumnRenamed("logged_at", "received_at")
    return with_next_event(
        unique_edits, accepted, "address", "received_at", "applied_at"
    ).select(
        "change_id",
        "email",
        "changed_at",
        "applied_at",
        seconds_between("changed_at", "applied_at").alias("lag_seconds"),
    )


def touched_accounts(log: DataFrame) -> DataFrame:
    """Estimate distinct changed accounts per region and week, with subtotals and a grand total.

    The log is scanned once to build an HLL sketch per region and week. Totals merge those
    sketches, so accounts are not double-counted.
    """
    sketches = (
        log.filter(is_ok() & is_non_empty("target_email", "region"))
        .groupBy(
            region_key().alias("region_key"),
            utc_week_start("logged_at").alias("week_start"),
        )
        .agg(hll_sketch_agg(lower("target_email"), SKETCH_LG_K).alias("people"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("people"))
    return sketches.cube("region_key", "week_start").agg(estimate.alias("n_accounts"))


def command_latency(log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per action and region using mergeable quantile summaries."""
    durations = deduplicate_entries(
        log.filter(col("duration_ms").isNotNull()), "action", "duration_ms"
    )
    quantiles = percentile_approx(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations.groupBy("action", "region_key").agg(
        count("*").alias("n_commands"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def forecast_change_sets(planned_counts: DataFrame, log: DataFrame) -> DataFrame:
    """Forecast ``seconds`` and ``n_failures`` for each change set in ``planned_counts``.

    Estimates use historical averages for the same action and region, falling back to the action's
    average across all regions. Group syncs are excluded because they are not logged.
    """
    averages = (
        deduplicate_entries(log, "action", "status", "duration_ms")
        .rollup("action", "region_key")
        .agg(
            grouping_id().alias("n_merged_keys"),
            (avg("duration_ms") / 1000).alias("seconds"),
            avg(has_failed().cast("int")).alias("n_failures"),
        )
    )
    rates = struct("seconds", "n_failures")
    level = col("n_merged_keys")
    regional = averages.filter(level == 0).select(
        "action", "region_key", rates.alias("regional")
    )
    overall = averages.filter(level == 1).select("action", rates.alias("overall"))
    change_sets = planned_counts.filter(col("action") != GROUP).dropna(
        subset="region_key"
    )
    estimates = (
        (col("n_rows") * coalesce(f"regional.{name}", f"overall.{name}")).alias(name)
        for name in ("seconds", "n_failures")
    )
    return lookup(
        lookup(change_sets, regional, "action", "region_key"), overall, "action"
    ).select("action", "region_key", col("n_rows").alias("n_commands"), *estimates)

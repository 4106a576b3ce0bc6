"""Predict which commands the directory will reject, using the apply log of earlier runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    lower,
    struct,
    trim,
    when,
)

from rostermend.functions.text import in_domain, is_non_empty, normalize_address
from rostermend.functions.times import utc_date, utc_hour
from rostermend.history.commands import deduplicate_entries, has_failed, is_ok
from rostermend.models import classifier
from rostermend.operators.joins import lookup
from rostermend.plans.actions import ADMIN_CREATE, USER_CREATE
from rostermend.storage.scratch import materialize

ERRORS = ("duplicate", "invalid_unit", "invalid_input", "rate_limit", "backend")
THROTTLE_RATE_THRESHOLDS = (0.02, 0.1, 0.25)


def failure_features(domain: str) -> dict[str, Column]:
    """Return the boolean features that are available before a command is sent."""
    address = col("target_email")
    is_grant = col("action") == ADMIN_CREATE
    return {
        "is_create": col("action") == USER_CREATE,
        "is_grant": is_grant,
        "no_address": ~is_non_empty(address),
        "misspelt_address": address != normalize_address(address),
        "foreign_user": ~is_grant & ~in_domain(trim(address), domain),
        "unknown_unit": col("unit_exists").isNull(),
        "last_ok": col("last_try.status") == "ok",
        **{f"last_{error}": col("last_try.error_code") == error for error in ERRORS},
        **{
            f"throttled_over_{rate}": col("throttled") > rate
            for rate in THROTTLE_RATE_THRESHOLDS
        },
    }


def build_failure_examples(
    apply_log: DataFrame, org_units: DataFrame, domain: str
) -> DataFrame:
    """Build ``evidence`` and ``label`` per entry. Features use outcomes of earlier UTC days only.

    History is pre-aggregated by day, so each window partition holds at most one row per day.
    """
    entries = deduplicate_entries(
        apply_log,
        "logged_at",
        "action",
        "target_email",
        "org_unit",
        "status",
        "error_code",
    )
    entries = materialize(entries, "entries").withColumns(
        {
            "address": lower("target_email"),
            "day": utc_date("logged_at"),
            "hour": utc_hour("logged_at"),
        }
    )
    known_units = org_units.select("org_unit_path", lit(True).alias("unit_exists"))
    enriched = lookup(entries, known_units, ("org_unit", "org_unit_path"))
    enriched = lookup(
        enriched, _compute_throttle_rates(entries), "region_key", "hour", "day"
    )
    enriched = lookup(
        enriched, _get_previous_outcomes(entries), "action", "address", "day"
    )
    label = when(has_failed(), True).when(is_ok(), False).alias("label")
    features = classifier.evidence(failure_features(domain))
    return enriched.select("entry_id", "logged_at", features, label)


def predict_apply_failures(
    apply_log: DataFrame,
    org_units: DataFrame,
    domain: str,
    holdout_start: datetime,
    model_dir: str,
) -> DataFrame:
    """Train on labelled entries before ``holdout_start`` (a UTC midnight) and score those since."""
    examples = build_failure_examples(apply_log, org_units, domain)
    is_holdout = col("logged_at") >= holdout_start
    scored = classifier.train_and_score(
        examples, list(failure_features(domain)), is_holdout, model_dir
    )
    return scored.select("entry_id", "score")


def score_commands(
    apply_log: DataFrame,
    org_units: DataFrame,
    domain: str,
    since: datetime,
    model_dir: str,
) -> DataFrame:
    """Score entries from ``since`` onwards with the model saved by ``predict_apply_failures``."""
    examples = build_failure_examples(apply_log, org_units, domain).filter(
        col("logged_at") >= since
    )
    scored = classifier.score_with_stored_model(
        examples, list(failure_features(domain)), model_dir
    )
    return scored.select("entry_id", "score")


def _get_previous_outcomes(entries: DataFrame) -> DataFrame:
    """Return the latest outcome from an earlier day for each action, address and day."""
    latest_outcome = F.max(struct("logged_at", "entry_id", "status", "error_code"))
    window = Window.partitionBy("action", "address").orderBy("day")
    daily = entries.groupBy("action", "address", "day").agg(
        latest_outcome.alias("last_try")
    )
    return daily.withColumn("last_try", lag("last_try").over(window)).dropna(
        subset="last_try"
    )


def _compute_throttle_rates(entries: DataFrame) -> DataFrame:
    """Compute the fraction of commands rate-limited on earlier days, per region, hour and day."""
    daily = entries.groupBy("region_key", "hour", "day").agg(
        count("*").alias("n_sent"),
        count_if(col("error_code") == "rate_limit").alias("n_limited"),
    )
    prior_days_window = (
        Window.partitionBy("region_key", "hour")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.sum("n_limited").over(prior_days_window) / F.sum("n_sent").over(
        prior_days_window
    )
    throttle_rates = daily.select("region_key", "hour", "day", rate.alias("throttled"))
    return materialize(throttle_rates, "throttling")

"""Detect runs that deviate from a region's baseline, which may indicate a bad export or an outage.

Five counts are monitored per run and region: commands, creates, failures, unanswered commands and
backend errors. Backend errors are rare enough to reveal an outage even where failures are common.

Each count is compared with the region's median rate, so outliers do not distort the baseline.
Residuals are computed after a variance-stabilising square-root transform (Anscombe, 1948) and
divided by a robust estimate of the region's standard deviation. That estimate is zero for rare
events, so it is floored at both the sampling noise and the pooled estimate across all regions,
which captures overdispersion.

Every step after the first aggregation operates on one row per run and region.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    dayofweek,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    median,
    percentile,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from rostermend.functions.text import empty_to_null
from rostermend.functions.times import utc_date
from rostermend.history.commands import deduplicate_entries, has_failed, is_ok
from rostermend.operators.joins import lookup
from rostermend.plans.actions import USER_CREATE
from rostermend.storage.scratch import materialize

# With thousands of counts per month, four standard deviations would often give false positives.
THRESHOLD = 4.5

# Reason codes for each count, as (too high, too low). Low failure counts are not anomalies.
SIGNALS = {
    "n_commands": ("surge", "slump"),
    "n_creates": ("many_creates", "few_creates"),
    "n_failed": ("many_failures", None),
    "n_unanswered": ("many_unanswered", None),
    "n_backend_errors": ("outage", None),
}

# Convert the median and 90th percentile of absolute normal errors to a standard deviation.
_MAD_TO_STDDEV = 1.4826
_DECILE_TO_STDDEV = 0.608
_WINDOW_RADIUS_DAYS = 3
# Approximate relative error of a median over a few weeks, regardless of region size.
_BASELINE_ERROR = 0.08
_RUN_REGION_KEY = ("run_id", "run_date", "region_key")


def detect_unusual_runs(
    apply_log: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per run and region with its counts, anomaly ``score`` and ``reasons``.

    The score is the largest deviation, in standard deviations. Dates without a run get rows with a
    null ``run_id`` and the reason ``no_run``, and are excluded from the baseline.
    """
    counts = _with_expected_load(
        _fill_missing_regions(_count_by_run_and_region(apply_log))
    )
    # Normalise command volume by the weekday's expected load, and the other counts by the volume.
    signals = (
        struct(
            lit(name).alias("signal"),
            col(name).alias("observed"),
            col("load" if name == "n_commands" else "n_commands").alias("exposure"),
            lit(high_reason).alias("if_high"),
            lit(low_reason).cast("string").alias("if_low"),
        )
        for name, (high_reason, low_reason) in SIGNALS.items()
    )
    z_score = col("departure")
    reason = when(z_score >= 0, col("if_high")).otherwise(col("if_low"))
    reasons = sort_array(collect_list(when(F.abs(z_score) > threshold, reason)))
    return (
        _with_z_scores(
            counts.select(*_RUN_REGION_KEY, *SIGNALS, inline(array(*signals)))
        )
        .groupBy(*_RUN_REGION_KEY, *SIGNALS)
        .agg(
            F.max(when(col("signal") == "n_commands", col("expected"))).alias(
                "n_expected"
            ),
            F.max(when(reason.isNotNull(), F.abs(z_score)).otherwise(0)).alias("score"),
            when(_has_run(), empty_to_null(array_join(reasons, ",")))
            .otherwise("no_run")
            .alias("reasons"),
        )
        .withColumn("is_unusual", col("reasons").isNotNull())
    )


def _has_run() -> Column:
    return isnotnull("run_id")


def _count_by_run_and_region(apply_log: DataFrame) -> DataFrame:
    day = utc_date("logged_at").alias("day")
    counts = (
        deduplicate_entries(apply_log, "run_id", "action", "status", "error_code", day)
        .groupBy("run_id", "region_key")
        .agg(
            F.min("day").alias("day"),
            count("*").alias("n_commands"),
            count_if(col("action") == USER_CREATE).alias("n_creates"),
            count_if(has_failed()).alias("n_failed"),
            count_if(~has_failed() & ~is_ok()).alias("n_unanswered"),
            count_if(col("error_code") == "backend").alias("n_backend_errors"),
        )
    )
    return materialize(counts, "run-counts")


def _fill_missing_regions(counts: DataFrame) -> DataFrame:
    """Zero-fill the dates on which a region had no commands, starting from its first run."""
    runs = counts.groupBy("run_id").agg(F.min("day").alias("run_date"))
    last_date = lit(runs.agg(F.max("run_date")).first()[0]).cast("date")
    date_spine = (
        lookup(counts, runs, "run_id")
        .groupBy("region_key")
        .agg(explode(sequence(F.min("run_date"), last_date)).alias("run_date"))
    )
    run_spine = date_spine.join(runs, "run_date", "left")
    return lookup(run_spine, counts.drop("day"), "run_id", "region_key").fillna(
        0, list(SIGNALS)
    )


def _with_expected_load(counts: DataFrame) -> DataFrame:
    """Add ``load``, the expected total run size, adjusted for weekend lows and school-term trends.

    It is the median size for that weekday times the median relative level of the surrounding dates.
    """
    weekday = dayofweek("run_date").alias("weekday")
    runs = (
        counts.filter(_has_run())
        .groupBy("run_id", "run_date")
        .agg(F.sum("n_commands").alias("size"))
    )
    runs = materialize(runs.select("*", weekday), "run-sizes")
    weekday_medians = runs.groupBy("weekday").agg(median("size").alias("usual"))
    window_dates = sequence(
        *(date_add("run_date", sign * _WINDOW_RADIUS_DAYS) for sign in (-1, 1))
    )
    levels = (
        lookup(runs, weekday_medians, "weekday")
        .withColumn("run_date", explode(window_dates))
        .groupBy("run_date")
        .agg(median(col("size") / col("usual")).alias("level"))
    )
    load_factors = lookup(levels.select("*", weekday), weekday_medians, "weekday")
    expected_load = (col("usual") * col("level")).alias("load")
    return lookup(counts, load_factors.select("run_date", expected_load), "run_date")


def _with_z_scores(signals: DataFrame) -> DataFrame:
    def region_median(value: Column) -> Column:
        return median(when(_has_run(), value)).over(
            Window.partitionBy("region_key", "signal")
        )

    def anscombe(count_col: str) -> Column:
        return 2 * sqrt(col(count_col) + 3 / 8)

    baseline_rate = region_median(try_divide("observed", "exposure"))
    expected = signals.withColumn("expected", baseline_rate * col("exposure"))
    residuals = expected.withColumn(
        "residual", anscombe("observed") - anscombe("expected")
    )
    residuals = materialize(residuals, "residuals")
    abs_residual = F.abs("residual")
    pooled = residuals.filter(_has_run()).groupBy("signal")
    pooled = pooled.agg(percentile(abs_residual, 0.9).alias("ninth_decile"))
    stddev = greatest(
        _MAD_TO_STDDEV * region_median(abs_residual),
        _DECILE_TO_STDDEV * col("ninth_decile"),
        sqrt(1 + col("expected") * _BASELINE_ERROR**2),
    )
    return lookup(residuals, pooled, "signal").withColumn(
        "departure", col("residual") / stddev
    )

"""Guard against faulty exports: quarantine a region's updates if they suspend too many accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lower, when

from rostermend.concurrency import run_concurrently
from rostermend.functions.text import is_non_empty, region_key
from rostermend.operators.joins import missing, present
from rostermend.operators.rows import COPIES
from rostermend.plans.actions import USER_UPDATE
from rostermend.plans.decisions import decide_actions
from rostermend.plans.rules import TEXT_FIELDS
from rostermend.plans.users import update_payload
from rostermend.sources.change_sets import write_changes
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.storage.stored_table import StoredTable

MAX_SUSPENSION_SHARE = Fraction(1, 10)


def suspension_shares(active_users: DataFrame, max_share: Fraction) -> DataFrame:
    """Compute the count and share of active addresses that the roster would suspend, per region.

    The suspended flag is compared case-insensitively to match how the directory parses it.
    """
    suspends = bool_or(lower("suspended").eqNullSafe("on")).alias("suspends")
    counts = (
        active_users.groupBy(region_key().alias("region_key"), "email")
        .agg(suspends)
        .groupBy("region_key")
        .agg(count("*").alias("n_active"), count_if("suspends").alias("n_to_suspend"))
    )
    n_to_suspend = col("n_to_suspend")
    n_active = col("n_active")
    is_held = n_to_suspend * max_share.denominator > n_active * max_share.numerator
    return counts.withColumns({"share": n_to_suspend / n_active, "is_held": is_held})


def guard_updates(
    roster: DataFrame,
    accounts: DataFrame,
    folder: str,
    max_share: Fraction = MAX_SUSPENSION_SHARE,
) -> DataFrame:
    """Write each region's updates to ``<folder>/passed``, or to ``<folder>/held`` for review.

    Returns the per-region check results, which are stored in ``<folder>/verdicts``.
    """
    spark = roster.sparkSession
    is_active = (col("account_exists") & ~col("account_suspended")).alias("is_active")
    is_update = col("action") == USER_UPDATE
    text_cols = (when(is_update, col(name)).alias(name) for name in TEXT_FIELDS)
    with scratch_scope(spark):
        actions = decide_actions(roster.filter(is_non_empty("region")), accounts)
        required_cols = (
            "email",
            *text_cols,
            "suspended",
            "region",
            "action",
            is_active,
            COPIES,
        )
        actions = materialize(actions.select(*required_cols), "guarded-users")
        shares = suspension_shares(actions.filter("is_active"), max_share)
        results = StoredTable(spark, f"{folder}/verdicts").replace(shares)
        updates = update_payload(actions.filter(is_update), COPIES)
        held_regions = results.filter("is_held")
        join_key = (region_key(), "region_key")
        passed_changes = {USER_UPDATE: missing(updates, held_regions, join_key)}
        held_changes = {USER_UPDATE: present(updates, held_regions, join_key)}
        run_concurrently(
            spark,
            lambda: write_changes(passed_changes, f"{folder}/passed"),
            lambda: write_changes(held_changes, f"{folder}/held"),
        )
    return results

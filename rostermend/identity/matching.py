"""Match pupils to their existing accounts under other email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    lower,
    max_by,
    struct,
    when,
)

from rostermend.functions.org_paths import region_unit, explode_ancestor_units
from rostermend.functions.text import is_non_empty
from rostermend.history.roster_edits import EDIT_ORDER, addressed_upserts
from rostermend.operators.graphs import connected_components
from rostermend.operators.joins import lookup, missing, inner_join, present
from rostermend.operators.similarity import find_similar_texts
from rostermend.plans.users import user_creates
from rostermend.session import task_count
from rostermend.storage.scratch import materialize, materialize_all

MAX_EDITS = 2


def address_clusters(changes: DataFrame) -> DataFrame:
    """Map every address involved in an address change to its owner's latest address."""
    edges = (
        addressed_upserts(changes)
        .filter(is_non_empty("previous_email"))
        .groupBy(
            lower("previous_email").alias("source"), lower("email").alias("target")
        )
        .agg(F.max(struct(*EDIT_ORDER)).alias("position"))
    )
    edges = materialize(edges, "address-links")
    last_assigned = edges.groupBy("target").agg(F.max("position").alias("position"))
    components = connected_components(edges.select("source", "target"))
    nodes = materialize(
        lookup(components, last_assigned, ("node", "target")), "clustered-addresses"
    )
    clusters = nodes.groupBy("component").agg(
        max_by("node", "position").alias("latest_email"),
        count("*").alias("n_addresses"),
    )
    return lookup(nodes, clusters, "component").select(
        col("node").alias("address"), "latest_email", "n_addresses"
    )


def outdated_addresses(clusters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find accounts that use an outdated address and recommend an action for each.

    ``rename``: this is the person's only account, and renaming it prevents the sync from creating
    an empty one. ``merge``: the latest address already has an account. ``choose``: the latest
    address has no account, but several older addresses do.
    """
    existing = present(clusters, accounts, ("address", lower("primary_email")))
    is_latest = col("address") == col("latest_email")
    owner_stats = existing.groupBy("latest_email").agg(
        count("*").alias("n_accounts"), bool_or(is_latest).alias("has_moved")
    )
    advice = when(col("has_moved"), "merge").when(col("n_accounts") == 1, "rename")
    return lookup(existing.filter(~is_latest), owner_stats, "latest_email").select(
        "address",
        "latest_email",
        "n_accounts",
        advice.otherwise("choose").alias("advice"),
    )


def fuzzy_account_matches(
    roster: DataFrame, accounts: DataFrame, root_unit: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match planned new accounts by name to unclaimed accounts in the same region.

    The search finds every pair within edit distance ``max_edits``. It runs on distinct names, so
    duplicate names are compared only once.
    """
    creates = _with_normalized_name(
        user_creates(roster, accounts).dropna(subset="email"), "firstname", "lastname"
    )
    creates = creates.select(
        "email", region_unit("region", root_unit).alias("block"), "text"
    )
    unclaimed = missing(accounts, roster, ("primary_email", "email"))
    unclaimed = _with_normalized_name(unclaimed, "given_name", "family_name").select(
        "primary_email", "org_unit_path", "text"
    )
    creates, unclaimed = materialize_all(
        new=creates.distinct(), unclaimed=unclaimed.distinct()
    )
    by_block = explode_ancestor_units(unclaimed, "org_unit_path").withColumnRenamed(
        "unit", "block"
    )
    candidates = present(by_block, creates, "block")
    matches = find_similar_texts(creates, candidates, max_edits)
    pairs = inner_join(
        matches, creates.withColumnRenamed("text", "left_text"), "block", "left_text"
    )
    # A few names can be shared by many accounts, so repartition before the join fans out.
    pairs = pairs.repartition(task_count(roster.sparkSession), "email")
    pairs = inner_join(
        pairs, candidates.withColumnRenamed("text", "right_text"), "block", "right_text"
    )
    return pairs.groupBy("email", "primary_email").agg(
        F.min("distance").alias("distance")
    )


def _with_normalized_name(
    df: DataFrame, first_name_col: str, last_name_col: str
) -> DataFrame:
    valid_df = df.filter(is_non_empty(first_name_col, last_name_col))
    return valid_df.withColumn(
        "text", lower(concat_ws(" ", first_name_col, last_name_col))
    )

"""Data quality checks to run on the input tables before planning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    lower,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from rostermend.concurrency import run_concurrently
from rostermend.functions.org_paths import is_ancestor_or_self, region_unit
from rostermend.functions.text import (
    in_domain,
    is_non_empty,
    normalize_address,
    concat_matching_names,
)
from rostermend.operators.joins import lookup, inner_join, present
from rostermend.operators.rows import COPIES, collapse_copies, union_by_name
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.storage.stored_table import StoredTable

# 2**16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_LG_K = 16
SKETCH_MERGE_BUCKETS = 512

# Expected unique key of each input: the email column and, for grants, the org unit column.
KEY_COLUMNS_BY_SOURCE = {
    "roster": ("email", None),
    "accounts": ("primary_email", None),
    "wanted_grants": ("admin_email", "org_unit"),
    "held_grants": ("assignee", "scope_unit"),
}


def check_roster(
    roster: DataFrame, org_units: DataFrame, domain: str, root_unit: str
) -> DataFrame:
    """Add the ``problems`` that would cause a row to fail, be skipped or be replanned nightly."""
    email = col("email")
    duplicate_emails = (
        roster.filter(is_non_empty(email))
        .groupBy(lower(email).alias("address"))
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    df = lookup(roster, duplicate_emails, (lower(email), "address"))
    df = _flag_known_unit(df, org_units, col("org"), "unit_exists")
    df = _flag_known_unit(
        df, org_units, region_unit("region", root_unit), "region_exists"
    )
    is_invalid_email = (
        (email != lower(email)) | email.contains(" ") | ~in_domain(email, domain)
    )
    checks = {
        "no_email": ~is_non_empty(email),
        "bad_email": is_non_empty(email) & is_invalid_email,
        "repeated_email": col("is_repeated"),
        "no_name": ~is_non_empty("firstname", "lastname"),
        "bad_flag": ~col("suspended").isin("on", "off").eqNullSafe(True),
        "no_password": ~is_non_empty("password"),
        "unknown_unit": col("unit_exists").isNull(),
        "no_region": ~is_non_empty("region"),
        "unknown_region": is_non_empty("region") & col("region_exists").isNull(),
        "no_group": ~is_non_empty("group_email"),
    }
    return df.select(*roster.columns, concat_matching_names(checks).alias("problems"))


def check_wanted_grants(
    wanted_grants: DataFrame, accounts: DataFrame, org_units: DataFrame, root_unit: str
) -> DataFrame:
    """Add ``problems`` to wanted grants, flagging unknown or suspended users and invalid units."""
    email = col("admin_email")
    df = lookup(
        wanted_grants, suspension_by_address(accounts), (lower(email), "address")
    )
    df = _flag_known_unit(df, org_units, col("org_unit"), "unit_exists")
    is_in_region = is_ancestor_or_self(region_unit("region", root_unit), "org_unit")
    checks = {
        "no_email": ~is_non_empty(email),
        "capitals": email != lower(email),
        "no_account": is_non_empty(email) & col("any_suspended").isNull(),
        "suspended_account": is_non_empty(email) & col("any_suspended"),
        "unknown_unit": col("unit_exists").isNull(),
        "no_region": ~is_non_empty("region"),
        "outside_region": is_non_empty("org_unit", "region") & ~is_in_region,
    }
    return df.select(
        *wanted_grants.columns, concat_matching_names(checks).alias("problems")
    )


def quarantine_invalid_rows(
    checked: DataFrame, valid_table: StoredTable, quarantine_table: StoredTable
) -> DataFrame:
    """Write valid and invalid rows to separate tables and return their union with ``is_valid``.

    Passwords are dropped from the quarantine table because it has more readers than the roster.
    """
    is_valid = col("problems").isNull()
    with scratch_scope(checked.sparkSession):
        checked = materialize(checked, "checked-rows")
        written_dfs = run_concurrently(
            checked.sparkSession,
            lambda: valid_table.replace(checked.filter(is_valid).drop("problems")),
            lambda: quarantine_table.replace(
                checked.filter(~is_valid).drop("password")
            ),
        )
    return union_by_name(written_dfs).withColumn("is_valid", is_valid)


def suspension_by_address(accounts: DataFrame) -> DataFrame:
    """Return ``any_suspended`` and ``all_suspended`` flags for each lowercased ``address``."""
    is_suspended = col("is_suspended").eqNullSafe(True)
    return accounts.groupBy(lower("primary_email").alias("address")).agg(
        bool_or(is_suspended).alias("any_suspended"),
        bool_and(is_suspended).alias("all_suspended"),
    )


def duplicate_keys(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each input. ``n_versions`` is 1 for exact duplicates.

    Keys are counted first so that full rows are only compared for duplicate keys.
    """
    key_cols = ("source", "address", "unit")
    keyed_dfs = [_with_normalized_key(source, df) for source, df in inputs.items()]
    key_counts = (
        union_by_name(df.select(*key_cols) for df in keyed_dfs)
        .groupBy(*key_cols)
        .count()
    )
    duplicates = materialize(key_counts.filter(col("count") > 1), "repeated-keys")
    versions = collapse_copies(present(union_by_name(keyed_dfs), duplicates, *key_cols))
    return versions.groupBy(*key_cols).agg(
        F.sum(COPIES).alias("n_rows"), count("*").alias("n_versions")
    )


def near_miss_keys(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return roster emails that match an account only after lowercasing or trimming spaces."""
    addresses = (
        _union_addresses(roster, accounts)
        .groupBy("address")
        .agg(bool_or("has_account").alias("has_account"))
    )
    unmatched = addresses.filter(~col("has_account")).select(
        col("address").alias("email")
    )
    existing = addresses.filter("has_account").select(
        col("address").alias("primary_email")
    )
    cause = (
        when(lower("email") == lower("primary_email"), "case")
        .when(trim("email") == trim("primary_email"), "spaces")
        .otherwise("both")
    )
    normalized_join_key = (
        normalize_address("email"),
        normalize_address("primary_email"),
    )
    return inner_join(unmatched, existing, normalized_join_key).withColumn(
        "cause", cause
    )


def estimate_key_overlap(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the distinct addresses in each input, their union and their intersection.

    Only small HyperLogLog sketches are shuffled. They are merged in two stages so that no single
    task receives a sketch from every input partition.
    """
    sources = {"roster": ~col("has_account"), "accounts": col("has_account")}
    # Hash the addresses because sketches ignore empty strings.
    sketches = (
        hll_sketch_agg(when(predicate, xxhash64("address")), SKETCH_LG_K).alias(source)
        for source, predicate in sources.items()
    )
    estimates = (
        _union_addresses(roster, accounts)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(*sketches)
        .agg(*(hll_union_agg(source).alias(source) for source in sources))
        .select(
            hll_sketch_estimate("roster").alias("n_roster"),
            hll_sketch_estimate("accounts").alias("n_accounts"),
            hll_sketch_estimate(hll_union(*sources)).alias("n_either"),
        )
    )
    overlap = col("n_roster") + col("n_accounts") - col("n_either")
    return estimates.withColumn("n_both", greatest(overlap, lit(0)))


def _with_normalized_key(source: str, df: DataFrame) -> DataFrame:
    address_col, unit_col = KEY_COLUMNS_BY_SOURCE[source]
    return df.filter(is_non_empty(address_col)).withColumns(
        {
            "source": lit(source),
            "address": lower(address_col),
            "unit": col(unit_col) if unit_col else lit(None).cast("string"),
        }
    )


def _union_addresses(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    address_dfs = [
        roster.select(col("email").alias("address"), lit(False).alias("has_account")),
        accounts.select(
            col("primary_email").alias("address"), lit(True).alias("has_account")
        ),
    ]
    return union_by_name(address_dfs).filter(col("address").isNotNull())


def _flag_known_unit(
    df: DataFrame, org_units: DataFrame, path: Column, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if ``path`` exists in ``org_units`` and null otherwise."""
    known_units = org_units.select("org_unit_path", lit(True).alias(flag_col))
    return lookup(df, known_units, (path, "org_unit_path"))

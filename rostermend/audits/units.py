"""Account counts rolled up over the org unit hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from rostermend.functions.org_paths import explode_ancestor_units
from rostermend.operators.joins import lookup, present
from rostermend.operators.rows import COPIES, collapse_copies, union_by_name


def org_unit_rollup(org_units: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count distinct addresses directly in each unit, in its subtree, and active in its subtree.

    Nearly all addresses have a single path, so they are pre-aggregated by path before the rollup.
    Only multi-path addresses are exploded individually, so each counts once per common ancestor.
    """
    path = col("org_unit_path")
    is_active = ~col("is_suspended").eqNullSafe(True)
    account_units = accounts.filter(path.isNotNull()).withColumn("is_active", is_active)
    addresses = account_units.groupBy("primary_email").agg(
        when(F.min(path) == F.max(path), F.min(path)).alias("org_unit_path"),
        bool_or("is_active").alias("is_active"),
    )

    def expand_to_ancestors(df: DataFrame) -> DataFrame:
        return explode_ancestor_units(df, path).withColumn(
            "is_direct", col("unit") == path
        )

    single_path_counts = expand_to_ancestors(
        collapse_copies(addresses.drop("primary_email"))
    )
    multi_path_counts = (
        expand_to_ancestors(
            present(account_units, addresses.filter(path.isNull()), "primary_email")
        )
        .groupBy("unit", "primary_email")
        .agg(*(bool_or(flag).alias(flag) for flag in ("is_direct", "is_active")))
        .withColumn(COPIES, lit(1))
    )
    counts = (
        union_by_name([single_path_counts, multi_path_counts])
        .groupBy("unit")
        .agg(
            F.sum(when(col("is_direct"), col(COPIES))).alias("n_direct"),
            F.sum(COPIES).alias("n_subtree"),
            F.sum(when(col("is_active"), col(COPIES))).alias("n_active"),
        )
    )
    return lookup(org_units.select(path), counts, (path, "unit")).fillna(0)

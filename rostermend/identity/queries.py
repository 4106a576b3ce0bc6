"""Identity matching queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rostermend.identity import matching
from rostermend.tables import Tables


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each pupil's addresses, since every address change creates a new account.

    Returns one row per lowercased address involved in a change, with its owner's ``latest_email``
    and address count. Chains of any length are followed.
    """
    return matching.address_clusters(Tables(spark, data_dir)["roster_changes"])


def outdated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts to rename or merge because the pupil's address has changed.

    Returns one row per account under an earlier address, with the recommended action in ``advice``.
    """
    clusters = address_clusters(spark, data_dir)
    return matching.outdated_addresses(
        clusters, Tables(spark, data_dir).pupil_accounts()
    )


def fuzzy_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unclaimed accounts that may belong to a pupil who is about to get a new account.

    Returns one row per new address and account in the same region whose full names are within an
    edit ``distance`` of two. The search finds every such pair.
    """
    tables = Tables(spark, data_dir)
    accounts = tables.pupil_accounts()
    return matching.fuzzy_account_matches(tables["roster"], accounts, tables.root_unit)

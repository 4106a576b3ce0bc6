"""Schemas and reader for the input tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from rostermend.defaults import Scope
from rostermend.plans.scope import scoped_accounts, scoped_grants
from rostermend.storage.stored_table import StoredTable

_USER_DDL = (
    "firstname string, lastname string, org string, suspended string, password string, "
    "changepassword string, region string, group_email string"
)
_ACCOUNT_DDL = (
    "given_name string, family_name string, org_unit_path string, is_suspended boolean"
)

SCHEMAS = {
    "roster": f"email string, {_USER_DDL}",
    "accounts": f"primary_email string, {_ACCOUNT_DDL}",
    "accounts_after_runs": f"primary_email string, {_ACCOUNT_DDL}",
    "wanted_grants": "admin_email string, org_unit string, region string",
    "held_grants": "assignee string, scope_unit string, role string",
    "members": "group_email string, member_email string, role string",
    "org_units": "org_unit_path string, parent_path string",
    "export_files": (
        "file_id bigint, source string, layout string, received_at timestamp, content string"
    ),
    "account_snapshots": f"primary_email string, exported_on date, {_ACCOUNT_DDL}",
    "roster_changes": (
        "change_id bigint, op string, changed_at timestamp, received_at timestamp, "
        f"email string, previous_email string, {_USER_DDL}"
    ),
    "apply_log": (
        "entry_id bigint, run_id bigint, logged_at timestamp, action string, region string, "
        "target_email string, org_unit string, status string, error_code string, duration_ms bigint"
    ),
    "link_reviews": (
        "review_id bigint, raised_at timestamp, email string, primary_email string, "
        "same_person boolean"
    ),
}


class Tables:
    """Reads input tables from a folder using their declared schemas, e.g. ``tables["roster"]``.

    ``domain``, ``role`` and ``root_unit`` define the directory scope managed in this session.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.domain, self.role, self.root_unit = Scope.of(spark)
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def stored(self, name: str, folder: str) -> StoredTable:
        """Return a writable table at ``<folder>/<name>``, initialized from the input table."""
        table = StoredTable(self.spark, f"{folder}/{name}")
        return table.start_from(self.path(name), SCHEMAS[name])

    def pupil_accounts(self) -> DataFrame:
        return scoped_accounts(self["accounts"], self.domain)

    def managed_grants(self) -> DataFrame:
        return scoped_grants(self["held_grants"], self.role)

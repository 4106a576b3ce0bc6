"""Source and sink queries over a folder of input tables.

Output is written to ``work_dir`` or, if it is omitted, to a new folder in shared scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from rostermend.operators.rows import union_by_name
from rostermend.plans.rules import USER_FIELDS
from rostermend.sources import formats
from rostermend.sources.change_sets import write_changes
from rostermend.sources.raw_files import (
    accepted_records,
    check_unlabelled_files,
    validate_all_files,
    screen_files,
)
from rostermend.storage.scratch import scratch_folder
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables


def read_roster_exports(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Read the desired users from the valid JSON export files.

    Returns one row per record, with its ``file_id``. Files may be arrays, JSON Lines or
    column-oriented objects. All values are read as strings, so passwords keep their leading zeros.
    Invalid files are written to ``quarantine``.
    """
    return _load_export(Tables(spark, data_dir), work_dir, formats.ROSTER)


def read_account_exports(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Read the current users from the valid CSV export files.

    Returns one row per record, with its ``file_id``. Columns are resolved from each file's own
    header. Empty fields become null, but ``NA`` is kept as a name. Invalid files are written to
    ``quarantine``.
    """
    return _load_export(Tables(spark, data_dir), work_dir, formats.ACCOUNTS)


def read_wanted_grant_exports(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Read the desired admin grants from the valid JSON export files.

    Returns one row per record, with its ``file_id``. Invalid files are written to ``quarantine``.
    """
    return _load_export(Tables(spark, data_dir), work_dir, formats.WANTED_GRANTS)


def read_held_grant_exports(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Read the current admin grants from the valid CSV export files.

    Returns one row per record, with its ``file_id``. Files without a role column default to the
    managed role. Invalid files are written to ``quarantine``.
    """
    return _load_export(Tables(spark, data_dir), work_dir, formats.HELD_GRANTS)


def load_unlabelled_exports(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Load the desired users and grants from JSON export files, auto-detecting each file's layout.

    Returns one row per record, with its file's ``source`` and ``detected_layout``. Grants populate
    ``email``, ``org`` and ``region``. Files that match no layout, or have a missing or nested
    field, are written to ``quarantine``.
    """
    files_df = Tables(spark, data_dir)["export_files"]
    exports = (formats.ROSTER, formats.WANTED_GRANTS)
    quarantine = _quarantine_table(spark, work_dir)
    checked_df = screen_files(
        files_df, quarantine, *exports, check=check_unlabelled_files
    )
    users_df, grants_df = (
        accepted_records(checked_df, export, "source", "layout") for export in exports
    )
    grants_df = grants_df.withColumnsRenamed(
        {"admin_email": "email", "org_unit": "org"}
    )
    return union_by_name([users_df, grants_df]).withColumnRenamed(
        "layout", "detected_layout"
    )


def validate_export_files(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Validate every raw export file, so that a corrupt file is not mistaken for missing users.

    ``status`` is ``ok``, ``empty``, ``malformed`` or ``missing_column``. Valid files report their
    ``n_records``. Invalid files are written to ``quarantine`` with their content and a reason.
    """
    return validate_all_files(
        Tables(spark, data_dir)["export_files"], _quarantine_table(spark, work_dir)
    )


def split_by_region(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write the roster edits, excluding passwords, as CSV partitioned by region.

    Replaces the previous run's output and returns the rows read back, with their ``region_key``.
    Edits with no region are skipped and their count is logged.
    """
    edits_df = Tables(spark, data_dir)["roster_changes"].select(
        "change_id", "op", "changed_at", "email", *USER_FIELDS, "region"
    )
    output = work_dir or scratch_folder(spark, "by-region")
    return write_changes({"edits": edits_df}, output).read("edits")


def _load_export(
    tables: Tables, work_dir: str, export: formats.ExportFormat
) -> DataFrame:
    checked_df = screen_files(
        tables["export_files"], _quarantine_table(tables.spark, work_dir), export
    )
    return accepted_records(checked_df, export, role=tables.role)


def _quarantine_table(spark: SparkSession, work_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{work_dir or scratch_folder(spark, 'files')}/quarantine"
    )

"""Read and write full exports. A missing field or malformed JSON fails the job.

Values are read as strings, so passwords keep their leading zeros and a name such as ``NA`` is not
treated as null. A path may be a file, a folder, a glob, or a folder managed by ``write_export``.

A JSON export is parsed and validated eagerly, and its records are materialized in scratch storage.
They may contain passwords, so read it inside a ``scratch_scope``. To quarantine invalid files and
continue with the rest, use :mod:`rostermend.sources.raw_files` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rostermend.sources import formats
from rostermend.sources.formats import ExportError, ExportFormat
from rostermend.sources.json_exports import read_json_export
from rostermend.storage.filesystem import escape_glob
from rostermend.storage.scratch import materialize
from rostermend.storage.versions import VersionedFolder


def read_roster(spark: SparkSession, path: str, layout: str | None = None) -> DataFrame:
    """Read the desired users. If ``layout`` is omitted, it is detected from each file's content."""
    return _read_json(spark, path, formats.ROSTER, layout)


def read_wanted_grants(
    spark: SparkSession, path: str, layout: str | None = None
) -> DataFrame:
    """Read the desired admin grants."""
    return _read_json(spark, path, formats.WANTED_GRANTS, layout)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current users, resolving columns by header name."""
    return _read_csv(spark, path, formats.ACCOUNTS)


def read_held_grants(spark: SparkSession, path: str, role: str) -> DataFrame:
    """Read the current admin grants, defaulting to ``role`` if the export has no role column."""
    return _read_csv(spark, path, formats.HELD_GRANTS, role=role)


def materialize_csv(df: DataFrame) -> DataFrame:
    """Materialize a CSV export for reuse, since each CSV file is parsed by a single task."""
    return materialize(df, "csv-records", group_rows=formats.ROWS_PER_ROW_GROUP)


def write_export(df: DataFrame, export: ExportFormat, folder: str) -> str:
    """Overwrite the export in ``folder`` as CSV or JSON Lines, and return the folder."""
    export_df = df.select(
        *(col(column).alias(name) for name, column in export.columns.items())
    )
    with VersionedFolder(df.sparkSession, folder).publishing() as version:
        if formats.CSV in export.layouts:
            export_df.write.options(**formats.CSV_WRITING).csv(version.path)
        else:
            export_df.write.json(version.path, ignoreNullFields=False)
    return folder


def _read_csv(
    spark: SparkSession, path: str, export: ExportFormat, **defaults: str
) -> DataFrame:
    # Only column names are inferred, not types. A file with a mismatched header fails the read.
    raw_df = spark.read.options(**formats.CSV_READING).csv(
        _resolve_current_path(spark, path)
    )
    if missing := [name for name in export.required if name not in raw_df.columns]:
        raise ExportError(
            f"the {export.source} export in {path} lacks {', '.join(missing)}"
        )
    values = {
        name: col(f"`{name}`") if name in raw_df.columns else lit(defaults[name])
        for name in export.columns
    }
    return raw_df.select(*(export.typed(name, value) for name, value in values.items()))


def _read_json(
    spark: SparkSession, path: str, export: ExportFormat, layout: str | None
) -> DataFrame:
    if layout not in (None, *export.layouts):
        raise ValueError(
            f"layout must be one of {', '.join(export.layouts)}, not {layout}"
        )
    data_path = _resolve_current_path(spark, path)
    # A blank file is an empty table only in a published version; elsewhere it may be a failed export.
    raw_df = read_json_export(
        spark, data_path, export, layout, may_be_blank=data_path != path
    )
    return raw_df.select(*(export.typed(name, col(name)) for name in export.columns))


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    version = VersionedFolder(spark, path).current()
    return escape_glob(version.path) if version else path

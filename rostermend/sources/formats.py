"""File format definitions for the four exports, and the dialect used for all CSV output."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

JSON_ARRAY = "json_array"
JSON_LINES = "json_lines"
JSON_COLUMNS = "json_columns"
CSV = "csv"
JSON_LAYOUTS = (JSON_LINES, JSON_ARRAY, JSON_COLUMNS)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# RFC 4180: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Limit file size: values may contain line breaks, so each file must be read by a single task.
CSV_WRITING = {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": "1000000"}
CSV_READING = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Parsed exports are stored in row groups of this size, so even one file can be split across tasks.
ROWS_PER_ROW_GROUP = 10_000


class ExportError(ValueError):
    """Raised when an export is invalid and cannot be used to build a plan."""


@dataclass(frozen=True)
class ExportFormat:
    """An export's source table, supported layouts and field-to-column mapping."""

    source: str
    layouts: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def typed(self, name: str, value: Column) -> Column:
        """Convert a raw field to its table column. Only "true" and "false" parse as booleans."""
        if name in self.booleans:
            value = when(lower(value) == "true", True).when(
                lower(value) == "false", False
            )
        return value.alias(self.columns[name])


# Field names match the exports produced by the school database and the directory.
ROSTER = ExportFormat(
    "roster",
    JSON_LAYOUTS,
    {
        "email": "email",
        "firstname": "firstname",
        "lastname": "lastname",
        "org": "org",
        "suspended": "suspended",
        "password": "password",
        "changepassword": "changepassword",
        "region": "region",
        "group_email": "group_email",
    },
)
ACCOUNTS = ExportFormat(
    "accounts",
    (CSV,),
    {
        "primaryEmail": "primary_email",
        "name.givenName": "given_name",
        "name.familyName": "family_name",
        "orgUnitPath": "org_unit_path",
        "suspended": "is_suspended",
    },
    booleans=("suspended",),
)
WANTED_GRANTS = ExportFormat(
    "wanted_grants",
    JSON_LAYOUTS,
    {"user": "admin_email", "OU": "org_unit", "region": "region"},
)
HELD_GRANTS = ExportFormat(
    "held_grants",
    (CSV,),
    {"assignedToUser": "assignee", "orgUnit": "scope_unit", "role": "role"},
    optional=("role",),
)
EXPORT_FORMATS = (ROSTER, ACCOUNTS, WANTED_GRANTS, HELD_GRANTS)

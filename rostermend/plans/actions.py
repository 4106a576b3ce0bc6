"""The four action types and the columns of their change sets."""

from pyspark.sql.types import StringType, StructField, StructType

USER_CREATE = "user_create"
USER_UPDATE = "user_update"
GROUP = "group"
ADMIN_CREATE = "admin_create"

# Only user creates include a password.
COLUMNS = {
    USER_CREATE: (
        "email",
        "firstname",
        "lastname",
        "suspended",
        "org",
        "password",
        "changepassword",
        "region",
    ),
    USER_UPDATE: (
        "primary_email",
        "firstname",
        "lastname",
        "suspended",
        "org",
        "changepassword",
        "region",
    ),
    GROUP: ("group_email", "region"),
    ADMIN_CREATE: ("admin_email", "role", "org_unit", "region"),
}


def schema_of(action: str) -> StructType:
    """Return the read schema for an action's files. All columns are strings."""
    return StructType([StructField(name, StringType()) for name in COLUMNS[action]])

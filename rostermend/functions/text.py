"""Column expressions for email addresses, regions and other strings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    trim,
    when,
)

from rostermend.functions import ColumnOrName, as_column


def is_non_empty(*columns: ColumnOrName) -> Column:
    """Return true if none of the values is null or empty. The result is never null."""
    values = map(as_column, columns)
    return reduce(and_, (value.isNotNull() & (value != "") for value in values))


def empty_to_null(column: ColumnOrName) -> Column:
    value = as_column(column)
    return when(value != "", value)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, as a CSV round trip would."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: empty_to_null(name) for name in string_cols})


def in_domain(address: ColumnOrName, domain: str) -> Column:
    """Return true if the address is in ``domain``, ignoring case. Subdomains do not match."""
    return lower(address).endswith(f"@{domain.lower()}")


def region_key(region: ColumnOrName = "region") -> Column:
    """Return the grouping key for a region's changes: lowercase, untrimmed, null if empty."""
    return lower(empty_to_null(region))


def normalize_address(address: ColumnOrName) -> Column:
    """Lowercase an email address and trim leading and trailing spaces."""
    return lower(trim(address))


def normalize_nfc(column: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC with Spark's bundled ICU library, skipping ASCII values."""
    text = as_column(column)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def differs(left: Column, right: Column) -> Column:
    """Return true unless both values are non-null and equal. Two nulls count as different."""
    return coalesce(left != right, lit(True))


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Return true if ``differs`` is true for any pair. The result is never null."""
    return reduce(or_, (differs(left, right) for left, right in pairs))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = (when(condition, name) for name, condition in conditions.items())
    return empty_to_null(concat_ws(",", *names))

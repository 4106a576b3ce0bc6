"""Org-unit paths such as ``/Students/North/Year 7``.

A unit covers itself and every path that continues it with a slash, and the root ``/`` covers every
path that starts with one. Case counts and no character is a wildcard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    concat,
    explode,
    lit,
    sequence,
    split,
    substr,
    substring_index,
    when,
)

from rostermend.functions import ColumnOrName, as_column


def region_unit(region: ColumnOrName, root_unit: str) -> Column:
    """Return the path of a region's top-level unit, or null if the region is null."""
    return concat(lit(_subtree_prefix(root_unit)), region)


def is_ancestor_or_self(unit: ColumnOrName, path: ColumnOrName) -> Column:
    """Return true if ``path`` is ``unit`` or one of its descendants."""
    unit, path = as_column(unit), as_column(path)
    prefix = when(unit == "/", unit).otherwise(concat(unit, lit("/")))
    return (path == unit) | path.startswith(prefix)


def top_level_unit(path: ColumnOrName, root_unit: str) -> Column:
    """Return the first path segment below ``root_unit``, or null if the path is not below it."""
    prefix = _subtree_prefix(root_unit)
    name = substring_index(substr(path, lit(len(prefix) + 1)), "/", 1)
    return when(as_column(path).startswith(prefix), name)


def explode_ancestor_units(df: DataFrame, path: ColumnOrName) -> DataFrame:
    """Explode each row into one row per ancestor ``unit``, including the path itself.

    Rows with a null path are dropped. This turns a subtree membership test into an equi-join;
    joining on a prefix condition would compare every row with every unit.
    """
    path = as_column(path)
    # Depth 0 represents the root. Skip it if truncating the path at a slash already yields "/".
    below_root = path.startswith("/") & (substring_index(path, "/", 2) != "/")
    depths = sequence(when(below_root, 0).otherwise(1), array_size(split(path, "/")))
    ancestor_path = call_function("substring_index", path, lit("/"), col("_depth"))
    return (
        df.withColumn("_depth", explode(depths))
        .withColumn("unit", when(col("_depth") == 0, "/").otherwise(ancestor_path))
        .drop("_depth")
    )


def _subtree_prefix(unit: str) -> str:
    return unit.rstrip("/") + "/"

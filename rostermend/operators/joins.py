"""Joins between a desired and an observed table that tolerate key skew on either side.

A join key is either a shared column name or a ``(left, right)`` pair of names or expressions.
Comparisons are null-safe; filter the right side if null keys should not match.

Skew is handled in two ways. The right side is aggregated, which combines duplicates before the
shuffle. The left side is split by adaptive query execution (AQE). AQE only splits a join that reads
both sides directly from a shuffle, and a plain ``==`` against an aggregate reuses the aggregate's
partitioning instead, leaving the skewed key in a single task. The null-safe comparison used here
forces a separate shuffle on each side, so the split applies.

No join hints are used: Spark broadcasts a side only if it is below the session's size threshold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rostermend.functions import ColumnOrName, as_column

JoinKey = str | tuple[ColumnOrName, ColumnOrName]


def lookup(
    df: DataFrame, lookup_df: DataFrame, *on: JoinKey, how: str = "left"
) -> DataFrame:
    """Enrich ``df`` with the non-key columns of ``lookup_df``, which must have unique join keys."""
    keys, condition = _join_keys(on)
    key_names = [
        right for _, right in map(_split_join_key, on) if isinstance(right, str)
    ]
    return df.join(lookup_df.withColumns(keys).drop(*key_names), condition, how).drop(
        *keys
    )


def missing(desired: DataFrame, observed: DataFrame, *on: JoinKey) -> DataFrame:
    """Return desired rows with no match in ``observed``, keeping duplicates (left anti join)."""
    return _filter_by_keys(desired, observed, on, "left_anti")


def present(desired: DataFrame, observed: DataFrame, *on: JoinKey) -> DataFrame:
    """Return desired rows with at least one match in ``observed`` (left semi join)."""
    return _filter_by_keys(desired, observed, on, "left_semi")


def inner_join(desired: DataFrame, observed: DataFrame, *on: JoinKey) -> DataFrame:
    """Return one row per matching pair of desired and observed rows, with the columns of both."""
    keys, condition = _join_keys(on)
    shared_keys = [key for key in on if isinstance(key, str)]
    return desired.join(observed.withColumns(keys).drop(*shared_keys), condition).drop(
        *keys
    )


def left_outer_join(desired: DataFrame, observed: DataFrame, *on: JoinKey) -> DataFrame:
    """Return all matching pairs, plus unmatched desired rows padded with nulls.

    Implemented as the union of an inner join and an anti join because Spark cannot split a skewed
    key on the right side of a left outer join.
    """
    unmatched = missing(desired, observed, *on)
    return inner_join(desired, observed, *on).unionByName(
        unmatched, allowMissingColumns=True
    )


def _filter_by_keys(
    left: DataFrame, right: DataFrame, on: Sequence[JoinKey], how: str
) -> DataFrame:
    keys, condition = _join_keys(on)
    return left.join(right.withColumns(keys).select(*keys).distinct(), condition, how)


def _join_keys(on: Sequence[JoinKey]) -> tuple[dict[str, Column], Column]:
    """Return the right side's keys under temporary aliases, and the null-safe join condition."""
    key_pairs = {
        f"_key{position}": _split_join_key(key) for position, key in enumerate(on)
    }
    conditions = (
        as_column(left).eqNullSafe(col(name)) for name, (left, _) in key_pairs.items()
    )
    return {name: as_column(right) for name, (_, right) in key_pairs.items()}, reduce(
        and_, conditions
    )


def _split_join_key(key: JoinKey) -> tuple[ColumnOrName, ColumnOrName]:
    return (key, key) if isinstance(key, str) else key

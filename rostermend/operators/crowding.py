"""Skew-aware joins that use separate strategies for regular and skewed keys.

A plain join is optimal for keys with few rows on the observed side: it shuffles each side once, its
output is linear in the desired side, and Spark splits keys that are skewed on that side. Keys that
are skewed on the observed side need pre-aggregation, which would double the cost if it were applied
to every key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from rostermend.operators.joins import missing, inner_join, present
from rostermend.operators.rows import collapse_copies, expand_copies, union_by_name
from rostermend.storage.scratch import materialize

SKEW_ROW_THRESHOLD = 8

Join = Callable[[DataFrame, DataFrame], DataFrame]


class SkewedKeys:
    """The values of ``key`` that occur more than ``max_rows`` times in ``observed``.

    Detection takes one pass over the key column and shuffles only truncated hashes. A regular key
    whose hash collides with a skewed key also uses the skew strategy, with the same result. The
    hashes stay in a DataFrame, regardless of how many there are.
    """

    def __init__(
        self, observed: DataFrame, key: str, max_rows: int = SKEW_ROW_THRESHOLD
    ):
        hash_counts = observed.groupBy(_short_hash(key).alias("hash")).count()
        skewed = hash_counts.filter(col("count") > max_rows).select("hash")
        self._key = key
        self._table = None if skewed.isEmpty() else materialize(skewed, "crowded-keys")

    @property
    def exist(self) -> bool:
        return self._table is not None

    def join(
        self,
        desired: DataFrame,
        observed: DataFrame,
        on: str,
        regular_join: Join,
        skew_join: Join,
    ) -> list[DataFrame]:
        """Return the join result for regular keys, followed by the result for skewed keys, if any.

        ``on`` is the desired side's join key. Each join function receives all rows for its keys.
        """
        if self._table is None:
            return [regular_join(desired, observed)]
        desired_key, observed_key = (
            (_short_hash(key), "hash") for key in (on, self._key)
        )
        return [
            join_fn(
                filter_fn(desired, self._table, desired_key),
                filter_fn(observed, self._table, observed_key),
            )
            for join_fn, filter_fn in ((regular_join, missing), (skew_join, present))
        ]


def changed(
    desired: DataFrame, observed: DataFrame, on: str | tuple[str, str], where: Column
) -> DataFrame:
    """Inner join the two sides and filter by ``where``. Duplicate rows multiply the output.

    Each side is shuffled once. Duplicates are collapsed and compared once only for skewed keys.
    """

    def join_and_filter(desired: DataFrame, observed: DataFrame) -> DataFrame:
        return inner_join(desired, observed, on).filter(where)

    def join_deduplicated(desired: DataFrame, observed: DataFrame) -> DataFrame:
        return expand_copies(join_and_filter(desired, collapse_copies(observed)))

    desired_key, observed_key = (on, on) if isinstance(on, str) else on
    return union_by_name(
        SkewedKeys(observed, observed_key).join(
            desired, observed, desired_key, join_and_filter, join_deduplicated
        )
    )


def _short_hash(key: str) -> Column:
    """Return a 40-bit hash, enough to keep the collision rate low for 100 billion keys."""
    return shiftrightunsigned(xxhash64(key), 24)

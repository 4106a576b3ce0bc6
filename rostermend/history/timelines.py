"""Aggregate the archived directory exports into one row per address.

Addresses are compared exactly. If an export has several rows for an address, the minimum state is
used. Duplicates are aggregated before the shuffle, so arrays hold at most one entry per export.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    getbit,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode_outer,
    struct,
    transform,
    when,
)

from rostermend.functions import ColumnOrName
from rostermend.plans.rules import account_state

# Pivoting saves a shuffle, but compares every row against every export date.
MAX_PIVOTED_EXPORTS = 12

_MASK_BITS = 64


class ExportCalendar:
    """Sorted export dates. With at most one per day, they are safe to collect to the driver."""

    def __init__(self, dates: list[date]):
        self.dates = dates
        self.as_array = lit(dates).cast("array<date>")

    @classmethod
    def of(cls, snapshots: DataFrame) -> "ExportCalendar":
        return cls(
            sorted(
                row[0] for row in snapshots.select("exported_on").distinct().collect()
            )
        )

    def number(self, exported_on: ColumnOrName) -> Column:
        """Return the zero-based index of an export date."""
        return (
            call_function("array_position", self.as_array, exported_on).cast("int") - 1
        )

    def day(self, index: Column) -> Column:
        """Return the export date at ``index``, or null if the index is out of range."""
        return get(self.as_array, index)


def last_export(snapshots: DataFrame) -> date | None:
    """Return the latest export date, or None if the archive is empty."""
    return snapshots.agg(F.max("exported_on")).first()[0]


def build_timelines(snapshots: DataFrame, calendar: ExportCalendar) -> DataFrame:
    """Build each address's ``states`` array: one entry per export, null where it is absent."""
    if 0 < len(calendar.dates) <= MAX_PIVOTED_EXPORTS:
        pivoted = (
            when(col("exported_on") == day, account_state()) for day in calendar.dates
        )
        return snapshots.groupBy("primary_email").agg(
            array(*map(F.min, pivoted)).alias("states")
        )
    state_by_date = map_from_entries(collect_list(struct("exported_on", "state")))
    all_dates = map_from_arrays(calendar.as_array, calendar.as_array)
    states = map_values(
        map_zip_with(all_dates, state_by_date, lambda _, __, state: state)
    )
    return (
        snapshots.groupBy("primary_email", "exported_on")
        .agg(F.min(account_state()).alias("state"))
        .groupBy("primary_email")
        .agg(states.alias("states"))
    )


def explode_state_changes(timelines: DataFrame) -> DataFrame:
    """Explode timelines into a row per index ``number`` where ``state`` differs from ``before``."""
    return (
        timelines.select("*", posexplode_outer("states").alias("number", "state"))
        .withColumn("before", get("states", col("number") - 1))
        .filter(~col("state").eqNullSafe(col("before")))
    )


def presence_patterns(
    snapshots: DataFrame, calendar: ExportCalendar, *group_cols: str
) -> DataFrame:
    """Count the addresses that appear in exactly the same exports, grouped by ``group_cols``.

    ``seen`` lists the export indexes and ``count`` is the number of addresses. Each address's
    presence is encoded as a bitmask, which Spark can aggregate without sorting.
    """

    def get_word_index(index: Column) -> Column:
        return (index / _MASK_BITS).cast("int")

    def is_bit_set(index: Column) -> Column:
        return getbit(col("mask")[get_word_index(index)], index % _MASK_BITS) == 1

    export_index = calendar.number("exported_on")
    export_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), export_index % _MASK_BITS
    )
    mask_words = (
        bit_or(
            when(get_word_index(export_index) == word_index, export_bit).otherwise(0)
        )
        for word_index in range(len(calendar.dates) // _MASK_BITS + 1)
    )
    export_indexes = transform(calendar.as_array, lambda _, index: index)
    return (
        snapshots.groupBy("primary_email", *group_cols)
        .agg(array(*mask_words).alias("mask"))
        .groupBy(*group_cols, "mask")
        .count()
        .select(
            *group_cols, F.filter(export_indexes, is_bit_set).alias("seen"), "count"
        )
    )

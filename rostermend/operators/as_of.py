"""A forward as-of join whose work stays linear however many rows and events one key has."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    lit,
    struct,
)

from rostermend.functions.times import time_slot
from rostermend.operators.crowding import SkewedKeys
from rostermend.operators.joins import lookup
from rostermend.operators.rows import distinct_keys, union_by_name

# A key with up to this many events hands all of them to each of its rows.
MAX_COLLECTED_EVENTS = 64
TIME_BUCKET = timedelta(minutes=1)


def with_next_event(
    rows: DataFrame, events: DataFrame, key: str, at: str, name: str
) -> DataFrame:
    """Adds as ``name`` the time of the first event of the row's ``key`` at or after its time.

    Both tables have the columns ``key`` and ``at``, without nulls.
    """
    return with_min_future_value(
        rows, events.select(key, at, col(at).alias(name)), key, at, name
    )


def with_min_future_value(
    rows: DataFrame, events: DataFrame, key: str, at: str, value: str
) -> DataFrame:
    """Adds the least ``value`` among the events of the row's ``key`` at or after its time."""

    def from_lists(rows: DataFrame, events: DataFrame) -> DataFrame:
        lists = events.groupBy(key).agg(collect_list(struct(at, value)).alias(value))
        to_come = F.filter(value, lambda event: event[at] >= col(at))
        return lookup(rows, lists, key).withColumn(value, array_min(to_come[value]))

    def by_sorting(rows: DataFrame, events: DataFrame) -> DataFrame:
        asked = distinct_keys(rows, key, at).toDF("key", "at")
        happened = events.groupBy(key, at).agg(F.min(value)).toDF("key", "at", "next")
        return lookup(
            rows, _find_next_events(asked, happened).toDF(key, at, value), key, at
        )

    crowds = SkewedKeys(events, key, MAX_COLLECTED_EVENTS)
    return union_by_name(crowds.join(rows, events, key, from_lists, by_sorting))


def _find_next_events(asked: DataFrame, happened: DataFrame) -> DataFrame:
    """The least ``next`` to come for each distinct ``key`` and instant ``at`` that is asked about.

    Questions and events are sorted together within one key and one short slot of time, so a key
    spreads over all its slots. Each slot is first handed the earliest event of the later slots,
    which a window over one row per slot finds.
    """
    sides = [asked.withColumn("asks", lit(True)), happened]
    instants = union_by_name(sides).withColumn("slot", time_slot("at", TIME_BUCKET))
    slots = instants.groupBy("key", "slot").agg(F.min("next").alias("next"))
    # Both windows run backwards in time, because only a growing frame is computed incrementally.
    later_slots = (
        Window.partitionBy("key")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    handed_on = slots.withColumn("next", F.min("next").over(later_slots)).dropna(
        subset="next"
    )
    from_then_on = (
        Window.partitionBy("key", "slot")
        .orderBy(desc_nulls_first("at"), asc_nulls_first("asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([instants, handed_on])
        .withColumn("next", F.min("next").over(from_then_on))
        .filter("asks")
        .select("key", "at", "next")
    )

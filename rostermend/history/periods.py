"""SCD Type 2 account history: one row per period in which an account's state was unchanged.

``valid_to`` is the date of the first export after the period, or null while the period is open.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from rostermend.history.timelines import (
    ExportCalendar,
    build_timelines,
    explode_state_changes,
)
from rostermend.operators.rows import union_by_name
from rostermend.plans.rules import account_state
from rostermend.storage.stored_table import StoredTable

_COLUMNS = ("primary_email", "state.*", "valid_from", "valid_to")
_LAST_EXPORT = "last_export"


def build_history(snapshots: DataFrame, calendar: ExportCalendar) -> DataFrame:
    """Build the account history from all export snapshots in one pass."""
    start_idx = col("number")
    has_ended = transform(
        "states", lambda state, idx: (idx > start_idx) & ~state.eqNullSafe(col("state"))
    )
    end_idx = array_position(has_ended, True).cast("int") - 1
    return (
        explode_state_changes(build_timelines(snapshots, calendar))
        .dropna(subset="state")
        .withColumns(
            {"valid_from": calendar.day(start_idx), "valid_to": calendar.day(end_idx)}
        )
        .select(*_COLUMNS)
    )


def extend_history(
    history: DataFrame, export: DataFrame, exported_on: date
) -> DataFrame:
    """Merge one new export into the history. Closed periods are not shuffled."""
    is_open = col("valid_to").isNull()
    old = history.filter(is_open).select(
        "primary_email", account_state().alias("old"), "valid_from"
    )
    new = export.select("primary_email", account_state().alias("new"))
    merged = (
        union_by_name([old, new])
        .groupBy("primary_email")
        .agg(*(F.min(name).alias(name) for name in ("old", "valid_from", "new")))
    )

    def build_period(state: Column, start: Column, end: Column) -> Column:
        return struct(
            state.alias("state"), start.alias("valid_from"), end.alias("valid_to")
        )

    has_changed = ~col("old").eqNullSafe(col("new"))
    export_date = lit(exported_on)
    periods = array(
        build_period(col("old"), col("valid_from"), when(has_changed, export_date)),
        build_period(
            when(has_changed, col("new")), export_date, lit(None).cast("date")
        ),
    )
    updated_periods = merged.select("primary_email", inline(periods)).dropna(
        subset="state"
    )
    return history.filter(~is_open).unionByName(updated_periods.select(*_COLUMNS))


def update_history(snapshots: DataFrame, history: StoredTable) -> None:
    """Build the stored history or, if it exists, incrementally merge each newer export."""
    high_water_mark = history.note(_LAST_EXPORT)
    if high_water_mark is None:
        calendar = ExportCalendar.of(snapshots)
        last_export = calendar.dates[-1].isoformat() if calendar.dates else None
        history.replace(
            build_history(snapshots, calendar), **{_LAST_EXPORT: last_export}
        )
        return
    pending = snapshots.filter(col("exported_on") > date.fromisoformat(high_water_mark))
    for day in ExportCalendar.of(pending).dates:
        extended = extend_history(
            history.read(), pending.filter(col("exported_on") == day), day
        )
        history.replace(extended, **{_LAST_EXPORT: day.isoformat()})

"""Process the roster change feed. Upserts contain the full new row; deletes only the address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostermend.concurrency import run_concurrently
from rostermend.functions.text import is_non_empty
from rostermend.operators.joins import missing
from rostermend.operators.rows import latest_per_key, union_by_name
from rostermend.storage.stored_table import StoredTable

# Order edits by event time rather than arrival time. The change ID is only a tiebreaker.
EDIT_ORDER = ("changed_at", "change_id")


def addressed_upserts(changes: DataFrame) -> DataFrame:
    """Return the upserts that have a non-empty address, including redelivered duplicates."""
    return changes.filter((col("op") == "upsert") & is_non_empty("email"))


def deciding_edits(
    changes: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest edit, including deletes, keyed by address and any ``per`` columns."""
    edits = changes.filter(is_non_empty("email")).select(
        "email", *per, *EDIT_ORDER, *columns
    )
    return latest_per_key(edits, ["email", *per], EDIT_ORDER)


def surviving_rows(edits: DataFrame) -> DataFrame:
    """Filter deletes out of the latest edits and drop the ``op`` column."""
    return edits.filter(col("op") != "delete").drop("op")


def apply_roster_edits(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace or delete all roster rows for each edited address, according to its latest edit.

    ``changes`` must be the full feed since the roster export. ``change_id`` marks the edited rows.
    """
    value_cols = [name for name in roster.columns if name not in ("email", "change_id")]
    upserts = surviving_rows(deciding_edits(changes, ["op", *value_cols])).drop(
        "changed_at"
    )
    return union_by_name(
        [missing(roster, changes.filter(is_non_empty("email")), "email"), upserts]
    )


def merge_roster_changes(
    changes: DataFrame, roster: StoredTable, unaddressed: StoredTable
) -> None:
    """Merge changes into the stored roster and quarantine edits that have no address."""
    quarantined = changes.filter(~is_non_empty("email")).drop("password").distinct()
    run_concurrently(
        roster.spark,
        lambda: unaddressed.replace(quarantined),
        lambda: roster.replace(apply_roster_edits(roster.read(), changes)),
    )

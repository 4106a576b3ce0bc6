"""Maintain the current desired state of each edited user."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rostermend.history.roster_edits import deciding_edits, surviving_rows
from rostermend.plans.rules import USER_FIELDS
from rostermend.storage.stored_table import KeyedTable
from rostermend.streaming.feeds import StreamJob

_VALUE_COLUMNS = ("op", *USER_FIELDS, "region", "group_email")
_COLUMNS = ("email", "change_id", "changed_at", *_VALUE_COLUMNS)


class RosterState(StreamJob):
    """Upserts edits into a table keyed by email address, writing only the keys in each batch.

    Deletes are kept as tombstones so that a late-arriving older edit cannot restore the user.
    """

    FEEDS = ("roster_changes",)

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/users", merge=_latest_edits)

    def start(self, changes: DataFrame) -> StreamingQuery:
        edits = changes.select(*_COLUMNS)
        self.table.start_empty(edits.schema)
        return self._run(edits)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df)

    def result(self) -> DataFrame:
        return surviving_rows(self.table.read())


def _latest_edits(edits: DataFrame) -> DataFrame:
    return deciding_edits(edits, _VALUE_COLUMNS).select(*_COLUMNS)

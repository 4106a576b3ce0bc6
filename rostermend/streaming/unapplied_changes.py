"""Detect roster edits that were not applied to the directory by their deadline.

A stream-stream outer join requires a watermark, which would drop late rows, and it would pair every
edit for an address with every command. Instead, time is bucketed into deadline-sized slots, and
only the first and last accepted command timestamps are stored per address and slot. An edit's
deadline window covers the end of one slot and the start of the next, so those timestamps suffice.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, lower
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rostermend.functions.times import add_duration, time_slot
from rostermend.history.commands import accepted_user_commands
from rostermend.history.roster_edits import addressed_upserts
from rostermend.operators.joins import lookup
from rostermend.operators.rows import union_by_name
from rostermend.storage.scratch import cached
from rostermend.storage.stored_table import KeyedTable
from rostermend.streaming.feeds import StreamJob

DEADLINE = timedelta(hours=48)

_EDIT_COLUMNS = ("change_id", "email", "region", "received_at", "address", "slot")
_SPAN_COLUMNS = ("address", "slot", "first_at", "last_at")


class UnappliedChanges(StreamJob):
    """Tracks edits with no matching accepted command, and marks them applied when one arrives."""

    FEEDS = ("roster_changes", "apply_log")

    @cached_property
    def spans(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/accepted", merge=_merge_spans)

    @cached_property
    def edits(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/unserved", merge=_merge_served_flags
        )

    def start(self, changes: DataFrame, log: DataFrame) -> StreamingQuery:
        edits = addressed_upserts(changes).withColumns(
            {"address": lower("email"), "slot": time_slot("received_at", DEADLINE)}
        )
        edits = edits.select(*_EDIT_COLUMNS)
        commands = accepted_user_commands(log).select(
            "address",
            time_slot("logged_at", DEADLINE).alias("slot"),
            col("logged_at").alias("first_at"),
            col("logged_at").alias("last_at"),
        )
        self.spans.start_empty(commands.schema)
        self.edits.start_empty(
            StructType(list(edits.schema)).add("is_served", "boolean")
        )
        return self._run(union_by_name([edits, commands]))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_edit = col("change_id").isNotNull()
        with cached(batch_df):
            min_slot, max_slot = batch_df.agg(F.min("slot"), F.max("slot")).first()
            if min_slot is None:
                return
            self.spans.append(batch_df.filter(~is_edit).select(*_SPAN_COLUMNS))
            # Only slots in or next to the batch's range can match; filter pushdown skips the rest.
            pending_edits = self._unserved().filter(
                col("slot").between(min_slot - 1, max_slot)
            )
            spans = self.spans.read_unmerged().filter(
                col("slot").between(min_slot - 1, max_slot + 1)
            )
            edit_dfs = [
                batch_df.filter(is_edit).select(
                    *_EDIT_COLUMNS, lit(True).alias("is_new")
                ),
                pending_edits.withColumn("is_new", lit(False)),
            ]
            flagged_edits = _with_is_served(union_by_name(edit_dfs), spans)
            # Upsert only new edits that are still unapplied and pending edits that are now applied.
            self.edits.append(
                flagged_edits.filter(col("is_new") != col("is_served")).drop("is_new")
            )

    def result(self) -> DataFrame:
        due_at = add_duration("received_at", DEADLINE).alias("due_at")
        return self._unserved().select("change_id", "email", "region", due_at)

    def _unserved(self) -> DataFrame:
        return self.edits.read().filter(~col("is_served")).drop("is_served")


def _with_is_served(edits: DataFrame, spans: DataFrame) -> DataFrame:
    same_slot = spans.drop("first_at")
    next_slot = spans.drop("last_at").withColumn("slot", col("slot") - 1)
    command_times = _merge_spans(union_by_name([same_slot, next_slot]))
    in_same_slot = col("last_at") >= col("received_at")
    in_next_slot = col("first_at") <= add_duration("received_at", DEADLINE)
    is_served = (in_same_slot | in_next_slot).eqNullSafe(True).alias("is_served")
    return lookup(edits, command_times, "address", "slot").select(
        *edits.columns, is_served
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("address", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _merge_served_flags(edits: DataFrame) -> DataFrame:
    return edits.groupBy(*_EDIT_COLUMNS).agg(bool_or("is_served").alias("is_served"))

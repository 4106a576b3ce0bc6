"""Derive user creates and updates from roster edits, without waiting for the nightly export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rostermend.functions.text import is_non_empty, region_key
from rostermend.operators.crowding import SkewedKeys
from rostermend.operators.joins import present
from rostermend.plans.accounts import combine_requests
from rostermend.plans.actions import USER_CREATE, USER_UPDATE, schema_of
from rostermend.plans.decisions import find_skewed_addresses, decide_actions
from rostermend.plans.rules import USER_FIELDS
from rostermend.plans.users import create_payload, update_payload
from rostermend.sources.change_sets import (
    get_current_plan,
    read_appended_changes,
    write_changes,
)
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.streaming.feeds import StreamJob, deduplicate_stream

_PAYLOAD_BUILDERS = {USER_CREATE: create_payload, USER_UPDATE: update_payload}


class UserChanges(StreamJob):
    """Evaluates each upsert independently against one domain's ``accounts`` using nightly rules.

    Each batch appends change sets in the nightly format, with an additional ``change_id`` column.
    The state store holds only the change IDs, for deduplication.
    """

    FEEDS = ("roster_changes",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accounts: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.accounts = accounts
        self.output = f"{folder}/changes"
        self._crowds: SkewedKeys | None = None

    def start(self, changes: DataFrame) -> StreamingQuery:
        self._crowds = find_skewed_addresses(self.accounts)
        upserts = changes.filter((col("op") == "upsert") & is_non_empty("region"))
        return self._run(
            deduplicate_stream(create_payload(upserts, "change_id"), "change_id")
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Consume the batch even if it was already written, or Spark will not commit its state.
            edits = materialize(batch_df, "edits", self.spark)
            current_plan = get_current_plan(self.spark, self.output)
            if (
                current_plan is not None
                and current_plan.version.notes["batch_id"] >= batch_id
            ):
                return
            # As long as the batch is small, this scans the accounts without shuffling them.
            matched_accounts = present(self.accounts, edits, ("primary_email", "email"))
            if self._crowds.exist:
                matched_accounts = materialize(matched_accounts, "named-accounts")
            actionable_df = decide_actions(
                edits, matched_accounts, self._crowds
            ).dropna(subset="action")
            deduplicated_df = actionable_df.select(
                *edits.columns, "action"
            ).dropDuplicates(["change_id"])
            decisions = materialize(deduplicated_df, "decided-edits")
            plans = {
                action: build_payload(
                    decisions.filter(col("action") == action), "change_id"
                )
                for action, build_payload in _PAYLOAD_BUILDERS.items()
            }
            write_changes(plans, self.output, batch_id=batch_id, adds=True)

    def result(self) -> DataFrame:
        creates, updates = (
            read_appended_changes(
                self.spark,
                self.output,
                action,
                schema_of(action).add("change_id", "long"),
            )
            for action in _PAYLOAD_BUILDERS
        )
        return combine_requests(creates, updates).select(
            "change_id",
            "action",
            region_key().alias("region_key"),
            "email",
            *USER_FIELDS,
        )

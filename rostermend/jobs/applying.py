"""Apply a saved plan to the stored tables that represent the directory.

A change set is retired only after its changes are persisted, and applying it is idempotent. A run
interrupted at any point can therefore be resumed by reapplying the same plan. Stages with no
changes skip the table rewrite.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bool_or, concat_ws, count, lit

from rostermend.defaults import ROOT_UNIT
from rostermend.functions.text import empty_strings_to_null
from rostermend.operators.rows import union_by_name
from rostermend.plans import groups
from rostermend.plans.accounts import (
    APPLIED,
    CONFLICT,
    alters_any_row,
    apply_creates,
    apply_resolved,
    combine_requests,
    resolve_requests,
)
from rostermend.plans.actions import (
    ADMIN_CREATE,
    GROUP,
    USER_CREATE,
    USER_UPDATE,
    schema_of,
)
from rostermend.plans.grants import new_grants
from rostermend.sources.change_sets import ChangePlan, ChangeSet
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.storage.stored_table import StoredTable, create_empty_df

log = logging.getLogger(__name__)

ADDED_BY = "added_by_plan"


def apply_user_plan(
    plan: ChangePlan,
    accounts: StoredTable,
    members: StoredTable | None = None,
    root_unit: str = ROOT_UNIT,
    stop_after: int | None = None,
) -> None:
    """Apply pending creates, then updates, then group changes if ``members`` is provided.

    ``stop_after`` limits the number of change sets applied, for a staged rollout. The plan's
    ``outcomes`` report records the result for each address, including skipped conflicts.
    """
    pending = plan.pending(USER_CREATE, USER_UPDATE)
    batch = pending[:stop_after]
    if batch:
        _store_user_changes(plan, batch, accounts)
        plan.retire(batch)
    if batch == pending:
        if members is not None and GROUP in plan.actions:
            apply_groups(plan, accounts, members, root_unit)
        plan.finish()


def apply_groups(
    plan: ChangePlan, accounts: StoredTable, members: StoredTable, root_unit: str
) -> None:
    """Sync the memberships of the groups in the plan's files with the current accounts.

    Group files are never retired, so this stage can be rerun at any time. The plan's
    ``membership_changes`` report lists the changes made by the latest run.
    """
    accounts_df = empty_strings_to_null(accounts.read())
    members_df = members.read()
    with scratch_scope(members.spark):
        changes = groups.membership_changes(
            plan.read(GROUP), accounts_df, members_df, root_unit
        )
        changes = plan.report("membership_changes").replace(changes)
    # The first rewrite also lowercases addresses and removes duplicates.
    if not (members.note("is_tidy") and changes.isEmpty()):
        members.replace(
            groups.apply_membership_changes(members_df, changes), is_tidy=True
        )


def apply_grant_plan(plan: ChangePlan, grants: StoredTable) -> None:
    """Append pending grants that do not exist yet, recording the plan ID in ``ADDED_BY``."""
    if pending := plan.pending(ADMIN_CREATE):
        existing = grants.read()
        added = new_grants(plan.read(ADMIN_CREATE), existing).withColumn(
            ADDED_BY, lit(plan.id)
        )
        # Union with an empty copy of the table to preserve any extra columns in its schema.
        grants.append(union_by_name([existing.limit(0), added]))
        plan.retire(pending)
    plan.finish()


def apply_user_changes(
    requests: DataFrame, accounts: StoredTable, report: StoredTable
) -> DataFrame:
    """Upsert requests directly, without change set files, and report each address's outcome."""
    existing = accounts.read()
    with scratch_scope(accounts.spark):
        resolved = report.replace(resolve_requests(requests, existing))
    _upsert(accounts, existing, resolved, _count_outcomes(resolved, is_due=lit(True)))
    return resolved.select("action", "address", "n_rows", "outcome")


def _store_user_changes(
    plan: ChangePlan, batch: list[ChangeSet], accounts: StoredTable
) -> None:
    """Apply a batch of change sets to the accounts table in a single write.

    Conflicts are detected across the whole plan so that they do not depend on where a run stopped.
    """
    creates, updates = (
        (
            plan.read(action)
            if action in plan.actions
            else create_empty_df(accounts.spark, schema_of(action))
        )
        for action in (USER_CREATE, USER_UPDATE)
    )
    existing = empty_strings_to_null(accounts.read())
    outcomes = plan.report("outcomes")
    with scratch_scope(accounts.spark):
        resolved = resolve_requests(combine_requests(creates, updates), existing)
        # Keep the original outcomes: on resume, accounts created by this plan already exist.
        is_resumed = outcomes.exists()
        resolved = (
            materialize(resolved, "outcomes")
            if is_resumed
            else outcomes.replace(resolved)
        )
        batch_keys = [
            f"{change_set.action}/{change_set.region_key}" for change_set in batch
        ]
        is_due = concat_ws("/", "action", "region_key").isin(batch_keys)
        outcome_counts = _count_outcomes(resolved, is_due)
        if not is_resumed:
            _warn_on_conflicts(outcomes, outcome_counts)
        _upsert(accounts, existing, resolved.filter(is_due), outcome_counts)
    log.info("applied %d change sets", len(batch))


def _count_outcomes(resolved: DataFrame, is_due: Column) -> list[Row]:
    """Count addresses per ``action`` and ``outcome``, and flag whether any satisfies ``is_due``."""
    agg_exprs = count("*").alias("n_addresses"), bool_or(is_due).alias("is_due")
    return resolved.groupBy("action", "outcome").agg(*agg_exprs).collect()


def _upsert(
    accounts: StoredTable,
    existing: DataFrame,
    resolved: DataFrame,
    outcome_counts: list[Row],
) -> None:
    """Upsert resolved requests into the accounts table.

    Create-only batches are appended. Update-only batches rewrite the table only if a row changes.
    """
    actions = {
        row.action for row in outcome_counts if row.outcome == APPLIED and row.is_due
    }
    if actions == {USER_CREATE}:
        accounts.append(apply_creates(existing.limit(0), resolved))
    elif USER_CREATE in actions or (actions and alters_any_row(existing, resolved)):
        accounts.replace(apply_resolved(existing, resolved))


def _warn_on_conflicts(outcomes: StoredTable, outcome_counts: list[Row]) -> None:
    if n_conflicts := sum(
        row.n_addresses for row in outcome_counts if row.outcome == CONFLICT
    ):
        log.warning(
            "the requests for %d addresses disagree; see %s", n_conflicts, outcomes.root
        )

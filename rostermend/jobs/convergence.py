"""Check convergence by repeating the sync with one roster until the accounts stabilise or cycle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if

from rostermend.functions.text import empty_strings_to_null
from rostermend.operators.joins import lookup, present
from rostermend.operators.rows import distinct_keys, create_literal_df
from rostermend.plans.accounts import APPLIED, apply_resolved, resolve_requests
from rostermend.plans.decisions import decide_actions
from rostermend.plans.rules import USER_FIELDS, account_state
from rostermend.plans.scope import scoped_accounts
from rostermend.plans.users import ADDRESS_JOIN_KEY
from rostermend.storage.scratch import materialize, materialize_all, scratch_scope

MAX_SYNCS = 10

_REPORT_SCHEMA = "round_no int, n_accounts bigint, n_created bigint, n_changed bigint, same_as_state int"


def sync_until_stable(
    roster: DataFrame, accounts: DataFrame, domain: str, max_syncs: int = MAX_SYNCS
) -> DataFrame:
    """Return one row per sync with the table size, change counts and any earlier state it matches.

    Each address depends only on its own rows, so once a sync leaves it unchanged it has converged.
    Only the first sync therefore processes all accounts; later ones process the addresses that are
    still changing. Their rows keep earlier states as columns, which makes the comparison exact.
    """
    spark = roster.sparkSession
    roster = roster.select("email", *USER_FIELDS, "region")
    unconverged = empty_strings_to_null(accounts)
    n_accounts = unconverged.count()
    modified_counts: list[int] = []
    report = []
    with scratch_scope(spark):
        for round_no in range(1, max_syncs + 1):
            state_cols = [f"state_{state}" for state in range(round_no)]
            synced = _sync_once(
                roster, unconverged.withColumn(state_cols[-1], account_state()), domain
            )
            n_modified, n_created, *matches_state = _summarize_changes(
                synced, state_cols
            ).first()
            n_accounts += n_created
            modified_counts.append(n_modified)
            # An earlier state recurs if every address modified since is still changing and matches it.
            matches = (
                s
                for s in range(round_no)
                if modified_counts[s] == n_modified and matches_state[s]
            )
            same_as_state = next(matches, None)
            report.append(
                (round_no, n_accounts, n_created, n_modified - n_created, same_as_state)
            )
            if same_as_state is not None:
                break
            modified = synced.filter(~account_state().eqNullSafe(col(state_cols[-1])))
            modified = materialize(
                distinct_keys(modified, "primary_email"), "moved-addresses"
            )
            roster, unconverged = materialize_all(
                roster=lookup(roster, modified, ADDRESS_JOIN_KEY, how="inner"),
                accounts=lookup(synced, modified, "primary_email", how="inner"),
            )
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _sync_once(roster: DataFrame, accounts: DataFrame, domain: str) -> DataFrame:
    """Run one sync and return the resulting rows for the addresses it creates or updates."""
    resolved = resolve_requests(
        decide_actions(roster, scoped_accounts(accounts, domain)), accounts
    )
    applied = materialize(
        resolved.filter(col("outcome") == APPLIED), "applied-requests"
    )
    matched = present(accounts, applied, ("primary_email", "address"))
    return materialize(apply_resolved(matched, applied), "touched-accounts")


def _summarize_changes(synced: DataFrame, state_cols: list[str]) -> DataFrame:
    """Count the modified addresses and the new ones, and check if all match each earlier state."""
    per_address = synced.groupBy("primary_email").agg(
        bool_and(col(state_cols[-1]).isNull()).alias("is_new"),
        *(
            bool_and(account_state().eqNullSafe(col(state))).alias(state)
            for state in state_cols
        ),
    )
    return per_address.filter(~col(state_cols[-1])).agg(
        count("*"),
        count_if("is_new"),
        *(count_if(~col(state)) == 0 for state in state_cols),
    )

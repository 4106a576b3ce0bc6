"""Backfill after an outage by replaying one incremental sync per day of roster edits.

Addresses are independent, so the days do not have to run sequentially over the whole table. Each
address replays its own edits, at most one per day, so a date range of any length costs a single
pass over the accounts.

A journal checkpoints each completed day's deltas with a fingerprint of the edits that produced
them. A run resumes from the first day that is incomplete or invalidated by a late-arriving edit.
"""

from datetime import date
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnull,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rostermend.functions.text import empty_strings_to_null, in_domain
from rostermend.functions.times import utc_date
from rostermend.history.roster_edits import deciding_edits, surviving_rows
from rostermend.operators.joins import missing, present
from rostermend.operators.rows import create_literal_df, union_by_name
from rostermend.plans import rules
from rostermend.plans.accounts import apply_updates
from rostermend.storage.filesystem import escape_glob
from rostermend.storage.scratch import materialize, scratch_scope
from rostermend.storage.stored_table import KeyedTable, StoredTable
from rostermend.storage.versions import VersionedFolder

_COUNT_COLUMNS = ("n_created", "n_changed", "n_accounts", "n_suspended")
_REPORT_SCHEMA = ", ".join(
    ["sync_date date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)
_USER_TYPE = (
    "struct<firstname: string, lastname: string, org: string, suspended: string>"
)
_DELTA_SCHEMA = f"day date, address string, user {_USER_TYPE}, is_create boolean"
# Accumulator type for folding over an address's daily edits.
_PROGRESS_TYPE = f"""struct<
    states: array<struct<
        given_name: string, family_name: string, org_unit_path: string, is_suspended: boolean>>,
    n_suspended: bigint,
    effects: array<struct<day: date, user: {_USER_TYPE}, n_changed: int, n_suspended: bigint>>>"""


class FinishedDay(NamedTuple):
    """A journal entry. ``deltas`` names the day's delta folder, or is None once merged into the base."""

    day: str
    fingerprint: str
    counts: list[int]
    deltas: str | None


class Journal:
    """Checkpoint log of the completed ``days``, one commit each, and their base accounts version.

    If another job has since modified the accounts, its version becomes the new base so that its
    changes are not overwritten.
    """

    def __init__(self, accounts: StoredTable, folder: str):
        self._accounts = accounts
        self._commits = VersionedFolder(accounts.spark, f"{folder}/days")
        self._deltas = VersionedFolder(accounts.spark, f"{folder}/deltas")
        latest = self._commits.current()
        self._base = accounts.version()
        self.days = (
            [FinishedDay(*day) for day in latest.notes["days"]] if latest else []
        )
        if latest and latest.notes["base"] in (
            self._base.number,
            self._base.notes.get("replayed_on"),
        ):
            self._base = accounts.version(latest.notes["base"])
        else:
            n_stored = latest.notes["n_stored"] if latest else 0
            self.days = [day._replace(deltas=None) for day in self.days[:n_stored]]

    def reached(self) -> DataFrame:
        """Return the accounts as of the end of the last completed day."""
        base_df = empty_strings_to_null(self._accounts.read_as_of(self._base))
        names = sorted({day.deltas for day in self.days if day.deltas})
        return (
            _apply_deltas(base_df, union_by_name(map(self._read_deltas, names)))
            if names
            else base_df
        )

    def store_deltas(self, deltas: DataFrame) -> str:
        with self._deltas.publishing(adds=True) as version:
            deltas.write.parquet(version.path)
        return version.name

    def finish(self, day: FinishedDay) -> None:
        self.days.append(day)
        self._commit(n_stored=sum(day.deltas is None for day in self.days))

    def store_accounts(self) -> None:
        """Update the accounts table to the last completed day, unless it is already up to date."""
        if self.days and self._commits.current().notes["n_stored"] < len(self.days):
            retained = [
                self._base.name,
                *(name for name, _ in self._base.notes["parts"]),
            ]
            self._accounts.replace(
                self.reached(), replayed_on=self._base.number, keeps=retained
            )
            self._commit(n_stored=len(self.days))

    def _commit(self, n_stored: int) -> None:
        self._commits.publish_notes(
            base=self._base.number, days=self.days, n_stored=n_stored
        )

    def _read_deltas(self, name: str) -> DataFrame:
        """Read a delta folder, skipping days that never completed or have since been replayed."""
        days = [date.fromisoformat(day.day) for day in self.days if day.deltas == name]
        reader = self._accounts.spark.read.schema(_DELTA_SCHEMA)
        return reader.parquet(escape_glob(f"{self._deltas.root}/{name}")).filter(
            col("day").isin(days)
        )


def replay_daily_syncs(
    changes: DataFrame, accounts: StoredTable, folder: str, domain: str
) -> DataFrame:
    """Apply the edits to ``accounts`` and return one row per day, including days from earlier runs.

    The journal and the effective edits are persisted in ``folder``, so ``changes`` can be the full
    feed or only the increment since the last run. The result matches a single run over all edits.
    """
    spark = changes.sparkSession
    columns = ("op", *rules.USER_FIELDS, "region")
    deduplicate = partial(deciding_edits, columns=columns, per=["sync_date"])
    edit_log = KeyedTable(spark, f"{folder}/edits", merge=deduplicate)
    incoming = changes.withColumn("sync_date", utc_date("changed_at"))
    edits = edit_log.replace(
        union_by_name([incoming, edit_log.read_unmerged()])
        if edit_log.exists()
        else incoming
    )

    journal = Journal(accounts, folder)
    fingerprints = _daily_fingerprints(edits)
    pairs = zip(journal.days, fingerprints, strict=False)
    journal.days = [
        day for day, _ in takewhile(lambda pair: pair[0][:2] == pair[1], pairs)
    ]
    if pending := dict(fingerprints[len(journal.days) :]):
        with scratch_scope(spark):
            _replay(edits, pending, journal, domain)
    journal.store_accounts()
    return create_literal_df(
        spark, [(day.day, *day.counts) for day in journal.days], _REPORT_SCHEMA
    )


def _daily_fingerprints(edits: DataFrame) -> list[tuple[str, str]]:
    """Return sorted (day, fingerprint) pairs. A fingerprint is the sum of the day's edit hashes."""
    hash_sum = F.sum(xxhash64(*edits.columns).cast("decimal(38, 0)"))
    fingerprints = edits.groupBy(col("sync_date").cast("string")).agg(
        hash_sum.cast("string")
    )
    return sorted(map(tuple, fingerprints.collect()))


def _replay(
    edits: DataFrame, pending: dict[str, str], journal: Journal, domain: str
) -> None:
    days = [date.fromisoformat(day) for day in pending]
    rosters = empty_strings_to_null(
        surviving_rows(edits.filter(col("sync_date") >= days[0]))
    )
    rosters = rosters.dropna(subset="region")
    base_df = (
        materialize(journal.reached(), "accounts")
        if journal.days
        else journal.reached()
    )
    creates = materialize(_first_creates(rosters, base_df), "first-creates")
    accounts = union_by_name(
        [base_df, _build_created_accounts(creates, col("day").alias("created_on"))]
    )
    updates = materialize(
        _compute_daily_updates(rosters.filter(in_domain("email", domain)), accounts),
        "updates",
    )
    delta_folder = journal.store_deltas(
        union_by_name([creates, updates.select("day", "address", "user")])
    )
    for day, *counts in sorted(_daily_counts(accounts, updates, days).collect()):
        journal.finish(
            FinishedDay(day.isoformat(), pending[day.isoformat()], counts, delta_folder)
        )


def _apply_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the creates, then each address's latest update and latest parseable suspended flag."""
    flag_day = when(rules.parse_suspended_flag(col("user")).isNotNull(), col("day"))
    user = max_by("user", "day").withField(
        "suspended", max_by("user.suspended", flag_day)
    )
    updates = (
        deltas.filter(isnull("is_create")).groupBy("address").agg(user.alias("user"))
    )
    return apply_updates(
        union_by_name([accounts, _build_created_accounts(deltas.filter("is_create"))]),
        updates,
    )


def _build_created_accounts(creates: DataFrame, *extra_cols: Column) -> DataFrame:
    states = creates.withColumn("state", rules.created_state(col("user")))
    return states.select(col("address").alias("primary_email"), "state.*", *extra_cols)


def _first_creates(rosters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a create for each unused address, on the first day its requests do not conflict."""
    address = lower("email")
    user = rules.user_state()
    candidates = missing(
        rosters.filter(rules.can_create(user)),
        accounts,
        (address, lower("primary_email")),
    )
    non_conflicting = (
        candidates.groupBy(address.alias("address"), "sync_date")
        .agg(F.min(user).alias("user"), F.max(user).alias("rival"))
        .filter(col("user") == col("rival"))
    )
    earliest = F.min(struct(col("sync_date").alias("day"), "user")).alias("first")
    creates = non_conflicting.groupBy("address").agg(earliest)
    return creates.select("address", "first.*", lit(True).alias("is_create"))


def _compute_daily_updates(rosters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per updated ``address`` and ``day``, with its ``user`` and change metrics.

    An edit is an update if any account row for the address is out of date on that day. The metrics
    record whether any row changed and the net change in suspended rows.
    """

    def apply_edit(acc: Column, edit: Column) -> Column:
        user = edit["user"]
        states = acc["states"]
        flag = rules.parse_suspended_flag(edit["user"])
        account_exists = col("created_on").isNull() | (
            col("created_on") < edit["sync_date"]
        )
        needs_update = account_exists & exists(
            states, lambda state: rules.needs_update(user, state)
        )
        has_changes = exists(
            states, lambda state: state != rules.updated_state(user, state)
        )
        n_suspended = coalesce(flag.cast("int") * col("n_rows"), acc["n_suspended"])
        effect = struct(
            edit["sync_date"].alias("day"),
            user.alias("user"),
            has_changes.cast("int").alias("n_changed"),
            (n_suspended - acc["n_suspended"]).alias("n_suspended"),
        )
        next_acc = struct(
            transform(states, lambda state: rules.updated_state(user, state)).alias(
                "states"
            ),
            n_suspended.alias("n_suspended"),
            array_append(acc["effects"], effect).alias("effects"),
        )
        return when(needs_update, next_acc).otherwise(acc)

    initial_acc = struct("states", "n_suspended", array()).cast(_PROGRESS_TYPE)
    effects = aggregate("edits", initial_acc, apply_edit, lambda acc: acc["effects"])
    addresses = _edited_addresses(rosters, accounts)
    return addresses.select(col("primary_email").alias("address"), inline(effects))


def _edited_addresses(rosters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join each address's date-ordered ``edits`` to a summary of its account rows.

    At most four ``states`` represent all rows: the min and max by text fields and by suspended
    flag. If any row needs an update or is changed by one, the same holds for one of these states.
    """
    edit = struct("sync_date", rules.user_state().alias("user"))
    edits = rosters.groupBy(col("email").alias("primary_email")).agg(
        sort_array(collect_list(edit)).alias("edits")
    )
    state = rules.account_state()
    by_flag = struct("is_suspended", state.alias("state"))
    extremes = array(
        F.min(state), F.max(state), F.min(by_flag)["state"], F.max(by_flag)["state"]
    )
    summaries = (
        present(accounts, rosters, ("primary_email", "email"))
        .groupBy("primary_email")
        .agg(
            array_distinct(extremes).alias("states"),
            count("*").alias("n_rows"),
            count_if("is_suspended").alias("n_suspended"),
            F.min("created_on").alias("created_on"),
        )
    )
    return edits.join(summaries, "primary_email")


def _daily_counts(
    accounts: DataFrame, updates: DataFrame, days: list[date]
) -> DataFrame:
    """Compute daily created and changed counts, and running totals of all and suspended accounts."""
    account_increments = accounts.select(
        coalesce("created_on", lit(days[0])).alias("day"),
        col("created_on").isNotNull().cast("int").alias("n_created"),
        lit(1).alias("n_accounts"),
        col("is_suspended").cast("int").alias("n_suspended"),
    )
    seed_row = accounts.sparkSession.range(1).select(lit(days[0]).alias("day"))
    daily_increments = (
        union_by_name([account_increments, updates.drop("address", "user"), seed_row])
        .fillna(0)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    days_on_or_after = explode(F.filter(lit(days), lambda day: day >= col("day")))
    is_same_day = (col("day") == col("sync_date")).cast("int")
    return (
        daily_increments.withColumn("sync_date", days_on_or_after)
        .groupBy("sync_date")
        .agg(
            *(
                F.sum(is_same_day * col(name)).alias(name)
                for name in ("n_created", "n_changed")
            ),
            *(F.sum(name).alias(name) for name in ("n_accounts", "n_suspended")),
        )
    )

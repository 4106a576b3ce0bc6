from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import product

from pyspark.sql.functions import col

from rostermend.history import queries
from rostermend.history.commands import QUANTILES
from rostermend.history.periods import build_history, update_history
from rostermend.history.roster_edits import merge_roster_changes
from rostermend.history.timelines import ExportCalendar
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables
from tests.support import to_multiset, column, read_rows


def test_incremental_history_matches_full_rebuild(spark, awkward_tables, folder):
    snapshots_df = Tables(spark, awkward_tables)["account_snapshots"]
    calendar = ExportCalendar.of(snapshots_df)
    history = StoredTable(spark, folder)
    update_history(
        snapshots_df.filter(col("exported_on") <= calendar.dates[1]), history
    )
    for _ in range(2):
        update_history(snapshots_df, history)
        assert to_multiset(history.read()) == to_multiset(
            build_history(snapshots_df, calendar)
        )


def test_merge_is_idempotent_for_roster_and_quarantine(spark, awkward_tables, folder):
    tables = Tables(spark, awkward_tables)
    roster = tables.stored("roster", folder)
    quarantine = StoredTable(spark, f"{folder}/aside")
    merge_roster_changes(tables["roster_changes"], roster, quarantine)
    merged = to_multiset(roster.read())
    merge_roster_changes(tables["roster_changes"], roster, quarantine)
    assert to_multiset(roster.read()) == merged
    changes = read_rows(awkward_tables, "roster_changes")
    ids_without_email = {
        change["change_id"] for change in changes if not change["email"]
    }
    assert column(quarantine.read(), "change_id") == sorted(ids_without_email)


def test_approx_touched_accounts_is_within_five_percent(spark, data_dir):
    emails_by_key = defaultdict(set)
    for entry in read_rows(data_dir, "apply_log"):
        if entry["status"] == "ok" and entry["target_email"] and entry["region"]:
            day = entry["logged_at"].date()
            week_start = day - timedelta(day.weekday())
            for key in product([entry["region"].lower(), None], [week_start, None]):
                emails_by_key[key].add(entry["target_email"].lower())
    estimates = queries.approx_touched_accounts(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(list(emails_by_key))
    for region, week, estimate in estimates:
        exact = len(emails_by_key[region, week])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_latency_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    durations = defaultdict(list)
    for entry in {
        entry["entry_id"]: entry for entry in read_rows(data_dir, "apply_log")
    }.values():
        if entry["duration_ms"] is not None:
            region = (entry["region"] or "").lower() or None
            durations[entry["action"], region].append(entry["duration_ms"])
    rows = queries.approx_apply_latency(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, len(durations[key])) for key in durations
    )
    for row, (name, quantile) in product(rows, QUANTILES.items()):
        values = sorted(durations[row.action, row.region_key])
        assert row[name] in values
        assert bisect_left(values, row[name]) / len(values) <= quantile + 0.005
        assert bisect_right(values, row[name]) / len(values) >= quantile - 0.005

"""Test the optimized multi-sync jobs against a reference that runs each sync in sequence."""

from functools import partial

import pytest

from rostermend.jobs import queries
from rostermend.jobs.backlog import Journal, replay_daily_syncs
from rostermend.jobs.convergence import sync_until_stable
from rostermend.tables import Tables
from tests import by_hand
from tests.school import DOMAIN, NORTH, user
from tests.support import to_multiset, create_df, read_rows
from tests.test_syncs import run_with_crash_before_commit

ANN = ("ann@s.example", "Ann", "Ash", NORTH, False)


@pytest.fixture(params=["sample_tables", "awkward_tables", "crowded_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_student(name, first_name, suspended="off"):
    return user(name, first_name, "Ash", NORTH, suspended, "North", "north")


@pytest.mark.parametrize(
    ("roster", "most_syncs", "expected"),
    [
        ([make_student("ann", "Ann")], 10, [(1, 1, 0, 0, 0)]),
        ([make_student("ann", "Anna")], 10, [(1, 1, 0, 1, None), (2, 1, 0, 0, 1)]),
        ([make_student("ann", "Anna")], 1, [(1, 1, 0, 1, None)]),
        (
            [make_student("ann", "Ann"), make_student("ann", "Anna")],
            10,
            [(1, 1, 0, 1, None), (2, 1, 0, 1, 0)],
        ),
        (
            [make_student("bob", "Bob"), make_student("bob", "Bob", "on")],
            10,
            [(1, 2, 1, 0, None), (2, 2, 0, 1, None), (3, 2, 0, 1, 1)],
        ),
    ],
    ids=[
        "in sync",
        "settles",
        "gives up",
        "cycles from the start",
        "cycles after a create",
    ],
)
def test_sync_stops_at_first_repeated_state(spark, roster, most_syncs, expected):
    input_dfs = create_df(spark, "roster", roster), create_df(spark, "accounts", [ANN])
    assert to_multiset(
        sync_until_stable(*input_dfs, DOMAIN, most_syncs)
    ) == to_multiset(expected)


def test_incremental_sync_of_changed_addresses_matches_full_sync(spark, data_dir):
    roster = read_rows(data_dir, "roster")
    accounts = read_rows(data_dir, "accounts")
    expected = by_hand.sync_until_stable(roster, accounts)
    assert to_multiset(queries.sync_until_stable(spark, data_dir)) == to_multiset(
        expected
    )


def test_single_pass_backlog_replay_matches_daily_syncs(spark, data_dir):
    changes = read_rows(data_dir, "roster_changes")
    accounts = read_rows(data_dir, "accounts")
    expected_report, _ = by_hand.replay_daily_syncs(changes, accounts)
    assert to_multiset(queries.replay_daily_syncs(spark, data_dir)) == to_multiset(
        expected_report
    )


@pytest.fixture
def backlog(spark, awkward_tables, folder):
    """Return the change feed, accounts table, expected daily report and expected final accounts."""
    feed = read_rows(awkward_tables, "roster_changes")
    accounts = Tables(spark, awkward_tables).stored("accounts", folder)
    return (
        feed,
        accounts,
        *by_hand.replay_daily_syncs(feed, read_rows(awkward_tables, "accounts")),
    )


def test_interrupted_replay_resumes_after_last_completed_day(
    spark, backlog, folder, monkeypatch
):
    feed, accounts, expected_report, expected_accounts = backlog
    replay = partial(
        replay_daily_syncs,
        create_df(spark, "roster_changes", feed),
        accounts,
        folder,
        DOMAIN,
    )
    assert not run_with_crash_before_commit(monkeypatch, 5, replay)
    completed_days = Journal(accounts, folder).days
    assert [entry.day for entry in completed_days] == [
        row[0].isoformat() for row in expected_report[:3]
    ]

    for _ in range(2):
        assert to_multiset(replay()) == to_multiset(expected_report)
        assert to_multiset(accounts.read()) == to_multiset(expected_accounts)
    assert Journal(accounts, folder).days[:3] == completed_days
    assert accounts.version().number == 2


@pytest.mark.parametrize("repeats_the_first_part", [True, False])
def test_replay_in_two_batches_matches_single_batch(
    spark, backlog, folder, repeats_the_first_part
):
    feed, accounts, expected_report, expected_accounts = backlog
    feed.sort(
        key=lambda change: (
            change["changed_at"].date() > expected_report[1][0],
            change["received_at"],
        )
    )
    split_index = len(feed) * 2 // 3
    for batch in (
        feed[:split_index],
        feed if repeats_the_first_part else feed[split_index:],
    ):
        report_df = replay_daily_syncs(
            create_df(spark, "roster_changes", batch), accounts, folder, DOMAIN
        )
    assert to_multiset(report_df) == to_multiset(expected_report)
    assert to_multiset(accounts.read()) == to_multiset(expected_accounts)


def test_replay_preserves_intervening_writes_from_other_jobs(spark, backlog, folder):
    feed, accounts, expected_report, expected_accounts = backlog
    early_changes = [
        change
        for change in feed
        if change["changed_at"].date() <= expected_report[1][0]
    ]
    assert replay_daily_syncs(
        create_df(spark, "roster_changes", []), accounts, folder, DOMAIN
    ).isEmpty()
    replay_daily_syncs(
        create_df(spark, "roster_changes", early_changes), accounts, folder, DOMAIN
    )
    accounts.append(create_df(spark, "accounts", [ANN]))
    replay_daily_syncs(
        create_df(spark, "roster_changes", feed), accounts, folder, DOMAIN
    )
    assert to_multiset(accounts.read()) == to_multiset([*expected_accounts, ANN])

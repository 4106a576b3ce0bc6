import json
from functools import partial
from itertools import count, product

import pytest

from rostermend.jobs import grant_sync, queries
from rostermend.jobs.applying import apply_user_changes, apply_user_plan
from rostermend.jobs.suspension_guard import guard_updates
from rostermend.jobs.user_sync import UserSync
from rostermend.operators.rows import COPIES
from rostermend.plans import decisions, users
from rostermend.plans.actions import (
    ADMIN_CREATE,
    GROUP,
    USER_CREATE,
    USER_UPDATE,
    schema_of,
)
from rostermend.sources import formats
from rostermend.sources.change_sets import get_current_plan, read_changes, write_changes
from rostermend.sources.exports import ExportError, write_export
from rostermend.storage.filesystem import FileSystem
from rostermend.storage.stored_table import StoredTable
from tests import by_hand, school
from tests.school import DOMAIN, NORTH, ROLE, SOUTH, names, user
from tests.support import (
    Stop,
    create_arrow_table,
    to_multiset,
    column,
    create_df,
    count_scanned_rows,
)

# Two addresses are requested from both regions: one with conflicting values, one with matching ones.
ROSTER = [
    *school.ROSTER,
    user("dan", "Danny", "Dale", SOUTH, "off", "South", "south"),
    user("BOB", "Bob", "Birch", f"{NORTH}/A", "off", "South", "south"),
]
EXPECTED_SYNCED_ROWS = by_hand.directory_to_rows(
    by_hand.sync_once(
        create_arrow_table("roster", ROSTER).to_pylist(),
        by_hand.accounts_to_directory(
            create_arrow_table("accounts", school.ACCOUNTS).to_pylist()
        ),
    )
)


@pytest.fixture
def roster_export(spark, folder):
    return write_export(
        create_df(spark, "roster", ROSTER), formats.ROSTER, f"{folder}/roster"
    )


def stored(spark, folder, name, rows):
    table = StoredTable(spark, f"{folder}/{name}")
    table.replace(create_df(spark, name, rows))
    return table


def create_user_sync(spark, folder, with_groups=False):
    members = stored(spark, folder, "members", school.MEMBERS) if with_groups else None
    return UserSync(
        DOMAIN, stored(spark, folder, "accounts", school.ACCOUNTS), folder, members
    )


def run_with_crash_before_commit(monkeypatch, commit_index, job):
    """Crash the job just before the given zero-based commit. Return True if it finishes first."""
    original_create_text = FileSystem.create_text
    commit_counter = count()

    def commit_or_crash(fs, path, text):
        if next(commit_counter) == commit_index:
            raise Stop
        original_create_text(fs, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "create_text", commit_or_crash)
        try:
            job()
        except Stop:
            return False
    return True


def generate_corrupt_exports(export_format, rows):
    """Return synthetic corrupt exports that a permissive reader parses as fewer rows or nulls."""
    records = [dict(zip(export_format.columns, row)) for row in rows]
    first, second = map(json.dumps, records[:2])
    columnar_json = json.dumps(
        {name: {"0": value} for name, value in records[0].items()}
    )
    return [
        [first, json.dumps(dict(list(records[1].items())[:-1]))],
        [f"[{first}]\n[{second}]"],
        [f"{first} {second}"],
        [f"{first}\n{columnar_json}"],
        [""],
        [first, " \n"],
    ]


@pytest.mark.parametrize("case", range(6))
def test_corrupt_json_export_leaves_plans_and_tables_unchanged(
    spark, tmp_path, folder, case
):
    sync = create_user_sync(spark, folder)
    grants = stored(spark, folder, "held_grants", school.CURRENT_GRANTS)
    plan_dirs = sync.plan_folder, f"{folder}/grant_changes"
    previous_plans = [
        write_changes({GROUP: create_df(spark, "roster", ROSTER)}, plan_dir)
        for plan_dir in plan_dirs
    ]
    for plan in previous_plans:
        plan.finish()
    for export_format, rows in [
        (formats.ROSTER, ROSTER),
        (formats.WANTED_GRANTS, school.DESIRED_GRANTS),
    ]:
        (tmp_path / export_format.source).mkdir()
        for i, text in enumerate(generate_corrupt_exports(export_format, rows)[case]):
            (tmp_path / export_format.source / f"{i}.json").write_text(text)
    with pytest.raises(ExportError):
        sync.run(f"{folder}/roster")
    with pytest.raises(ExportError):
        grant_sync.sync_grants(f"{folder}/wanted_grants", grants, folder, ROLE)
    assert [get_current_plan(spark, plan_dir).id for plan_dir in plan_dirs] == [
        plan.id for plan in previous_plans
    ]
    assert sync.accounts.version().number == grants.version().number == 1


def test_plan_rows_and_outcome_counts_match_duplicate_account_counts(spark, folder):
    row_counts = {"eight": 8, "nine": 9}
    rows = [
        (f"{name}@{DOMAIN}", "Old", "B", NORTH, False)
        for name in row_counts
        for _ in range(row_counts[name])
    ]
    roster_df = create_df(
        spark,
        "roster",
        [user(name, "A", "B", NORTH, "off", "North", "g") for name in row_counts],
    )
    sync = UserSync(DOMAIN, stored(spark, folder, "accounts", rows), folder)
    plan = sync.run(write_export(roster_df, formats.ROSTER, f"{folder}/roster"))
    expected = to_multiset(
        (f"{name}@{DOMAIN}", n_rows) for name, n_rows in row_counts.items()
    )
    assert (
        to_multiset(plan.read(USER_UPDATE).groupBy("primary_email").count()) == expected
    )
    assert (
        to_multiset(plan.report("outcomes").read().select("address", "n_rows"))
        == expected
    )


EDGE_CASE_ROSTER = [
    *ROSTER,
    *ROSTER,
    {},
    {"suspended": "off", "region": ""},
    {"email": "", "org": ""},
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROSTER, [{}], []], ids=["odd", "nulls", "empty"]
)
def test_each_user_plan_scans_only_its_own_rows(spark, rows):
    roster_df = create_df(spark, "roster", rows)
    accounts_df = create_df(spark, "accounts", school.ACCOUNTS * 2)
    plans = decisions.build_user_plans(roster_df, accounts_df)
    standalone_planners = {
        USER_CREATE: users.user_creates,
        USER_UPDATE: users.user_updates,
        GROUP: users.group_targets,
    }
    for action, plan_df in plans.items():
        expected = to_multiset(standalone_planners[action](roster_df, accounts_df))
        assert to_multiset(plan_df.drop(COPIES)) == expected
        assert count_scanned_rows(plan_df) == expected.total()


def test_outcome_counts_are_collected_once_for_warning_and_upsert(
    spark, folder, roster_export, monkeypatch, caplog
):
    sync = create_user_sync(spark, folder)
    sync.run(roster_export, stop_after=0)
    df_class, collected_dfs = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    sync.resume()
    assert len(collected_dfs) == 1
    assert "the requests for 1 addresses disagree" in caplog.text


def test_sync_clears_pending_changes_retains_groups_and_reports_conflicts(
    spark, folder, roster_export
):
    sync = create_user_sync(spark, folder, with_groups=True)
    plan = sync.run(roster_export)
    assert to_multiset(sync.accounts.read()) == to_multiset(EXPECTED_SYNCED_ROWS)
    assert (
        names(plan.report("outcomes").read().filter("outcome = 'conflict'"), "address")
        == "dan"
    )
    assert plan.pending(USER_CREATE, USER_UPDATE) == []
    assert read_changes(spark, sync.plan_folder, GROUP, schema_of(GROUP)).count() == 3

    members = to_multiset(sync.members.read())
    assert ("north@g.example", "bob@s.example", "MEMBER") in members
    sync.sync_groups(plan)
    assert plan.report("membership_changes").read().isEmpty()
    assert to_multiset(sync.members.read()) == members
    assert sync.resume() is None
    assert sync.run(roster_export).id != plan.id
    # The repeated group sync and the second run were both no-ops, so neither rewrote a table.
    assert sync.accounts.version().number == sync.members.version().number == 2


def test_staged_sync_applies_creates_first_and_matches_full_sync(
    spark, folder, roster_export
):
    sync = create_user_sync(spark, folder)
    plan = sync.run(roster_export, stop_after=0)
    apply_order = []
    while pending := plan.pending(USER_CREATE, USER_UPDATE):
        sync.resume(stop_after=1)
        apply_order += [
            change_set[:2]
            for change_set in set(pending) - set(plan.pending(USER_CREATE, USER_UPDATE))
        ]
    assert apply_order == list(product([USER_CREATE, USER_UPDATE], ["north", "south"]))
    assert to_multiset(sync.accounts.read()) == to_multiset(EXPECTED_SYNCED_ROWS)
    assert plan.is_finished()


def test_user_sync_recovers_from_crash_before_each_commit(
    spark, folder, roster_export, monkeypatch
):
    memberships = []
    for commit_index in count():
        sync = create_user_sync(spark, f"{folder}/{commit_index}", with_groups=True)
        completed = run_with_crash_before_commit(
            monkeypatch, commit_index, partial(sync.run, roster_export)
        )
        assert to_multiset(sync.accounts.read()) in (
            to_multiset(school.ACCOUNTS),
            to_multiset(EXPECTED_SYNCED_ROWS),
        )
        if not completed:
            sync.run(roster_export)
        assert to_multiset(sync.accounts.read()) == to_multiset(EXPECTED_SYNCED_ROWS)
        memberships.append(to_multiset(sync.members.read()))
        if completed:
            break
    assert len(memberships) > 5
    assert all(members == memberships[-1] for members in memberships)


def test_grant_sync_adds_grants_exactly_once_despite_crash_before_each_commit(
    spark, folder, monkeypatch
):
    desired_df = create_df(spark, "wanted_grants", school.DESIRED_GRANTS)
    export_path = write_export(desired_df, formats.WANTED_GRANTS, f"{folder}/wanted")
    new_grants = [
        ("amy@staff.example", SOUTH, ROLE, True),
        ("eli@staff.example", NORTH, ROLE, True),
    ]
    expected = to_multiset(
        [*((*grant, False) for grant in school.CURRENT_GRANTS), *new_grants]
    )
    for commit_index in count():
        work_dir = f"{folder}/{commit_index}"
        grants = stored(spark, work_dir, "held_grants", school.CURRENT_GRANTS)
        run_sync = partial(grant_sync.sync_grants, export_path, grants, work_dir, ROLE)
        if run_with_crash_before_commit(monkeypatch, commit_index, run_sync):
            break
        plan = run_sync()
        assert to_multiset(grant_sync.flag_new_grants(grants.read(), plan)) == expected
        assert plan.pending(ADMIN_CREATE) == []
    assert commit_index > 3

    next_plan = run_sync()
    flagged_df = grant_sync.flag_new_grants(grants.read(), next_plan)
    assert column(flagged_df, "is_new") == [False] * expected.total()


def test_apply_user_changes_is_idempotent(spark, folder):
    accounts = stored(spark, folder, "accounts", school.ACCOUNTS)
    requests = decisions.decide_actions(
        create_df(spark, "roster", ROSTER), accounts.read()
    )
    for _ in range(2):
        apply_user_changes(requests, accounts, StoredTable(spark, f"{folder}/outcomes"))
        assert to_multiset(accounts.read()) == to_multiset(EXPECTED_SYNCED_ROWS)


def test_guard_holds_region_only_when_suspension_rate_exceeds_ten_percent(
    spark, folder
):
    roster, accounts = [], []
    for region, n_suspensions in {"North": 1, "South": 2}.items():
        for i in range(10):
            suspended = "on" if i < n_suspensions else "off"
            roster.append(
                user(f"{region}{i}", "A", "B", NORTH, suspended, region, "all")
            )
            accounts.append((roster[-1][0], "A", "B", NORTH, False))
    roster.append(user("back", "A", "B", NORTH, "off", "West", "all"))
    accounts.append(("back@s.example", "A", "B", NORTH, True))

    input_dfs = create_df(spark, "roster", roster), create_df(
        spark, "accounts", accounts
    )
    report_df = guard_updates(*input_dfs, folder)
    assert to_multiset(report_df) == to_multiset(
        [("north", 10, 1, 0.1, False), ("south", 10, 2, 0.2, True)]
    )
    passed_plan, held_plan = (
        get_current_plan(spark, f"{folder}/{name}") for name in ("passed", "held")
    )
    assert names(passed_plan.read(USER_UPDATE), "primary_email") == "North0 back"
    assert names(held_plan.read(USER_UPDATE), "primary_email") == "South0 South1"

    table = stored(spark, folder, "accounts", accounts)
    apply_user_plan(passed_plan, table)
    assert names(table.read().filter("is_suspended"), "primary_email") == "North0"
    apply_user_plan(held_plan, table)
    assert (
        names(table.read().filter("is_suspended"), "primary_email")
        == "North0 South0 South1"
    )

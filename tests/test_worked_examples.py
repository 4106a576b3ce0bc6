"""Test report queries on small synthetic datasets with hand-computed results. Each row covers one rule."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import pytest

from rostermend.catalog import all_queries
from rostermend.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.school import NORTH, ROLE, SOUTH
from tests.support import to_multiset

A, B, C, D, E, G = (f"{name}@s.example" for name in "abcdeg")
STAFF_EMAIL = "t@staff.example"
ANNEX = f"{NORTH}/Annex"
NORTHEAST = f"{NORTH}east"
WEEKS = [date(2025, 7, 1 + 7 * week) for week in range(5)]
HOURS = [datetime(2025, 9, 1, hour, tzinfo=timezone.utc) for hour in range(10)]

EXAMPLES = {}


def example(query, expected, **tables):
    EXAMPLES[query] = tables, expected


def account(address, unit=NORTH, suspended=False, name="Ann"):
    return address, name, "Ash", unit, suspended


def pupil(address, org=NORTH, **values):
    return {
        "email": address,
        "org": org,
        "suspended": "off",
        "region": "North",
        **values,
    }


def archived(week, address, *account_fields):
    return address, WEEKS[week], *account(address, *account_fields)[1:]


def edit(change_id, address, hour, **values):
    timestamps = {"changed_at": HOURS[hour], "received_at": HOURS[hour]}
    return {
        "change_id": change_id,
        "op": "upsert",
        "email": address,
        **timestamps,
        **values,
    }


def command(command_id, address, hour, status="ok", unit=NORTH, error=None, **values):
    base_row = (
        command_id,
        1,
        HOURS[hour],
        "user_update",
        "North",
        address,
        unit,
        status,
        error,
        1000,
    )
    return dict(zip(SCHEMAS["apply_log"].split()[::2], base_row)) | values


def make_org_unit_rows(*paths):
    return [(path, None) for path in paths]


example(
    "validate_wanted_grants",
    wanted_grants=[
        *[(A, ANNEX, "North")] * 2,
        ("", None, None),
        (B.upper(), NORTH, "north"),
        (f" {A}", NORTHEAST, "North"),
    ],
    accounts=[
        account(A.upper(), suspended=None),
        account(B),
        account(B, suspended=True),
    ],
    org_units=make_org_unit_rows(NORTH, ANNEX),
    expected=[
        *[(A, ANNEX, "North", None, True)] * 2,
        ("", None, None, "no_email,unknown_unit,no_region", False),
        (B.upper(), NORTH, "north", "capitals,suspended_account,outside_region", False),
        (f" {A}", NORTHEAST, "North", "no_account,unknown_unit,outside_region", False),
    ],
)
example(
    "duplicate_keys",
    roster=[
        pupil(A),
        pupil(A),
        pupil(A.upper()),
        pupil(f"{A} "),
        *[pupil(""), pupil(None)] * 2,
    ],
    accounts=[account(B, None), account(B, None)],
    wanted_grants=[(A, None, "North"), (A, None, "South"), (A, NORTH, "North")],
    held_grants=[
        (A, NORTH, ROLE),
        (A, NORTH, "Other"),
        (B, NORTH, ROLE),
        (B.upper(), NORTH, ROLE),
    ],
    expected=[
        ("roster", A, None, 3, 2),
        ("accounts", B, None, 2, 1),
        ("wanted_grants", A, None, 2, 2),
        ("held_grants", B, NORTH, 2, 2),
    ],
)
example(
    "near_miss_keys",
    roster=map(
        pupil,
        [
            A.upper(),
            A.upper(),
            f" {A}",
            f"{A.upper()} ",
            f"{A}\t",
            B,
            STAFF_EMAIL.upper(),
        ],
    ),
    accounts=map(account, [A, A, B, B.upper(), STAFF_EMAIL]),
    expected=[
        (A.upper(), A, "case"),
        (f" {A}", A, "spaces"),
        (f"{A.upper()} ", A, "both"),
    ],
)
example(
    "orphan_accounts",
    roster=[pupil(f" {A.upper()}", suspended="on", region=None), pupil(None)],
    accounts=[*map(account, [A, B, B, C, STAFF_EMAIL]), account(B, suspended=True)],
    members=[
        ("g", B.upper(), "OWNER"),
        ("G", B, "MEMBER"),
        ("h", B, None),
        ("top", "g", "MEMBER"),
    ],
    expected=[(*account(B), 2), (*account(B, suspended=True), 2), (*account(C), 0)],
)
example(
    "org_unit_rollup",
    org_units=make_org_unit_rows("/", NORTH, "/Students/N_rth"),
    accounts=[
        *[account(A, suspended=True)] * 2,
        account(A.upper(), ANNEX, None),
        account(B, suspended=True),
        account(B, ANNEX),
        account(STAFF_EMAIL, NORTHEAST),
        account(C, None),
    ],
    expected=[("/", 0, 4, 3), (NORTH, 2, 3, 2), ("/Students/N_rth", 0, 0, 0)],
)
example(
    "excess_grants",
    wanted_grants=[(A.upper(), NORTH, None), (A, None, "North")],
    held_grants=[
        *((A, unit, ROLE) for unit in (NORTH, None, ANNEX)),
        *((email, NORTH, ROLE) for email in (B, B.upper(), C, None)),
        (D, NORTH, ROLE.lower()),
    ],
    accounts=[
        account(A, NORTH, True),
        account(A, NORTH, None),
        account(B.upper(), NORTH, True),
    ],
    expected=[(A, ANNEX, "active"), (B, NORTH, "suspended"), (C, NORTH, "missing")],
)
example(
    "redundant_grants",
    held_grants=[
        *((A, unit, ROLE) for unit in (NORTH, NORTH, ANNEX, NORTHEAST, "", None)),
        (A, "/", "Other"),
        (B.upper(), "/", ROLE),
        *((B, unit, ROLE) for unit in (NORTH, ANNEX, "loose")),
    ],
    expected=[(A, ANNEX, NORTH), (B, NORTH, "/"), (B, ANNEX, "/")],
)
STUDENT_ACCOUNTS = [
    *map(account, [A, A, STAFF_EMAIL]),
    account(B.upper(), ANNEX, None),
    account(C, suspended=True),
    account(D, NORTHEAST),
    account(E, None),
]
example(
    "admin_reach",
    accounts=STUDENT_ACCOUNTS,
    held_grants=[
        *(
            (*grant, ROLE)
            for grant in [("x", NORTH), ("X", ANNEX), ("y", "/"), ("z", SOUTH)]
        ),
        *[("z", "/", "Other"), ("", "/", ROLE), ("w", "", ROLE)],
    ],
    expected=[("x", 2, 2), ("y", 1, 3), ("z", 1, 0)],
)
example(
    "accounts_without_admin",
    accounts=STUDENT_ACCOUNTS,
    held_grants=[("x", ANNEX, ROLE), ("x", "/", "Other"), ("", "/", ROLE)],
    wanted_grants=[("x", NORTH, "South"), ("x", "/", ""), (None, "/", "North")],
    expected=[(A, NORTH, True), (D, NORTHEAST, False), (E, None, False)],
)
example(
    "group_region_conflicts",
    accounts=[*STUDENT_ACCOUNTS, account(A.upper())],
    roster=[
        *[pupil(A, group_email="g")] * 2,
        pupil(None, group_email="G", region="NORTH", suspended="on"),
        *(pupil(B, group_email="h", region=region) for region in ("North", "", None)),
    ],
    expected=[("g", "North", 2, 2, 3), ("g", "NORTH", 2, 1, 0)],
)
example(
    "stale_members",
    accounts=[*STUDENT_ACCOUNTS, account(A, suspended=True)],
    members=[
        *(
            ("g", email, "MEMBER")
            for email in (A, B, C, C.upper(), None, "gone@staff.example")
        ),
        ("G", G, None),
    ],
    expected=[("g", C, "MEMBER", "suspended"), ("g", G, None, "no_account")],
)
example(
    "snapshot_diff",
    account_snapshots=[
        *(archived(week, A, None) for week in (0, 1, 3)),
        archived(1, A, SOUTH),
        archived(0, B),
        archived(1, B.upper()),
        archived(3, B.upper(), NORTH, None, "Anne"),
    ],
    expected=[
        (WEEKS[1], B, "removed", None),
        (WEEKS[1], B.upper(), "added", None),
        (WEEKS[3], B.upper(), "changed", "given_name,is_suspended"),
    ],
)
example(
    "flapping_accounts",
    account_snapshots=[
        *(
            archived(week, A, unit)
            for week, unit in [(0, NORTH), (1, None), (3, NORTH), (4, None)]
        ),
        archived(4, A, NORTH),
        *(archived(week, B, NORTH, week == 1, "xyzxy"[week]) for week in range(5)),
    ],
    expected=[(A, "org_unit_path", 3, 2)],
)
example(
    "export_completeness",
    account_snapshots=[
        archived(week, email)
        for week, emails in enumerate(
            ["abcdefghij", "abcdefghii", "abcdefgZ", "abcdefghZj"]
        )
        for email in emails
    ],
    expected=[
        (WEEKS[0], 10, 0, 0, None, False),
        (WEEKS[1], 9, 1, 1, 0.9, False),
        (WEEKS[2], 8, 2, 2, 8 / 9, True),
        (WEEKS[3], 10, 0, 0, 1.25, False),
    ],
)
example(
    "unit_headcount_trend",
    account_snapshots=[
        *[archived(0, A), archived(0, A), archived(0, B)],
        *[archived(1, A), archived(1, A, ANNEX), archived(1, B.upper())],
        *[archived(2, A, None), archived(3, A)],
    ],
    expected=[
        (WEEKS[0], NORTH, 2, 2, 0),
        (WEEKS[1], NORTH, 2, 1, 1),
        (WEEKS[1], ANNEX, 1, 1, 0),
        (WEEKS[2], NORTH, 0, 0, 2),
        (WEEKS[2], ANNEX, 0, 0, 1),
        (WEEKS[3], NORTH, 1, 1, 0),
    ],
)
example(
    "restore_plan",
    account_snapshots=[
        *[
            archived(0, E),
            archived(1, STAFF_EMAIL),
            archived(1, A, None),
            archived(1, B),
        ],
        *[archived(1, C, SOUTH), archived(1, C, NORTH, True)],
    ],
    accounts=[
        account(A, None),
        account(B),
        account(B, suspended=None),
        account(C.upper()),
    ],
    expected=[("revert", *account(B)), ("recreate", *account(C, suspended=True))],
)
example(
    "apply_run_report",
    apply_log=[
        *[command(1, A, 1, "failed", error="b")] * 2,
        command(2, A, 2, "failed", error="a", region="NORTH"),
        *(command(command_id, A, 3, "failed") for command_id in (3, 4)),
        command(5, A, 0, "ok", error="b"),
        command(6, A, 4, "OK", error="b", region=""),
        command(7, A, 5, None, region=None),
    ],
    expected=[
        (1, "user_update", "north", 5, 1, 4, 0, HOURS[0], HOURS[3], "a"),
        (1, "user_update", None, 2, 0, 0, 2, HOURS[4], HOURS[5], None),
    ],
)
example(
    "apply_retry_queue",
    apply_log=[
        *[
            command(1, A, 1, "failed"),
            command(2, A, 1),
            command(0, A.upper(), 2, None, SOUTH),
        ],
        *[command(3, A, 1, "failed", error="backend")] * 2,
        *[command(9, B, 1, "failed"), command(4, B, 2), command(5, "", 2, "failed")],
        command(6, C, 1, "failed", None, "invalid_unit", action="admin_create"),
        command(7, C, 2, action="admin_create"),
    ],
    expected=[
        ("user_update", A, None, 2, HOURS[1], HOURS[2], None),
        ("admin_create", C, None, 1, HOURS[1], HOURS[1], "invalid_unit"),
    ],
)
example(
    "outdated_addresses",
    roster_changes=[
        edit(1, B, 1, previous_email=A.upper()),
        edit(2, "new@s.example", 1, previous_email=C),
        edit(4, E, 1, previous_email=D),
        edit(3, G, 2, previous_email=E),
    ],
    accounts=map(account, [A, B, C.upper(), D, E]),
    expected=[
        (A, B, 2, "merge"),
        (C, "new@s.example", 1, "rename"),
        *[(D, G, 2, "choose"), (E, G, 2, "choose")],
    ],
)
example(
    "initial_password_risks",
    roster=[
        *[pupil(A, password="", changepassword="on")] * 2,
        *[pupil(B, password="1234567"), pupil(C, password="1234567", suspended="on")],
        *[
            pupil(D, password="12345678"),
            pupil(f"{D.upper()} ", password="12345678"),
            pupil(E),
        ],
    ],
    accounts=[account(E)],
    expected=[(A, "North", "missing", True), (B, "North", "short,shared", False)],
)
example(
    "grant_reconciliation_by_region",
    held_grants=[(A.upper(), NORTH, ROLE), (A, None, ROLE), (A, "/", "Other")],
    wanted_grants=[
        *((A, unit, "North") for unit in (NORTH, NORTH, None, "", ANNEX, NORTHEAST)),
        *[(A.upper(), NORTH, "NORTH"), (B, NORTH, "")],
    ],
    expected=[("north", 3, 1, 1, 1, 1), (None, 0, 0, 0, 0, 1)],
)
example(
    "users_outside_their_group",
    roster=[
        *[pupil(A, ANNEX, group_email="g"), pupil(B, SOUTH, group_email="g")],
        *[pupil(C, NORTHEAST, group_email="G", region="South")] * 2,
        *[
            pupil(D, None, group_email="g", suspended="on"),
            pupil(E, None, group_email="g"),
        ],
        pupil(G, None, group_email=""),
    ],
    expected=[(C, "g", NORTHEAST), (E, "g", None)],
)
example(
    "verify_applied_commands",
    accounts=[*map(account, [B, C, D, E, "gone", "moved", "same"])],
    accounts_after_runs=[
        *[account(B.upper(), None), account(C, ANNEX), account(D), account(E, ANNEX)],
        *[*map(account, ["new", "moved", "SAME"]), account("moved", None)],
    ],
    apply_log=[
        *(command(i, email, 2, unit=SOUTH) for i, email in enumerate([A, B, C, D, E])),
        command(5, B, 2, unit=None),
        *[command(6, C, 3, None, ANNEX), command(7, E, 1, None, ANNEX)],
        *[command(8, "same", 1, action="admin_create"), command(9, "new", 1, "failed")],
    ],
    expected=[
        *[
            (A, 0, SOUTH, "no_account"),
            (B, 5, None, "confirmed"),
            (C, 2, SOUTH, "overtaken"),
        ],
        *[(D, 3, SOUTH, "not_applied"), (E, 4, SOUTH, "elsewhere")],
        ("new", None, None, "appeared"),
        *[("gone", None, None, "vanished"), ("moved", None, None, "moved")],
    ],
)
example(
    "trace_accepted_commands",
    roster=[pupil(A.upper()), pupil("")],
    roster_changes=[
        edit(20, A, 2, org=None),
        edit(30, A, 1, org=SOUTH, received_at=HOURS[4]),
        edit(10, A, 6, op="delete"),
    ],
    wanted_grants=[(A.upper(), SOUTH, None)],
    apply_log=[
        *[
            command(1, A, 1),
            command(2, A, 2),
            command(3, A, 3, unit=SOUTH),
            command(4, "", 1),
        ]
        * 2,
        *[
            command(5, A, 4, unit=SOUTH),
            command(6, A, 5, unit=None),
            command(7, A, 6, unit=None),
        ],
        command(8, A, 7, unit=SOUTH, action="admin_create"),
        command(9, A, 7, action="admin_create"),
        command(10, A, 1, "failed"),
    ],
    expected=[
        (1, "user_update", A, None, "current"),
        (2, "user_update", A, 20, "outdated"),
        (3, "user_update", A, 20, "unexplained"),
        (4, "user_update", "", None, "unexplained"),
        (5, "user_update", A, 20, "outdated"),
        (6, "user_update", A, 20, "current"),
        (7, "user_update", A, 10, "deleted"),
        (8, "admin_create", A, None, "current"),
        (9, "admin_create", A, None, "unexplained"),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query, data_dir):
        tables = {name: list(EXAMPLES[query][0].get(name, [])) for name in SCHEMAS}
        return to_multiset(all_queries()[query](spark, write_tables(data_dir, tables)))

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
            for query in EXAMPLES
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == to_multiset(EXAMPLES[query][1])

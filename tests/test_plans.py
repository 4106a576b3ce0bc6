import pytest
from pyspark.sql.functions import col

from rostermend.operators.rows import COPIES, row_weight, expand_copies
from rostermend.plans import accounts as applying
from rostermend.plans import decisions, groups, users
from rostermend.plans.actions import GROUP, USER_CREATE, USER_UPDATE
from rostermend.plans.normalized import normalized_user_plan
from rostermend.plans.scope import scoped_accounts, scoped_grants
from rostermend.tables import Tables
from tests import school
from tests.school import DOMAIN, NORTH, names, user
from tests.support import to_multiset, column, create_df, get_physical_plan


@pytest.fixture
def roster(spark):
    return create_df(spark, "roster", school.ROSTER)


@pytest.fixture
def accounts(spark):
    return create_df(spark, "accounts", school.ACCOUNTS)


@pytest.fixture
def pupils(accounts):
    return scoped_accounts(accounts, DOMAIN)


def synced(roster, accounts):
    pupils = scoped_accounts(accounts, DOMAIN)
    creates_df = users.user_creates(roster, pupils)
    updates_df = users.user_updates(roster, pupils)
    return applying.next_accounts(accounts, creates_df, updates_df)


def test_scope_matches_exact_domain_case_insensitively(spark):
    emails = [
        "a@S.Example",
        "b@old.s.example",
        "c@campus.example",
        "d@s.example ",
        "s.example",
    ]
    accounts = create_df(
        spark, "accounts", [{"primary_email": email} for email in emails]
    )
    assert column(scoped_accounts(accounts, DOMAIN), "primary_email") == ["a@S.Example"]


def test_matches_flag_missing_accounts_and_users_suspended_on_both_sides(
    roster, pupils
):
    matches_df = users.matched_users(roster, pupils)
    assert (
        names(matches_df.filter("not account_exists"), "email") == "Kim bob cat lee max"
    )
    assert names(matches_df.filter("want_suspended"), "email") == "cat gus ivy"
    assert names(matches_df.filter("not is_live"), "email") == "ivy"
    assert users.live_users(matches_df).count() == 14


def test_creates_require_suspended_to_be_exactly_off(roster, pupils):
    assert names(users.user_creates(roster, pupils), "email") == "Kim bob max"


def test_updates_cover_every_compared_field_and_nulls(roster, pupils):
    updates_df = users.user_updates(roster, pupils)
    assert names(updates_df, "primary_email") == "dan eve fay gus hal jon ned oli"
    assert set(column(updates_df, "changepassword")) == {"off"}
    assert "password" not in updates_df.columns


def test_group_targets_exclude_groups_with_only_inactive_users(roster, pupils):
    assert to_multiset(users.group_targets(roster, pupils)) == to_multiset(
        [
            ("north@g.example", "North"),
            ("north@g.example", None),
            ("intake@g.example", "North"),
            ("south@g.example", "South"),
        ]
    )


def test_duplicate_join_keys_fan_out_updates_but_not_creates(spark):
    roster = create_df(spark, "roster", [school.ROSTER[1], school.ROSTER[3]] * 2)
    pupils = create_df(spark, "accounts", [school.ACCOUNTS[1]] * 3)
    assert users.user_updates(roster, pupils).count() == 6
    assert users.user_creates(roster, pupils).count() == 2


def test_null_email_never_matches(spark):
    roster = create_df(
        spark, "roster", [user(None, "No", "One", NORTH, "off", "North", "north")]
    )
    pupils = create_df(spark, "accounts", [(None, "No", "Body", NORTH, False)] * 2)
    assert users.user_creates(roster, pupils).count() == 1
    assert users.user_updates(roster, pupils).count() == 0
    assert column(users.matched_users(roster, pupils), "account_exists") == [False]


@pytest.mark.parametrize("kind", ["awkward_tables", "crowded_tables"])
def test_single_pass_plans_match_separately_built_plans(spark, request, kind):
    tables = Tables(spark, request.getfixturevalue(kind))
    roster = tables["roster"]
    pupils = tables.pupil_accounts()
    plans = decisions.build_user_plans(roster.repartition(5), pupils.repartition(3))
    assert to_multiset(plans[USER_CREATE]) == to_multiset(
        users.user_creates(roster, pupils)
    )
    updates_df = plans[USER_UPDATE].withColumn(COPIES, row_weight(plans[USER_UPDATE]))
    assert to_multiset(expand_copies(updates_df)) == to_multiset(
        users.user_updates(roster, pupils)
    )
    assert to_multiset(plans[GROUP]) == to_multiset(users.group_targets(roster, pupils))


def test_creates_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    tables = Tables(spark, small_tables)
    plan = get_physical_plan(
        users.user_creates(tables["roster"], tables.pupil_accounts())
    )
    assert "EqualNullSafe(suspended,off)" in plan
    assert "ReadSchema: struct<primary_email:string>" in plan


def test_normalization_removes_spurious_changes(spark):
    roster = [
        user(" Zoe", "Zoë ", "", NORTH, "OFF", "North", "north"),
        user("new", "Zoe\u0308", None, NORTH, "Off", " NORTH", "north"),
    ]
    accounts = create_df(
        spark, "accounts", [("zoe@S.example", "Zoe\u0308", None, NORTH, None)]
    )
    assert to_multiset(
        normalized_user_plan(create_df(spark, "roster", roster), accounts, DOMAIN)
    ) == to_multiset(
        [("user_create", "new@s.example", "Zoë", None, NORTH, "off", "north")]
    )


def test_upsert_inserts_unused_emails_and_parses_flags_case_insensitively(
    roster, accounts
):
    synced_df = synced(roster, accounts)
    assert (
        names(synced_df.subtract(accounts), "primary_email")
        == "bob dan eve fay gus hal oli"
    )
    assert names(synced_df.filter("is_suspended"), "primary_email") == "gus ivy ned"
    assert synced_df.count() == 15


def test_upsert_is_idempotent(roster, accounts, pupils):
    creates_df = users.user_creates(roster, pupils)
    updates_df = users.user_updates(roster, pupils)
    upserted_df = applying.next_accounts(accounts, creates_df, updates_df)
    assert to_multiset(
        applying.next_accounts(upserted_df, creates_df, updates_df)
    ) == to_multiset(upserted_df)


def test_only_dirty_rows_are_replanned_after_sync(roster, accounts):
    pupils = scoped_accounts(synced(roster, accounts), DOMAIN)
    assert names(users.user_creates(roster, pupils), "email") == "Kim max"
    assert names(users.user_updates(roster, pupils), "primary_email") == "jon ned"


def test_conflicting_requests_are_rejected_even_across_regions(spark, accounts, pupils):
    roster = [
        user("dan", "Danny", "Dale", NORTH, "off", "North", "north"),
        user("dan", "Daniel", "Dale", NORTH, "off", "South", "south"),
        user("new", "New", None, NORTH, "off", "North", "north"),
        user("NEW", "New", "", NORTH, "off", "South", "south"),
        user("ANN", "Ann", "Ash", NORTH, "off", "North", "north"),
        user(None, "No", "One", NORTH, "off", "North", "north"),
    ]
    requests_df = decisions.decide_actions(create_df(spark, "roster", roster), pupils)
    resolved_df = applying.resolve_requests(requests_df, accounts)
    assert to_multiset(
        resolved_df.select("address", "n_rows", "outcome")
    ) == to_multiset(
        [
            ("dan@s.example", 2, "conflict"),
            ("new@s.example", 2, "applied"),
            ("ann@s.example", 1, "exists"),
            (None, 1, "no_address"),
        ]
    )


def test_group_membership_follows_org_subtree_and_retains_managers(
    spark, roster, accounts, pupils
):
    targets_df = users.group_targets(roster, pupils)
    synced_df = synced(roster, accounts)
    members_df = create_df(spark, "members", school.MEMBERS)
    desired_df = groups.desired_members(targets_df, synced_df, "/Students")
    changes_df = groups.membership_changes(
        targets_df, synced_df, members_df, "/Students"
    )

    def get_member_names(df, group):
        return names(
            df.filter(col("group_email") == f"{group}@g.example"), "member_email"
        )

    assert (
        get_member_names(desired_df, "north")
        == get_member_names(desired_df, "intake")
        == "ann bob dan jon kim zed"
    )
    assert get_member_names(desired_df, "south") == "eve fay hal oli tom"
    assert (
        get_member_names(changes_df.filter("action = 'add'"), "north") == "bob jon kim"
    )
    assert names(changes_df.filter("action = 'remove'"), "member_email") == "fay gus"
    assert changes_df.count() == 15


def test_empty_org_subtree_removes_only_regular_members(spark, accounts):
    targets_df = create_df(
        spark, "group_email string, region string", [("West@g.example", "West")]
    )
    retained_rows = [
        ("west@g.example", "ann@s.example", "OWNER"),
        ("west@g.example", None, "MEMBER"),
    ]
    members_df = create_df(
        spark,
        "members",
        [*retained_rows, ("WEST@g.example", "Ann@s.example", "MEMBER")],
    )
    changes_df = groups.membership_changes(
        targets_df, accounts, members_df, "/Students"
    )
    assert to_multiset(
        groups.apply_membership_changes(members_df, changes_df)
    ) == to_multiset(retained_rows)

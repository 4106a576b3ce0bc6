from collections import Counter, defaultdict

from rostermend.audits import inputs, queries
from rostermend.audits.users import sample_creates
from rostermend.operators.rows import union_by_name
from rostermend.storage.stored_table import StoredTable
from rostermend.tables import Tables
from tests import school
from tests.school import DOMAIN, NORTH, SOUTH, user
from tests.support import to_multiset, column, create_df, get_physical_plan, read_rows


def read_student_emails(data_dir):
    emails = {row["primary_email"] for row in read_rows(data_dir, "accounts")}
    return {email for email in emails if email.lower().endswith("@s.example")}


def test_stores_valid_rows_and_quarantines_invalid_rows_without_passwords(
    spark, folder
):
    roster_df = create_df(spark, "roster", school.ROSTER)
    org_units_df = create_df(
        spark, "org_units", [(NORTH, "/Students"), (SOUTH, "/Students")]
    )
    valid = StoredTable(spark, f"{folder}/valid")
    quarantine = StoredTable(spark, f"{folder}/bad")
    checked_df = inputs.check_roster(roster_df, org_units_df, DOMAIN, "/Students")
    inputs.quarantine_invalid_rows(checked_df, valid, quarantine)
    problems = {
        "bob@s.example": "unknown_unit",
        "jon@s.example": "no_name",
        "Kim@s.example": "bad_email",
        "lee@s.example": "bad_flag",
        "max@s.example": "no_region",
        "ned@s.example": "bad_flag",
    }
    assert to_multiset(quarantine.read().select("email", "problems")) == to_multiset(
        problems.items()
    )
    assert "password" not in quarantine.read().columns
    assert to_multiset(valid.read()) == to_multiset(
        row for row in school.ROSTER if row[0] not in problems
    )


def test_key_overlap_estimate_is_within_tolerance(spark, data_dir):
    roster_emails = {row["email"] for row in read_rows(data_dir, "roster")} - {None}
    account_emails = read_student_emails(data_dir)
    ((*cardinalities, n_overlap),) = queries.estimate_key_overlap(
        spark, data_dir
    ).collect()
    for estimate, exact in zip(
        cardinalities,
        (roster_emails, account_emails, roster_emails | account_emails),
        strict=True,
    ):
        assert abs(estimate - len(exact)) <= max(2, 0.03 * len(exact))
    assert abs(n_overlap - len(roster_emails & account_emails)) <= max(
        4, 0.06 * len(roster_emails | account_emails)
    )


def test_samples_twenty_candidates_per_region_regardless_of_row_order(spark, data_dir):
    excluded_emails = read_student_emails(data_dir) | {None, ""}
    candidates = defaultdict(set)
    for row in read_rows(data_dir, "roster"):
        if (
            row["suspended"] == "off"
            and row["region"]
            and row["email"] not in excluded_emails
        ):
            candidates[row["region"].lower()].add(row["email"])
    sample_df = queries.sample_creates_for_review(spark, data_dir)
    sampled_rows = to_multiset(sample_df)
    assert set(sampled_rows.values()) == {1}
    expected_sizes = {
        region: min(20, len(emails)) for region, emails in candidates.items()
    }
    assert Counter(row[0] for row in sampled_rows) == expected_sizes
    for region, email, n_planned in sampled_rows:
        assert email in candidates[region]
        assert n_planned == len(candidates[region])
    tables = Tables(spark, data_dir)
    assert (
        to_multiset(
            sample_creates(tables["roster"].repartition(7), tables.pupil_accounts())
        )
        == sampled_rows
    )
    assert "row_number(), 20, Partial" in get_physical_plan(sample_df)


def test_duplicate_candidates_do_not_bias_sampling(spark):
    rows = [
        user(name, "A", "B", NORTH, "off", f"region{region}", "all")
        for region in range(150)
        for name in ["a", "b", *["c"] * 10]
    ]
    roster_df = create_df(spark, "roster", rows)
    accounts_df = create_df(spark, "accounts", [])
    samples = [
        sample_creates(roster_df, accounts_df, size=1, seed=seed) for seed in range(4)
    ]
    assert to_multiset(samples[0]) != to_multiset(samples[1])
    sample_counts = Counter(column(union_by_name(samples), "email"))
    assert len(sample_counts) == 3
    assert all(160 <= count <= 240 for count in sample_counts.values())

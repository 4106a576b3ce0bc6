from rostermend.identity import queries
from tests.by_hand import edit_distance
from tests.support import to_multiset, read_rows


def test_fuzzy_matches_equal_brute_force_results(spark, data_dir):
    roster = read_rows(data_dir, "roster")
    accounts = read_rows(data_dir, "accounts")
    pupils = [
        row for row in accounts if row["primary_email"].lower().endswith("@s.example")
    ]
    roster_emails = {row["email"] for row in roster}
    account_emails = {row["primary_email"] for row in pupils}
    new_users = [
        (email, f"/Students/{region}/", f"{first} {last}".lower())
        for email, first, last, _, suspended, _, _, region, _ in map(
            dict.values, roster
        )
        if suspended == "off" and email is not None and email not in account_emails
        if first and last and region is not None
    ]
    unmatched_accounts = [
        (account_email, f"{path}/", f"{given} {family}".lower())
        for account_email, given, family, path, _ in map(dict.values, pupils)
        if account_email not in roster_emails and given and family
    ]
    expected = {}
    for email, subtree, name in new_users:
        for account_email, path, account_name in unmatched_accounts:
            if path.startswith(subtree) and abs(len(name) - len(account_name)) <= 2:
                distance = min(
                    edit_distance(name, account_name),
                    expected.get((email, account_email), 3),
                )
                if distance <= 2:
                    expected[email, account_email] = distance
    assert expected
    matches_df = queries.fuzzy_account_matches(spark, data_dir)
    assert to_multiset(matches_df) == to_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )

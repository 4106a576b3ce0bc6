"""Reference DuckDB SQL for the jobs' expected output. The tests compare the queries against it."""

from rostermend.plans.sql import (
    applied_plan_ctes,
    grant_plan_ctes,
    group_plan_ctes,
    user_plan_ctes,
)


def as_exported(table: str, *non_string_cols: str) -> str:
    """Build a subquery that mimics a CSV round trip by converting empty strings to null."""
    string_cols = (
        f"* EXCLUDE ({', '.join(non_string_cols)})" if non_string_cols else "*"
    )
    columns = ", ".join(
        [f"nullif(COLUMNS({string_cols}), '') AS '\\0'", *non_string_cols]
    )
    return f"(SELECT {columns} FROM {table})"


_ACCOUNTS = as_exported("accounts", "is_suspended")
_HELD = as_exported("held_grants")
_SYNC = f"{user_plan_ctes(accounts=_ACCOUNTS)}, {applied_plan_ctes(_ACCOUNTS)}"

EXPORT_DOMAIN_ACCOUNTS = f"""
SELECT * FROM {_ACCOUNTS} WHERE ends_with(lower(primary_email), '@s.example')
"""

EXPORT_ROLE_GRANTS = f"SELECT * FROM {_HELD} WHERE role = 'Reset Student PW'"

PLAN_USER_CHANGES = f"""
WITH {user_plan_ctes(accounts=_ACCOUNTS)}, planned AS (
    SELECT 'user_create' AS action, * FROM creates
    UNION ALL BY NAME SELECT 'user_update' AS action, * RENAME (primary_email AS email) FROM updates
    UNION ALL BY NAME SELECT 'group' AS action, * FROM targets
)
SELECT action, lower(region) AS region_key, email, firstname, lastname, org, suspended, password,
       changepassword, region, group_email
FROM {as_exported("planned")} WHERE region IS NOT NULL
"""

PLAN_ADMIN_GRANTS = f"""
WITH {grant_plan_ctes(held=_HELD)}
SELECT 'admin_create' AS action, lower(region) AS region_key, *
FROM {as_exported("grant_creates")} WHERE region IS NOT NULL
"""

READ_REGION_CHANGES = f"""
WITH {user_plan_ctes()} SELECT * FROM {as_exported("creates")} WHERE lower(region) = 'north'
"""

MASS_SUSPENSION_GUARD = f"""
WITH {user_plan_ctes()}
SELECT lower(region) AS region_key, count(DISTINCT email) AS n_active,
       count(DISTINCT email) FILTER (lower(suspended) = 'on') AS n_to_suspend,
       n_to_suspend / n_active AS share, n_to_suspend * 10 > n_active AS is_held
FROM matches WHERE account_exists AND is_suspended IS NOT TRUE AND region <> ''
GROUP BY 1
"""

APPLY_USER_CHANGES = (
    f"WITH {user_plan_ctes()}, {applied_plan_ctes()} SELECT * FROM outcomes"
)

SYNC_USERS = f"WITH {_SYNC} SELECT * FROM next_accounts"

RESUME_USER_SYNC = SYNC_USERS

REPLAN_AFTER_SYNC = f"""
WITH {_SYNC}, {user_plan_ctes(accounts="next_accounts", suffix="_again")}
SELECT action, lower(region) AS region_key, nullif(email, '') AS email, count(*) AS n_rows
FROM (SELECT 'user_create' AS action, region, email FROM creates_again
      UNION ALL SELECT 'user_update', region, primary_email FROM updates_again)
WHERE region <> '' GROUP BY 1, 2, 3
"""

SYNC_GROUP_MEMBERS = f"""
WITH {_SYNC}, {group_plan_ctes("next_accounts")}
SELECT * FROM listed
EXCEPT SELECT group_email, member_email, 'MEMBER' FROM member_changes WHERE action = 'remove'
UNION SELECT group_email, member_email, 'MEMBER' FROM member_changes WHERE action = 'add'
"""

SYNC_ADMIN_GRANTS = """
SELECT *, false AS is_new FROM held_grants
UNION ALL
SELECT *, true FROM (
    SELECT lower(admin_email), org_unit, 'Reset Student PW' FROM wanted_grants
    WHERE admin_email <> '' AND org_unit <> '' AND region <> ''
    EXCEPT SELECT lower(assignee), scope_unit, role FROM held_grants)
"""

HAND_OVER_CHANGE_SETS = f"""
SELECT action, region_key, count(*) AS n_planned,
       count(*) FILTER (action || ' ' || region_key NOT IN (
           'user_create north', 'user_create 007', 'user_update north', 'user_update ../x',
           'admin_create south')) AS n_pending
FROM (SELECT action, region_key FROM ({PLAN_USER_CHANGES})
      UNION ALL SELECT action, region_key FROM ({PLAN_ADMIN_GRANTS}))
GROUP BY ALL
"""

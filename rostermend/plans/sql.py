"""Reference implementations of the plans in DuckDB SQL, used by tests to verify the queries."""

# Common table expressions shared with the SQL in other packages.
PUPILS_CTE = (
    "pupils AS (FROM accounts WHERE ends_with(lower(primary_email), '@s.example'))"
)
MANAGED_CTE = "managed AS (FROM held_grants WHERE role = 'Reset Student PW')"


def unit_covers_sql(unit: str, path: str) -> str:
    """Build a SQL predicate checking that ``path`` equals ``unit`` or is a descendant of it."""
    return f"""({path} = {unit} OR starts_with({path}, {unit} || '/')
        OR ({unit} = '/' AND starts_with({path}, '/')))"""


def user_plan_ctes(
    roster: str = "roster", accounts: str = "accounts", suffix: str = ""
) -> str:
    """Build the ``matches``, ``creates``, ``updates`` and ``targets`` CTEs, with a name suffix."""
    return f"""
    matches{suffix} AS (
        SELECT r.*, a.*,
               primary_email IS NOT NULL AS account_exists,
               suspended IS NOT DISTINCT FROM 'on' AS want_suspended,
               (suspended = 'on' AND is_suspended) IS NOT TRUE AS is_live,
               (firstname = given_name AND lastname = family_name AND org = org_unit_path
                AND (suspended IS NOT DISTINCT FROM 'on') = is_suspended) IS TRUE AS is_equal
        FROM {roster} r
        LEFT JOIN (FROM {accounts} WHERE ends_with(lower(primary_email), '@s.example')) a
          ON email = primary_email
    ), creates{suffix} AS (
        SELECT email, firstname, lastname, suspended, org, password, changepassword, region
        FROM matches{suffix} WHERE NOT account_exists AND suspended = 'off'
    ), updates{suffix} AS (
        SELECT primary_email, firstname, lastname, suspended, org, 'off' AS changepassword, region
        FROM matches{suffix} WHERE account_exists AND is_live AND NOT is_equal
    ), targets{suffix} AS (
        SELECT DISTINCT group_email, region FROM matches{suffix} WHERE is_live
    )"""


def grant_plan_ctes(desired: str = "wanted_grants", held: str = "held_grants") -> str:
    """Build the ``grant_matches`` and ``grant_creates`` CTEs."""
    return f"""
    grant_matches AS (
        SELECT admin_email, org_unit, region, assignee, scope_unit,
               assignee IS NOT NULL AS grant_exists
        FROM {desired} LEFT JOIN (FROM {held} WHERE role = 'Reset Student PW')
          ON admin_email = lower(assignee) AND org_unit IS NOT DISTINCT FROM scope_unit
    ), grant_creates AS (
        SELECT admin_email, 'Reset Student PW' AS role, org_unit, region
        FROM grant_matches WHERE NOT grant_exists
    )"""


def applied_plan_ctes(accounts: str = "accounts") -> str:
    """Build the ``outcomes`` and ``next_accounts`` CTEs from ``creates`` and ``updates``."""
    return f"""
    requests AS (
        SELECT action, nullif(COLUMNS(* EXCLUDE action), '') AS '\\0'
        FROM (SELECT 'user_create' AS action, lower(email) AS address,
                     firstname, lastname, org, suspended
              FROM creates WHERE region <> ''
              UNION ALL
              SELECT 'user_update', primary_email, firstname, lastname, org, suspended
              FROM updates WHERE region <> '')
    ), outcomes AS (
        SELECT action, address, count(*) AS n_rows,
               CASE WHEN address IS NULL THEN 'no_address'
                    WHEN action = 'user_create'
                         AND address IN (SELECT lower(primary_email) FROM {accounts}) THEN 'exists'
                    WHEN count(DISTINCT (firstname, lastname, org, suspended)) > 1 THEN 'conflict'
                    ELSE 'applied' END AS outcome
        FROM requests GROUP BY action, address
    ), applied AS (
        SELECT DISTINCT requests.* FROM requests JOIN outcomes USING (action, address)
        WHERE outcome = 'applied'
    ), next_accounts AS (
        SELECT primary_email,
               if(address IS NULL, given_name, firstname) AS given_name,
               if(address IS NULL, family_name, lastname) AS family_name,
               if(address IS NULL, org_unit_path, org) AS org_unit_path,
               CASE lower(suspended) WHEN 'on' THEN true WHEN 'off' THEN false
                    ELSE is_suspended END AS is_suspended
        FROM {accounts}
        LEFT JOIN (FROM applied WHERE action = 'user_update') ON primary_email = address
        UNION ALL
        SELECT address, firstname, lastname, org, false FROM applied WHERE action = 'user_create'
    )"""


def group_plan_ctes(accounts: str = "accounts") -> str:
    """Build the ``desired``, ``listed`` and ``member_changes`` CTEs from ``targets``."""
    return f"""
    synced AS (
        SELECT lower(group_email) AS group_email, '/Students/' || region AS unit
        FROM targets WHERE group_email <> '' AND region <> ''
    ), desired AS (
        SELECT DISTINCT group_email, lower(primary_email) AS member_email
        FROM synced JOIN {accounts} ON {unit_covers_sql("unit", "org_unit_path")}
        WHERE is_suspended IS NOT TRUE AND primary_email IS NOT NULL
    ), listed AS (
        SELECT lower(group_email) AS group_email, lower(member_email) AS member_email, role
        FROM members
    ), member_changes AS (
        SELECT *, 'add' AS action
        FROM (FROM desired EXCEPT SELECT group_email, member_email FROM listed)
        UNION ALL
        SELECT *, 'remove'
        FROM (SELECT group_email, member_email FROM listed SEMI JOIN synced USING (group_email)
              WHERE role = 'MEMBER' AND member_email IS NOT NULL
              EXCEPT FROM desired)
    )"""


SCOPED_ACCOUNTS = f"WITH {PUPILS_CTE} SELECT * FROM pupils"

SCOPED_GRANTS = f"WITH {MANAGED_CTE} SELECT * FROM managed"

MATCHED_USERS = f"""
WITH {user_plan_ctes()} SELECT * EXCLUDE (password, changepassword, is_equal) FROM matches
"""

LIVE_USERS = f"SELECT * EXCLUDE is_live FROM ({MATCHED_USERS}) WHERE is_live"

USER_CREATES = f"WITH {user_plan_ctes()} SELECT * FROM creates"

USER_UPDATES = f"WITH {user_plan_ctes()} SELECT * FROM updates"

GROUP_TARGETS = f"WITH {user_plan_ctes()} SELECT * FROM targets"

NORMALIZED_USER_PLAN = """
WITH users AS (
    SELECT lower(email) AS email, firstname, lastname, org,
           lower(suspended) AS suspended, lower(region) AS region_key
    FROM (SELECT nullif(nfc_normalize(trim(COLUMNS(*), ' ')), '') AS '\\0' FROM roster)
), observed AS (
    SELECT nullif(nfc_normalize(trim(COLUMNS(* EXCLUDE is_suspended), ' ')), '') AS '\\0',
           is_suspended IS TRUE AS is_suspended
    FROM accounts
)
SELECT DISTINCT if(primary_email IS NULL, 'user_create', 'user_update') AS action, users.*
FROM users LEFT JOIN observed ON email = lower(primary_email)
WHERE ends_with(email, '@s.example')
  AND CASE WHEN primary_email IS NULL THEN suspended = 'off'
           WHEN suspended = 'on' THEN NOT is_suspended
           ELSE is_suspended OR firstname IS DISTINCT FROM given_name
                OR lastname IS DISTINCT FROM family_name OR org IS DISTINCT FROM org_unit_path END
"""

MATCHED_GRANTS = f"WITH {grant_plan_ctes()} SELECT * FROM grant_matches"

GRANT_CREATES = f"WITH {grant_plan_ctes()} SELECT * FROM grant_creates"

CHANGE_SUMMARY = f"""
WITH {user_plan_ctes()}, {grant_plan_ctes()}
SELECT action, lower(nullif(region, '')) AS region_key, count(*) AS n_rows
FROM (SELECT 'user_create' AS action, region FROM creates
      UNION ALL SELECT 'user_update', region FROM updates
      UNION ALL SELECT 'group', region FROM targets
      UNION ALL SELECT 'admin_create', region FROM grant_creates)
GROUP BY ALL
"""

MISSING_ORG_UNITS = f"""
WITH RECURSIVE {user_plan_ctes()}, {grant_plan_ctes()}, needed (path) AS (
    SELECT org
    FROM (SELECT org, region FROM creates UNION ALL SELECT org, region FROM updates
          UNION ALL SELECT org_unit, region FROM grant_creates)
    WHERE region <> '' AND regexp_full_match(org, '(/[^/]+)+')
      AND org NOT IN (SELECT org_unit_path FROM org_units)
    UNION ALL
    SELECT regexp_replace(path, '/[^/]+$', '') FROM needed WHERE path LIKE '/%/%'
)
SELECT path AS org_unit_path,
       if(path LIKE '/%/%', regexp_replace(path, '/[^/]+$', ''), '/') AS parent_path,
       len(string_split(path, '/'))::int - 1 AS depth, count(*) AS n_waiting
FROM needed WHERE path NOT IN (SELECT org_unit_path FROM org_units) GROUP BY path
"""

NEXT_ACCOUNTS = (
    f"WITH {user_plan_ctes()}, {applied_plan_ctes()} SELECT * FROM next_accounts"
)

DESIRED_MEMBERS = f"WITH {user_plan_ctes()}, {group_plan_ctes()} SELECT * FROM desired"

MEMBERSHIP_CHANGES = (
    f"WITH {user_plan_ctes()}, {group_plan_ctes()} SELECT * FROM member_changes"
)

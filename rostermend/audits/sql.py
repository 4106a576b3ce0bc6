"""What the audits return, stated plainly in DuckDB SQL. The tests hold the queries to it."""

from rostermend.plans.sql import (
    MANAGED_CTE,
    PUPILS_CTE,
    unit_covers_sql,
    user_plan_ctes,
)

_GRANTS = f"""{MANAGED_CTE}, grants AS (
    SELECT DISTINCT lower(assignee) AS assignee, scope_unit
    FROM managed WHERE assignee <> '' AND scope_unit <> ''
)"""
_ACTIVE_PUPIL_UNITS = f"""{PUPILS_CTE}, placed AS (
    SELECT DISTINCT primary_email, org_unit_path FROM pupils WHERE is_suspended IS NOT TRUE
)"""
_STATES = """states AS (
    SELECT lower(primary_email) AS address,
           if(bool_and(is_suspended IS TRUE), 'suspended', 'active') AS state
    FROM accounts GROUP BY 1
)"""
_REGION_UNIT = "('/Students/' || region)"

VALIDATE_ROSTER = f"""
SELECT *, problems IS NULL AS is_valid FROM (
    SELECT email, region, nullif(concat_ws(',',
        if(email <> '', NULL, 'no_email'),
        if(email <> '' AND (email <> lower(email) OR contains(email, ' ')
                            OR NOT ends_with(email, '@s.example')), 'bad_email', NULL),
        if(email <> '' AND count(*) OVER (PARTITION BY lower(email)) > 1, 'repeated_email', NULL),
        if(firstname <> '' AND lastname <> '', NULL, 'no_name'),
        if(suspended IN ('on', 'off'), NULL, 'bad_flag'),
        if(password <> '', NULL, 'no_password'),
        if(org IN (SELECT org_unit_path FROM org_units), NULL, 'unknown_unit'),
        if(region <> '', NULL, 'no_region'),
        if(region <> '' AND {_REGION_UNIT} NOT IN (SELECT org_unit_path FROM org_units),
           'unknown_region', NULL),
        if(group_email <> '', NULL, 'no_group')), '') AS problems
    FROM roster)
"""

VALIDATE_WANTED_GRANTS = f"""
SELECT *, problems IS NULL AS is_valid FROM (
    SELECT *, nullif(concat_ws(',',
        if(admin_email <> '', NULL, 'no_email'),
        if(admin_email <> lower(admin_email), 'capitals', NULL),
        if(admin_email <> '' AND lower(admin_email) NOT IN
               (SELECT lower(primary_email) FROM accounts), 'no_account', NULL),
        if(admin_email <> '' AND lower(admin_email) IN
               (SELECT lower(primary_email) FROM accounts WHERE is_suspended),
           'suspended_account', NULL),
        if(org_unit IN (SELECT org_unit_path FROM org_units), NULL, 'unknown_unit'),
        if(region <> '', NULL, 'no_region'),
        if(org_unit <> '' AND region <> '' AND NOT {unit_covers_sql(_REGION_UNIT, "org_unit")},
           'outside_region', NULL)), '') AS problems
    FROM wanted_grants)
"""

DUPLICATE_KEYS = f"""
WITH {MANAGED_CTE}, keyed (source, address, unit, version) AS (
    SELECT 'roster', lower(email), NULL, to_json(t) FROM roster t
    UNION ALL SELECT 'accounts', lower(primary_email), NULL, to_json(t) FROM accounts t
    UNION ALL SELECT 'wanted_grants', lower(admin_email), org_unit, to_json(t) FROM wanted_grants t
    UNION ALL SELECT 'held_grants', lower(assignee), scope_unit, to_json(t) FROM managed t
)
SELECT source, address, unit, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM keyed WHERE address <> '' GROUP BY ALL HAVING n_rows > 1
"""

NEAR_MISS_KEYS = f"""
WITH {PUPILS_CTE}
SELECT DISTINCT email, primary_email,
       CASE WHEN lower(email) = lower(primary_email) THEN 'case'
            WHEN trim(email, ' ') = trim(primary_email, ' ') THEN 'spaces' ELSE 'both' END AS cause
FROM roster JOIN pupils ON lower(trim(email, ' ')) = lower(trim(primary_email, ' '))
WHERE email NOT IN (SELECT primary_email FROM pupils)
"""

RECONCILIATION_BY_REGION = f"""
WITH {user_plan_ctes()}
SELECT lower(nullif(region, '')) AS region_key,
       count(*) FILTER (NOT account_exists AND suspended = 'off') AS n_create,
       count(*) FILTER (NOT account_exists AND suspended IS DISTINCT FROM 'off') AS n_blocked,
       count(*) FILTER (NOT is_live) AS n_inactive,
       count(*) FILTER (account_exists AND is_live AND NOT is_equal) AS n_update,
       count(*) FILTER (is_live AND is_equal) AS n_in_sync,
       (n_create + n_update) / count(*) AS drift_rate
FROM matches GROUP BY 1
"""

USER_FIELD_DIFFS = f"""
WITH {user_plan_ctes()}, pairs AS (FROM matches WHERE account_exists AND is_live),
compared (primary_email, field, old_value, new_value) AS (
    SELECT primary_email, 'firstname', given_name, firstname FROM pairs
    UNION SELECT primary_email, 'lastname', family_name, lastname FROM pairs
    UNION SELECT primary_email, 'org', org_unit_path, org FROM pairs
    UNION SELECT primary_email, 'suspended', is_suspended::text, want_suspended::text FROM pairs
)
SELECT * FROM compared WHERE (old_value = new_value) IS NOT TRUE
"""

REGION_TRANSFERS = f"""
WITH {user_plan_ctes()}
SELECT if(starts_with(org_unit_path, '/Students/'), split_part(org_unit_path, '/', 3), NULL)
           AS from_branch,
       if(starts_with(org, '/Students/'), split_part(org, '/', 3), NULL) AS to_branch,
       count(DISTINCT email) AS n_accounts
FROM matches WHERE is_live AND org <> org_unit_path GROUP BY 1, 2
"""

ORPHAN_ACCOUNTS = f"""
WITH {PUPILS_CTE}
SELECT *, (SELECT count(DISTINCT lower(group_email)) FROM members
           WHERE lower(member_email) = lower(primary_email)) AS n_groups
FROM (SELECT DISTINCT * FROM pupils
      ANTI JOIN roster ON lower(trim(email, ' ')) = lower(trim(primary_email, ' ')))
"""

ORG_UNIT_ROLLUP = f"""
WITH below AS (
    SELECT u.org_unit_path AS unit, path
    FROM org_units u LEFT JOIN (SELECT DISTINCT org_unit_path AS path FROM accounts)
      ON {unit_covers_sql("u.org_unit_path", "path")}
)
SELECT unit AS org_unit_path,
       count(DISTINCT primary_email) FILTER (path = unit) AS n_direct,
       count(DISTINCT primary_email) AS n_subtree,
       count(DISTINCT primary_email) FILTER (is_suspended IS NOT TRUE) AS n_active
FROM below LEFT JOIN accounts a ON path = a.org_unit_path GROUP BY unit
"""

EXCESS_GRANTS = f"""
WITH {MANAGED_CTE}, {_STATES}
SELECT assignee, scope_unit, coalesce(state, 'missing') AS account_state
FROM (SELECT lower(assignee) AS assignee, scope_unit FROM managed WHERE assignee IS NOT NULL
      EXCEPT SELECT lower(admin_email), org_unit FROM wanted_grants)
LEFT JOIN states ON assignee = address
"""

REDUNDANT_GRANTS = f"""
WITH {_GRANTS}
SELECT low.assignee, low.scope_unit, arg_min(high.scope_unit, length(high.scope_unit)) AS covered_by
FROM grants low JOIN grants high USING (assignee)
WHERE high.scope_unit <> low.scope_unit AND {unit_covers_sql("high.scope_unit", "low.scope_unit")}
GROUP BY ALL
"""

ADMIN_REACH = f"""
WITH {_GRANTS}, {_ACTIVE_PUPIL_UNITS}, reached AS (
    SELECT DISTINCT assignee, org_unit_path, n
    FROM grants JOIN (SELECT org_unit_path, count(*) AS n FROM placed GROUP BY 1)
      ON {unit_covers_sql("scope_unit", "org_unit_path")}
)
SELECT assignee, n_units, coalesce(n, 0)::bigint AS n_pupils
FROM (SELECT assignee, count(*) AS n_units FROM grants GROUP BY 1)
LEFT JOIN (SELECT assignee, sum(n) AS n FROM reached GROUP BY 1) USING (assignee)
"""

ACCOUNTS_WITHOUT_ADMIN = f"""
WITH {_GRANTS}, {_ACTIVE_PUPIL_UNITS}, planned AS (
    SELECT DISTINCT org_unit FROM wanted_grants
    WHERE admin_email <> '' AND org_unit <> '' AND region <> ''
)
SELECT *, EXISTS (FROM planned WHERE {unit_covers_sql("org_unit", "org_unit_path")}) AS is_planned
FROM placed
WHERE NOT EXISTS (FROM (SELECT DISTINCT scope_unit FROM grants)
                  WHERE {unit_covers_sql("scope_unit", "org_unit_path")})
"""

GROUP_REGION_CONFLICTS = f"""
WITH ties AS (
    SELECT lower(group_email) AS group_email, region, count(*) AS n_roster_rows
    FROM roster WHERE group_email <> '' AND region <> '' GROUP BY 1, 2
)
SELECT group_email, region, count(*) OVER (PARTITION BY group_email) AS n_regions, n_roster_rows,
       (SELECT count(DISTINCT lower(primary_email)) FROM accounts
        WHERE is_suspended IS NOT TRUE AND {unit_covers_sql(_REGION_UNIT, "org_unit_path")})
           AS n_subtree_accounts
FROM ties QUALIFY n_regions > 1
"""

STALE_MEMBERS = f"""
WITH {_STATES}
SELECT DISTINCT lower(group_email) AS group_email, lower(member_email) AS member_email, role,
       coalesce(state, 'no_account') AS reason
FROM members LEFT JOIN states ON lower(member_email) = address
WHERE ends_with(lower(member_email), '@s.example') AND state IS DISTINCT FROM 'active'
"""

# Extends every shortest way between groups by one link until no new pair is reached.
_GROUP_NESTING_CTES = """
listed AS (
    SELECT DISTINCT lower(group_email) AS group_email, lower(member_email) AS member_email
    FROM members
), links AS (
    FROM listed WHERE member_email IN (SELECT group_email FROM listed)
), nestings (source, target, length) USING KEY (source, target) AS (
    SELECT DISTINCT group_email, group_email, 0 FROM listed
    UNION ALL
    SELECT DISTINCT way.source, member_email, way.length + 1
    FROM nestings way JOIN links ON way.target = group_email
    ANTI JOIN recurring.nestings known ON known.source = way.source AND known.target = member_email
)"""

NESTED_GROUP_MEMBERS = f"""
WITH RECURSIVE {_GROUP_NESTING_CTES}
SELECT source AS group_email, member_email, min(length + 1)::int AS depth
FROM nestings JOIN listed ON target = listed.group_email
WHERE member_email NOT IN (SELECT group_email FROM listed) GROUP BY 1, 2
"""

GROUP_RINGS = f"""
WITH RECURSIVE {_GROUP_NESTING_CTES}, loops AS (
    SELECT DISTINCT source
    FROM nestings JOIN links ON target = group_email AND member_email = source
)
SELECT loops.source AS group_email, min(there.target) AS ring, count(*) AS n_groups
FROM loops JOIN nestings there USING (source)
JOIN nestings back ON back.source = there.target AND back.target = there.source
GROUP BY ALL
"""

INITIAL_PASSWORD_RISKS = f"""
WITH {user_plan_ctes()}, judged AS (
    SELECT email, region, concat_ws(',',
           if(password <> '', NULL, 'missing'),
           if(password <> '' AND length(password) < 8, 'short', NULL),
           if(password <> '' AND EXISTS (
                  FROM roster other WHERE other.password = creates.password AND other.email <> ''
                   AND lower(trim(other.email, ' ')) <> lower(trim(creates.email, ' '))),
              'shared', NULL)) AS risks,
           changepassword IS NOT DISTINCT FROM 'on' AS must_change
    FROM creates WHERE email <> ''
)
SELECT DISTINCT * FROM judged WHERE risks <> ''
"""

GRANT_RECONCILIATION_BY_REGION = f"""
WITH {MANAGED_CTE}, judged AS (
    SELECT lower(nullif(region, '')) AS region_key, CASE
        WHEN EXISTS (FROM managed WHERE lower(assignee) = admin_email
                     AND scope_unit IS NOT DISTINCT FROM org_unit) THEN 'held'
        WHEN (admin_email <> '' AND org_unit <> '') IS NOT TRUE THEN 'incomplete'
        WHEN EXISTS (FROM managed WHERE lower(assignee) = lower(admin_email)
                     AND scope_unit = org_unit) THEN 'misspelt'
        WHEN EXISTS (FROM managed WHERE lower(assignee) = lower(admin_email)
                     AND {unit_covers_sql("scope_unit", "org_unit")}) THEN 'covered'
        ELSE 'new' END AS standing
    FROM wanted_grants
)
SELECT region_key, count(*) FILTER (standing = 'held') AS n_held,
       count(*) FILTER (standing = 'incomplete') AS n_incomplete,
       count(*) FILTER (standing = 'misspelt') AS n_misspelt,
       count(*) FILTER (standing = 'covered') AS n_covered,
       count(*) FILTER (standing = 'new') AS n_new
FROM judged GROUP BY 1
"""

USERS_OUTSIDE_THEIR_GROUP = f"""
WITH {user_plan_ctes()}
SELECT DISTINCT email, lower(group_email) AS group_email, org FROM roster
WHERE suspended IS DISTINCT FROM 'on' AND email <> '' AND group_email <> '' AND NOT EXISTS (
    FROM targets WHERE lower(targets.group_email) = lower(roster.group_email)
     AND targets.region <> '' AND {unit_covers_sql("('/Students/' || targets.region)", "org")})
"""

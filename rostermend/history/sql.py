"""Reference DuckDB SQL for the history reports, used by the tests to verify their results."""

from rostermend.plans.sql import CHANGE_SUMMARY

LAST_EDITS = """last_edits AS (
    FROM roster_changes WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY changed_at DESC, change_id DESC) = 1
)"""
UPSERTS = "upserts AS (SELECT DISTINCT * FROM roster_changes WHERE op = 'upsert')"
ENTRIES = """entries AS (
    SELECT DISTINCT *, lower(nullif(region, '')) AS region_key FROM apply_log
)"""
ACCEPTED = """accepted AS (
    FROM apply_log WHERE status = 'ok' AND action IN ('user_create', 'user_update')
)"""

_FIELDS = ("given_name", "family_name", "org_unit_path", "is_suspended")
_STATES = f"""exports AS (
    SELECT exported_on, row_number() OVER (ORDER BY exported_on) AS n
    FROM (SELECT DISTINCT exported_on FROM account_snapshots)
), states AS (
    FROM account_snapshots JOIN exports USING (exported_on)
    QUALIFY row_number() OVER (PARTITION BY primary_email, n
                               ORDER BY {", ".join(f"{name} NULLS FIRST" for name in _FIELDS)}) = 1
)"""
_CHANGED_FIELDS = ", ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in _FIELDS
)

MERGE_ROSTER_CHANGES = f"""
WITH {LAST_EDITS}
SELECT *, NULL::bigint AS change_id FROM roster ANTI JOIN last_edits USING (email)
UNION ALL
SELECT email, firstname, lastname, org, suspended, password, changepassword, region, group_email,
       change_id
FROM last_edits WHERE op <> 'delete'
"""

SNAPSHOT_DIFF = f"""
WITH {_STATES}, compared AS (
    SELECT coalesce(later.n, earlier.n + 1) AS n,
           coalesce(later.primary_email, earlier.primary_email) AS primary_email,
           CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           if(change = 'changed', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields
    FROM states earlier FULL JOIN states later
      ON earlier.primary_email = later.primary_email AND earlier.n + 1 = later.n
)
SELECT exported_on, primary_email, change, changed_fields
FROM compared JOIN exports USING (n) WHERE n > 1 AND changed_fields IS DISTINCT FROM ''
"""

ACCOUNT_HISTORY = f"""
WITH {_STATES}, runs AS (
    SELECT primary_email, {", ".join(_FIELDS)}, min(exported_on) AS valid_from, max(n) AS last
    FROM (SELECT *, n - row_number() OVER (PARTITION BY primary_email, {", ".join(_FIELDS)}
                                           ORDER BY n) AS island FROM states)
    GROUP BY primary_email, {", ".join(_FIELDS)}, island
)
SELECT runs.* EXCLUDE last, exported_on AS valid_to FROM runs LEFT JOIN exports ON n = last + 1
"""

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT primary_email, n, '{name}' AS field, {name}::text AS value FROM states"
    for name in _FIELDS
)

FLAPPING_ACCOUNTS = f"""
WITH {_STATES}, steps AS (
    SELECT primary_email, field,
           row_number() OVER w > 1 AND value IS DISTINCT FROM lag(value) OVER w AS changes,
           row_number() OVER w > 2 AND value IS NOT DISTINCT FROM lag(value, 2) OVER w AS is_back
    FROM ({_FIELD_VALUES}) WINDOW w AS (PARTITION BY primary_email, field ORDER BY n)
)
SELECT primary_email, field, count(*) AS n_changes, count(*) FILTER (is_back) AS n_returns
FROM steps WHERE changes GROUP BY 1, 2 HAVING n_returns >= 2
"""

EXPORT_COMPLETENESS = f"""
WITH {_STATES}, seen AS (
    SELECT list(n) AS numbers FROM states GROUP BY primary_email
), counts AS (
    SELECT exported_on, count(*) FILTER (n IN numbers) AS n_addresses,
           count(*) FILTER (n NOT IN numbers AND n - 1 IN numbers) AS n_lost,
           count(*) FILTER (n NOT IN numbers AND n BETWEEN list_min(numbers) AND list_max(numbers))
               AS n_skipped
    FROM exports JOIN seen ON n >= list_min(numbers) GROUP BY 1
)
SELECT *, n_addresses / lag(n_addresses) OVER w AS size_ratio,
       (n_addresses * 10 < lag(n_addresses) OVER w * 9) IS TRUE AS is_suspect
FROM counts WINDOW w AS (ORDER BY exported_on)
"""

UNIT_HEADCOUNT_TREND = f"""
WITH {_STATES}, places AS (
    SELECT DISTINCT n, org_unit_path, primary_email
    FROM account_snapshots JOIN exports USING (exported_on) WHERE org_unit_path IS NOT NULL
)
SELECT exported_on, org_unit_path, count(is_here) AS n_accounts,
       count(*) FILTER (was_here IS NULL) AS n_arrived, count(*) FILTER (is_here IS NULL) AS n_left
FROM (SELECT *, true AS is_here FROM places)
FULL JOIN (SELECT * REPLACE (n + 1 AS n), true AS was_here FROM places)
    USING (n, org_unit_path, primary_email)
JOIN exports USING (n) GROUP BY 1, 2
"""

RESTORE_PLAN = f"""
WITH {_STATES}
SELECT DISTINCT if(later.primary_email IS NULL, 'recreate', 'revert') AS action,
       earlier.* EXCLUDE (exported_on, n)
FROM states earlier LEFT JOIN accounts later ON earlier.primary_email = later.primary_email
WHERE n = (SELECT max(n) FROM exports) AND ends_with(lower(earlier.primary_email), '@s.example')
  AND (later.primary_email IS NULL OR concat_ws(',', {_CHANGED_FIELDS}) <> '')
"""

APPLY_RUN_REPORT = f"""
WITH {ENTRIES}
SELECT run_id, action, region_key, count(*) AS n_commands,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'failed') AS n_failed,
       n_commands - n_ok - n_failed AS n_unanswered,
       min(logged_at) AS first_at, max(logged_at) AS last_at,
       first(error_code ORDER BY n_alike DESC, error_code)
           FILTER (status = 'failed' AND error_code IS NOT NULL) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, action, region_key, status, error_code)
                    AS n_alike FROM entries)
GROUP BY 1, 2, 3
"""

APPLY_RETRY_QUEUE = f"""
WITH {ENTRIES}, commands AS (
    SELECT * REPLACE (lower(target_email) AS target_email),
           if(action = 'admin_create', org_unit, NULL) AS grant_unit
    FROM entries WHERE target_email <> ''
), still_open AS (
    FROM commands
    QUALIFY count(*) FILTER (status = 'ok') OVER (PARTITION BY action, target_email, grant_unit
                                                  ORDER BY logged_at DESC, entry_id DESC) = 0
)
SELECT action, target_email, grant_unit, count(*) AS n_attempts, min(logged_at) AS first_at,
       max(logged_at) AS last_at, last(error_code ORDER BY logged_at, entry_id) AS last_error
FROM still_open GROUP BY 1, 2, 3
"""

CHANGE_APPLY_LAG = f"""
WITH {UPSERTS}, {ACCEPTED}
SELECT change_id, email, changed_at, min(logged_at) AS applied_at,
       floor((epoch_us(applied_at) - epoch_us(changed_at)) / 1e6)::bigint AS lag_seconds
FROM upserts LEFT JOIN accepted ON lower(email) = lower(target_email) AND logged_at >= received_at
WHERE email <> '' GROUP BY 1, 2, 3
"""

FORECAST_APPLY_TIME = f"""
WITH {ENTRIES}, planned AS ({CHANGE_SUMMARY})
SELECT action, planned.region_key, n_rows AS n_commands,
       n_rows * coalesce(avg(duration_ms) FILTER (entries.region_key = planned.region_key) / 1000,
                         avg(duration_ms) / 1000) AS seconds,
       n_rows * coalesce(avg(failed) FILTER (entries.region_key = planned.region_key),
                         avg(failed)) AS n_failures
FROM planned
LEFT JOIN (SELECT *, if(status = 'failed', 1, 0) AS failed FROM entries) entries USING (action)
WHERE action <> 'group' AND planned.region_key IS NOT NULL GROUP BY 1, 2, 3
"""

VERIFY_APPLIED_COMMANDS = """
WITH old AS (SELECT DISTINCT lower(primary_email) AS address, [org_unit_path] AS unit FROM accounts
), new AS (
    SELECT DISTINCT lower(primary_email) AS address, [org_unit_path] AS unit
    FROM accounts_after_runs
), sent AS (
    SELECT lower(target_email) AS address, [org_unit] AS unit, status, entry_id,
           (logged_at, entry_id) AS turn
    FROM apply_log WHERE action IN ('user_create', 'user_update') AND target_email <> ''
), last AS (
    SELECT DISTINCT ON (address) * FROM sent WHERE status = 'ok' ORDER BY turn DESC
)
SELECT address, entry_id, unit[1] AS org_unit, CASE
    WHEN address NOT IN (SELECT address FROM new) THEN 'no_account'
    WHEN EXISTS (FROM new WHERE address = last.address AND unit = last.unit) THEN 'confirmed'
    WHEN EXISTS (FROM new JOIN sent USING (address, unit)
                 WHERE address = last.address AND status IS NULL AND turn > last.turn)
        THEN 'overtaken'
    WHEN address IN (SELECT address FROM new JOIN old USING (address, unit) UNION
                     SELECT address FROM new JOIN sent USING (address, unit) WHERE status = 'ok')
        THEN 'not_applied'
    ELSE 'elsewhere' END AS verdict
FROM last
UNION ALL
SELECT DISTINCT address, NULL, NULL, CASE
    WHEN address NOT IN (SELECT address FROM old) THEN 'appeared'
    WHEN address NOT IN (SELECT address FROM new) THEN 'vanished' ELSE 'moved' END
FROM ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old)) ANTI JOIN last USING (address)
"""

TRACE_ACCEPTED_COMMANDS = """
WITH accepted AS (SELECT DISTINCT * FROM apply_log WHERE status = 'ok'
), known AS (
    SELECT entry_id,
           arg_max({'id': change_id, 'op': op, 'org': org}, (changed_at, change_id)) AS edit,
           bool_or(op = 'upsert' AND org IS NOT DISTINCT FROM org_unit) AS was_wanted
    FROM accepted JOIN roster_changes
      ON lower(email) = lower(target_email) AND email <> '' AND received_at <= logged_at
    WHERE action <> 'admin_create' GROUP BY entry_id
), listed AS (
    SELECT *, EXISTS (
        FROM (SELECT email, org, false AS is_grant FROM roster
              UNION SELECT admin_email, org_unit, true FROM wanted_grants)
        WHERE lower(email) = lower(target_email) AND email <> ''
          AND org IS NOT DISTINCT FROM org_unit AND is_grant = (action = 'admin_create')
    ) AS is_listed
    FROM accepted
)
SELECT entry_id, action, target_email, edit.id AS change_id, CASE
    WHEN edit.op = 'delete' THEN 'deleted'
    WHEN if(edit IS NULL, is_listed, edit.org IS NOT DISTINCT FROM org_unit) THEN 'current'
    WHEN is_listed OR was_wanted THEN 'outdated' ELSE 'unexplained' END AS verdict
FROM listed LEFT JOIN known USING (entry_id)
"""

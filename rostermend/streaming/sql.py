"""Batch equivalents of the streaming queries in DuckDB SQL, used as the reference in tests."""

from rostermend.history.sql import ACCEPTED, ENTRIES, LAST_EDITS, UPSERTS
from rostermend.plans.sql import user_plan_ctes

STREAM_ROSTER_STATE = f"""
WITH {LAST_EDITS}
SELECT email, change_id, changed_at, firstname, lastname, org, suspended, region, group_email
FROM last_edits WHERE op <> 'delete'
"""

STREAM_USER_CHANGES = f"""
WITH {UPSERTS}, {user_plan_ctes(roster="upserts")}
SELECT DISTINCT change_id, if(account_exists, 'user_update', 'user_create') AS action,
       lower(region) AS region_key, nullif(email, '') AS email, nullif(firstname, '') AS firstname,
       nullif(lastname, '') AS lastname, nullif(org, '') AS org, nullif(suspended, '') AS suspended
FROM matches
WHERE region <> '' AND if(account_exists, is_live AND NOT is_equal, suspended = 'off')
"""

STREAM_APPLY_FAILURES = f"""
WITH {ENTRIES}
SELECT to_timestamp(floor(epoch_us(logged_at) / 600e6) * 600) AS window_start, region_key,
       count(*) AS n_commands, count(*) FILTER (status IS DISTINCT FROM 'ok') AS n_not_ok,
       n_not_ok * 5 > n_commands AS is_alert
FROM entries GROUP BY 1, 2
"""

STREAM_UNAPPLIED_CHANGES = f"""
WITH {UPSERTS}, {ACCEPTED}
SELECT change_id, email, region, due_at
FROM (SELECT *, received_at + INTERVAL 48 HOURS AS due_at FROM upserts WHERE email <> '')
ANTI JOIN accepted
  ON lower(email) = lower(target_email) AND logged_at BETWEEN received_at AND due_at
"""

"""Reference DuckDB SQL for the identity queries, used by the tests to verify their results."""

ADDRESS_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT lower(previous_email) AS source, lower(email) AS target, changed_at, change_id
    FROM roster_changes WHERE op = 'upsert' AND email <> '' AND previous_email <> ''
), edges AS (
    SELECT source, target FROM links UNION SELECT target, source FROM links
), reached (address, other) AS (
    SELECT source, source FROM edges
    UNION SELECT address, target FROM reached JOIN edges ON other = source
)
SELECT address, first(target ORDER BY changed_at DESC NULLS LAST, change_id DESC) AS latest_email,
       count(DISTINCT other) AS n_addresses
FROM reached LEFT JOIN links ON other = target GROUP BY address
"""

OUTDATED_ADDRESSES = f"""
SELECT address, latest_email, count(*) OVER person AS n_accounts,
       CASE WHEN bool_or(address = latest_email) OVER person THEN 'merge'
            WHEN count(*) OVER person = 1 THEN 'rename' ELSE 'choose' END AS advice
FROM ({ADDRESS_CLUSTERS})
WHERE ends_with(address, '@s.example') AND address IN (SELECT lower(primary_email) FROM accounts)
WINDOW person AS (PARTITION BY latest_email) QUALIFY address <> latest_email
"""

"""What the sinks give back, stated plainly in DuckDB SQL. The tests hold the queries to it."""

SPLIT_BY_REGION = """
SELECT lower(region) AS region_key, change_id, nullif(op, '') AS op, changed_at,
       nullif(email, '') AS email, nullif(firstname, '') AS firstname,
       nullif(lastname, '') AS lastname, nullif(org, '') AS org,
       nullif(suspended, '') AS suspended, region
FROM roster_changes WHERE region <> ''
"""

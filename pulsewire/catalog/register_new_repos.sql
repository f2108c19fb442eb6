-- The registry after inserting every repository seen in timed messages and not yet
-- registered, stamped with the latest message arrival.
WITH raw AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM wire_messages
),
obj AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM raw
),
fields AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.actor_login') AS actor_login,
           json_extract_string(j, '$.repo_name') AS repo_name,
           json_extract_string(j, '$.created_at') AS created_at
    FROM obj
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS event_time
    FROM fields
),
stamp AS (SELECT max("timestamp") AS seen_at FROM wire_messages),
registry AS (SELECT repo_name, min(first_seen_at) AS first_seen_at FROM repo_registry GROUP BY repo_name),
candidates AS (SELECT DISTINCT repo_name FROM parsed WHERE event_time IS NOT NULL)
SELECT repo_name, first_seen_at AT TIME ZONE 'UTC' AS first_seen_at, false AS is_new FROM registry
UNION ALL
SELECT c.repo_name, s.seen_at AT TIME ZONE 'UTC', true FROM candidates c, stamp s
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.repo_name IS NOT DISTINCT FROM c.repo_name)

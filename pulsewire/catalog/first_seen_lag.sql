-- Registry stamp against the earliest event time of each registered repository.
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
earliest AS (
    SELECT repo_name, min(event_time) AS earliest_event FROM parsed WHERE event_time IS NOT NULL GROUP BY repo_name
),
registry AS (
    SELECT repo_name, min(first_seen_at) AS first_seen_at FROM repo_registry GROUP BY repo_name
)
SELECT e.repo_name, r.first_seen_at AT TIME ZONE 'UTC' AS first_seen_at, e.earliest_event AT TIME ZONE 'UTC' AS earliest_event,
       (epoch_us(r.first_seen_at) - epoch_us(e.earliest_event)) / 1000000.0 AS lag_seconds
FROM earliest e JOIN registry r ON e.repo_name IS NOT DISTINCT FROM r.repo_name

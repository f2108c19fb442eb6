-- actor_minutes after merging in counts recomputed from all messages: update rows replace
-- stored rows with the same window and name (null matching null); other stored rows stay.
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
updates AS (
    SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
           actor_login, CAST(count(*) AS BIGINT) AS event_count
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
stored AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, actor_login, event_count
    FROM actor_minutes
)
SELECT window_start, window_end, actor_login, event_count FROM updates
UNION ALL
SELECT s.window_start, s.window_end, s.actor_login, s.event_count FROM stored s
WHERE NOT EXISTS (
    SELECT 1 FROM updates u WHERE u.window_start = s.window_start AND u.actor_login IS NOT DISTINCT FROM s.actor_login
)

-- The three stored rollups after a backfill of all messages: recomputed rows replace stored
-- rows with the same window and name; others stay.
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
u_t AS (
    SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
           type AS name, CAST(count(*) AS BIGINT) AS event_count
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
s_t AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
           event_type AS name, event_count FROM type_minutes
),
u_r AS (
    SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
           repo_name AS name, CAST(count(*) AS BIGINT) AS event_count
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
s_r AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
           repo_name AS name, event_count FROM repo_minutes
),
u_a AS (
    SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
           make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
           actor_login AS name, CAST(count(*) AS BIGINT) AS event_count
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
s_a AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
           actor_login AS name, event_count FROM actor_minutes
)
SELECT 'type_minutes' AS table_name, window_start, window_end, name, event_count FROM u_t
UNION ALL
SELECT 'type_minutes', s.window_start, s.window_end, s.name, s.event_count FROM s_t s
WHERE NOT EXISTS (SELECT 1 FROM u_t u WHERE u.window_start = s.window_start AND u.name IS NOT DISTINCT FROM s.name)
UNION ALL
SELECT 'repo_minutes' AS table_name, window_start, window_end, name, event_count FROM u_r
UNION ALL
SELECT 'repo_minutes', s.window_start, s.window_end, s.name, s.event_count FROM s_r s
WHERE NOT EXISTS (SELECT 1 FROM u_r u WHERE u.window_start = s.window_start AND u.name IS NOT DISTINCT FROM s.name)
UNION ALL
SELECT 'actor_minutes' AS table_name, window_start, window_end, name, event_count FROM u_a
UNION ALL
SELECT 'actor_minutes', s.window_start, s.window_end, s.name, s.event_count FROM s_a s
WHERE NOT EXISTS (SELECT 1 FROM u_a u WHERE u.window_start = s.window_start AND u.name IS NOT DISTINCT FROM s.name)

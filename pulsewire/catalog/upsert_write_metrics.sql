-- Rows each merge of recomputed rollups and first-seen names would insert, change or leave
-- unchanged, measured before writing.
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
m_t AS (
    SELECT u.*,
           EXISTS (SELECT 1 FROM s_t s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name) AS present,
           EXISTS (SELECT 1 FROM s_t s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name
                   GROUP BY s.window_start HAVING count(*) = 1 AND min(s.window_end) = u.window_end AND min(s.event_count) = u.event_count) AS same
    FROM u_t u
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
m_r AS (
    SELECT u.*,
           EXISTS (SELECT 1 FROM s_r s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name) AS present,
           EXISTS (SELECT 1 FROM s_r s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name
                   GROUP BY s.window_start HAVING count(*) = 1 AND min(s.window_end) = u.window_end AND min(s.event_count) = u.event_count) AS same
    FROM u_r u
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
),
m_a AS (
    SELECT u.*,
           EXISTS (SELECT 1 FROM s_a s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name) AS present,
           EXISTS (SELECT 1 FROM s_a s WHERE s.window_start = u.window_start AND s.name IS NOT DISTINCT FROM u.name
                   GROUP BY s.window_start HAVING count(*) = 1 AND min(s.window_end) = u.window_end AND min(s.event_count) = u.event_count) AS same
    FROM u_a u
),
candidates AS (SELECT DISTINCT repo_name FROM parsed WHERE event_time IS NOT NULL),
m_reg AS (
    SELECT c.repo_name, EXISTS (SELECT 1 FROM repo_registry r WHERE r.repo_name IS NOT DISTINCT FROM c.repo_name) AS known
    FROM candidates c
)
SELECT 'type_minutes' AS table_name,
       CAST(count(*) FILTER (WHERE NOT present) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE present AND NOT same) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE NOT present OR NOT same) AS BIGINT) AS written
FROM m_t
UNION ALL
SELECT 'repo_minutes' AS table_name,
       CAST(count(*) FILTER (WHERE NOT present) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE present AND NOT same) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE NOT present OR NOT same) AS BIGINT) AS written
FROM m_r
UNION ALL
SELECT 'actor_minutes' AS table_name,
       CAST(count(*) FILTER (WHERE NOT present) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE present AND NOT same) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE NOT present OR NOT same) AS BIGINT) AS written
FROM m_a
UNION ALL
SELECT 'repo_registry' AS table_name,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS inserted,
       CAST(0 AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE known) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS written
FROM m_reg

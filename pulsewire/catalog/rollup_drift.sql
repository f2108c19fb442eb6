-- Stored repository counts that differ from counts recomputed from messages, on shared windows.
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
recomputed AS (
    SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start, repo_name,
           CAST(count(*) AS BIGINT) AS n
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2
),
stored AS (
    SELECT window_start AT TIME ZONE 'UTC' AS window_start, repo_name, CAST(sum(event_count) AS BIGINT) AS n
    FROM repo_minutes GROUP BY 1, 2
),
shared AS (
    SELECT window_start FROM (SELECT DISTINCT window_start FROM recomputed)
    INTERSECT SELECT window_start FROM (SELECT DISTINCT window_start FROM stored)
),
keys AS (
    SELECT window_start, repo_name FROM recomputed UNION SELECT window_start, repo_name FROM stored
)
SELECT k.window_start, k.repo_name, coalesce(s.n, 0) AS stored_events, coalesce(r.n, 0) AS recomputed_events
FROM keys k
JOIN shared USING (window_start)
LEFT JOIN stored s ON s.window_start = k.window_start AND s.repo_name IS NOT DISTINCT FROM k.repo_name
LEFT JOIN recomputed r ON r.window_start = k.window_start AND r.repo_name IS NOT DISTINCT FROM k.repo_name
WHERE coalesce(s.n, 0) <> coalesce(r.n, 0)

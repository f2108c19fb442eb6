-- Hours in which a type, repository or actor is far busier or quieter than in the 24 hours before.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS nth, count(*) OVER (PARTITION BY id) AS copies
    FROM parsed WHERE id IS NOT NULL AND type IS NOT NULL AND event_time IS NOT NULL
),
events AS (SELECT type, actor_login, repo_name, event_time AT TIME ZONE 'UTC' AS event_time FROM ranked WHERE nth = 1),
subjects AS (
    SELECT 'event_type' AS kind, type AS name, date_trunc('hour', event_time) AS hour FROM events
    UNION ALL SELECT 'repo_name', repo_name, date_trunc('hour', event_time) FROM events
    UNION ALL SELECT 'actor_login', actor_login, date_trunc('hour', event_time) FROM events
),
counts AS (SELECT kind, name, hour, count(*) AS n FROM subjects WHERE name IS NOT NULL GROUP BY ALL),
span AS (SELECT min(hour) AS lo, max(hour) AS hi FROM subjects),
every_hour AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
filled AS (
    SELECT kind, name, hour, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT kind, name FROM counts) CROSS JOIN every_hour LEFT JOIN counts USING (kind, name, hour)
),
sums AS (
    SELECT kind, name, hour, n, sum(n) OVER w AS s, sum(n * n) OVER w AS q
    FROM filled WINDOW w AS (PARTITION BY kind, name ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT kind, name, hour, n AS events, s / 24 AS expected, sqrt(24 * q - s * s) / 24 AS deviation
FROM sums, span
WHERE hour >= lo + INTERVAL 24 HOUR AND hour < hi AND (24 * n - s) * (24 * n - s) > 9 * (24 * q - s * s) AND (n >= 10 OR s >= 240)

-- Trending repositories from a per-minute repository rollup of all messages, over its whole history.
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
counts AS (
    SELECT (epoch_us(event_time) // 60000000) * 60000000 AS ws, repo_name, count(*) AS event_count
    FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2
),
params AS (
    SELECT max(ws) + 60000000 AS as_of_us, greatest(1, (max(ws) + 60000000 - min(ws) + 59999999) // 60000000) AS lb
    FROM counts
),
halves AS (
    SELECT c.repo_name,
           CAST(sum(CASE WHEN c.ws >= p.as_of_us - p.lb * 30000000 THEN c.event_count ELSE 0 END) AS BIGINT) AS recent_events,
           CAST(sum(CASE WHEN c.ws < p.as_of_us - p.lb * 30000000 THEN c.event_count ELSE 0 END) AS BIGINT) AS prior_events
    FROM counts c, params p
    WHERE c.ws >= p.as_of_us - p.lb * 60000000
    GROUP BY c.repo_name
)
SELECT CAST(row_number() OVER (ORDER BY prior_events > 0, recent_events - prior_events DESC, repo_name ASC NULLS FIRST) AS INTEGER) AS rank,
       repo_name, recent_events, prior_events,
       CASE WHEN prior_events = 0 THEN 'new'
            ELSE printf('%+.1f%%', (recent_events - prior_events)::DOUBLE / prior_events * 100) END AS change
FROM halves
WHERE recent_events > 0
ORDER BY rank
LIMIT 10

-- Each message's lateness against the watermark implied by arrival order (2-minute delay, 1-minute windows).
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
ordered AS (
    SELECT "partition", "offset", event_time,
           max(event_time) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM parsed
)
SELECT "partition", "offset", event_time AT TIME ZONE 'UTC' AS event_time,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
       CASE WHEN max_before IS NULL THEN 0.0
            ELSE greatest(0.0, (epoch_us(max_before) - epoch_us(event_time)) / 1000000.0) END AS lag_seconds,
       coalesce(max_before IS NOT NULL
                AND (epoch_us(event_time) // 60000000) * 60000000 + 60000000 <= epoch_us(max_before) - 120000000, false) AS late
FROM ordered
WHERE event_time IS NOT NULL

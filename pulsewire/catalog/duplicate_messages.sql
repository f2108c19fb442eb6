-- Message values delivered more than once, with copies and arrival spread.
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
)
SELECT decode(value) AS value_text,
       CASE WHEN json_valid(decode(value)) THEN
            CASE WHEN json_type(decode(value)) = 'OBJECT' THEN json_extract_string(decode(value), '$.id') END END AS id,
       CAST(count(*) AS BIGINT) AS copies,
       min("timestamp") AT TIME ZONE 'UTC' AS first_arrival,
       max("timestamp") AT TIME ZONE 'UTC' AS last_arrival
FROM wire_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2

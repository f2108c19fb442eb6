-- Messages that join no time window, with the reason.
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
reasons AS (
    SELECT m."partition", m."offset", m."timestamp", m.value,
           CASE WHEN m.value IS NULL THEN 'null_value'
                WHEN o.j IS NULL THEN 'bad_json'
                WHEN p.created_at IS NULL THEN 'no_time'
                WHEN p.event_time IS NULL THEN 'bad_time' END AS reason
    FROM wire_messages m
    JOIN obj o ON m."partition" = o."partition" AND m."offset" = o."offset"
    JOIN parsed p ON m."partition" = p."partition" AND m."offset" = p."offset"
)
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", reason,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM reasons
WHERE reason IS NOT NULL

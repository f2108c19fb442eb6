-- Of the actors first active on one UTC day, how many are active on each later day.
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
active AS (
    SELECT DISTINCT actor_login, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
    FROM parsed WHERE event_time IS NOT NULL AND actor_login IS NOT NULL
),
cohorts AS (SELECT actor_login, min(day) AS cohort_day FROM active GROUP BY actor_login),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day, CAST(day - cohort_day AS INTEGER) AS day_number, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(count(*) AS BIGINT) AS active_actors, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (actor_login) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size

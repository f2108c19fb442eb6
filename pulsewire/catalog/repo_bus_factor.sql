-- Per repository, the smallest number of people who made half of its code activity.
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
people AS (
    SELECT repo_name, actor_login, count(*) AS n FROM events
    WHERE type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', 'CreateEvent', 'DeleteEvent')
      AND repo_name <> 'unknown' AND actor_login <> 'unknown' AND NOT ends_with(actor_login, '[bot]')
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER w AS place, sum(n) OVER (w ROWS UNBOUNDED PRECEDING) AS made, sum(n) OVER (PARTITION BY repo_name) AS events
    FROM people WINDOW w AS (PARTITION BY repo_name ORDER BY n DESC, actor_login)
)
SELECT repo_name, CAST(any_value(events) AS BIGINT) AS events, count(*) AS contributors, min(place) FILTER (WHERE 2 * made >= events) AS bus_factor,
       min(actor_login) FILTER (WHERE place = 1) AS top_contributor, max(n) / any_value(events) AS top_share
FROM placed GROUP BY repo_name

-- Per repository and day, what the events that any feed showed say about it; each event counts once.
WITH pages AS (
    SELECT feed, poll_seq, fetched_at, status, body,
           CASE WHEN status = 200 AND body IS NOT NULL THEN
               CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
           ELSE false END AS readable
    FROM feed_pages
),
arrays AS (
    SELECT feed, poll_seq, fetched_at, json_extract(body, '$[*]') AS l FROM pages WHERE readable
),
elements AS (
    SELECT feed, poll_seq, fetched_at, CAST(i - 1 AS INTEGER) AS pos, e,
           json_type(e, '$.id') AS id_type,
           CASE WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
                     THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
                WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
           END AS id_num
    FROM (SELECT feed, poll_seq, fetched_at, unnest(l) AS e, generate_subscripts(l, 1) AS i FROM arrays)
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY id_num ORDER BY fetched_at, feed, poll_seq, pos) AS nth
    FROM elements
    WHERE json_type(e) = 'OBJECT' AND id_num IS NOT NULL AND json_type(e, '$.type') <> 'NULL' AND json_type(e, '$.created_at') IS NOT NULL
),
fields AS (
    SELECT json_extract_string(e, '$.type') AS type,
           CASE WHEN json_type(e, '$.actor.login') IS NULL THEN 'unknown' ELSE json_extract_string(e, '$.actor.login') END AS actor_login,
           CASE WHEN json_type(e, '$.repo.name') IS NULL THEN 'unknown' ELSE json_extract_string(e, '$.repo.name') END AS repo_name,
           json_extract_string(e, '$.created_at') AS created_at,
           json_extract_string(e, '$.payload.action') AS action,
           CASE WHEN json_type(e, '$.payload.size') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.payload.size') AS BIGINT) ELSE 0 END AS size
    FROM valid WHERE nth = 1
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                   THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS event_time
    FROM fields
)
SELECT repo_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events,
       count(DISTINCT actor_login) AS contributors,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(size) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE type = 'PullRequestEvent' AND action = 'opened') AS pulls_opened,
       count(*) FILTER (WHERE type = 'PullRequestEvent' AND action = 'closed') AS pulls_closed,
       count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
       count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'closed') AS issues_closed,
       count(*) FILTER (WHERE type = 'WatchEvent') AS stars,
       count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
       count(*) FILTER (WHERE type = 'ReleaseEvent') AS releases
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2

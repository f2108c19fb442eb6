-- Opening, first answer by somebody else and closing of every issue and pull request.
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
    SELECT id_num, e, json_extract_string(e, '$.type') AS type,
           CASE WHEN json_type(e, '$.actor.login') IS NULL THEN 'unknown' ELSE json_extract_string(e, '$.actor.login') END AS actor_login,
           CASE WHEN json_type(e, '$.repo.name') IS NULL THEN 'unknown' ELSE json_extract_string(e, '$.repo.name') END AS repo_name,
           json_extract_string(e, '$.created_at') AS created_at
    FROM valid WHERE nth = 1
),
timed AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                       THEN TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
        FROM fields
    ) WHERE event_time IS NOT NULL
),
acts AS (
    SELECT * FROM (
        SELECT repo_name, CAST(json_extract_string(e, '$.payload.number') AS BIGINT) AS number, type, actor_login, event_time, id_num,
               type = 'IssueCommentEvent' AS is_comment, json_extract_string(e, '$.payload.action') AS action
        FROM timed
        WHERE type IN ('IssuesEvent', 'PullRequestEvent', 'IssueCommentEvent') AND repo_name <> 'unknown'
          AND json_type(e, '$.payload.number') IN ('BIGINT', 'UBIGINT')
    ) WHERE is_comment OR action IN ('opened', 'closed', 'reopened')
),
openings AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name, number ORDER BY event_time, id_num) AS nth FROM acts WHERE NOT is_comment AND action = 'opened') WHERE nth = 1
),
endings AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_name, number ORDER BY event_time DESC, id_num DESC) AS nth FROM acts WHERE NOT is_comment) WHERE nth = 1
),
answers AS (
    SELECT a.repo_name, a.number, min(a.event_time) AS first_response_at
    FROM acts a JOIN openings o ON a.repo_name = o.repo_name AND a.number = o.number
    WHERE a.is_comment AND (a.event_time, a.id_num) > (o.event_time, o.id_num) AND a.actor_login IS DISTINCT FROM o.actor_login
    GROUP BY ALL
),
tickets AS (
    SELECT repo_name, number, bool_or(type = 'PullRequestEvent') AS is_pull, count(*) FILTER (WHERE is_comment) AS comments,
           count(*) FILTER (WHERE NOT is_comment AND action = 'reopened') AS reopenings
    FROM acts GROUP BY ALL
)
SELECT t.repo_name, t.number, is_pull, o.event_time AS opened_at, o.actor_login AS opened_by, first_response_at,
       CASE WHEN z.action = 'closed' THEN z.event_time END AS closed_at,
       epoch_us(first_response_at - o.event_time) / 1e6 AS response_seconds,
       CASE WHEN z.action = 'closed' THEN epoch_us(z.event_time - o.event_time) / 1e6 END AS close_seconds,
       comments, reopenings
FROM tickets t LEFT JOIN openings o USING (repo_name, number) LEFT JOIN endings z USING (repo_name, number) LEFT JOIN answers USING (repo_name, number)

-- Every commit that any archived push holds, with its first push and author.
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
entries AS (
    SELECT id_num, event_time, repo_name, actor_login, unnest(l) AS c, generate_subscripts(l, 1) AS i
    FROM (SELECT *, json_extract(e, '$.payload.commits[*]') AS l FROM timed WHERE type = 'PushEvent' AND json_type(e, '$.payload.commits') = 'ARRAY')
),
commits AS (
    SELECT *, json_extract_string(c, '$.sha') AS sha FROM entries
    WHERE json_type(c, '$.sha') = 'VARCHAR' AND json_extract_string(c, '$.sha') <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sha ORDER BY event_time, id_num, i) AS nth FROM commits
),
totals AS (SELECT sha, count(DISTINCT id_num) AS pushes, count(DISTINCT repo_name) AS repos FROM commits GROUP BY sha)
SELECT sha, repo_name, actor_login AS pushed_by, event_time AS first_pushed_at,
       CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN json_extract_string(c, '$.author.name') END AS author_name,
       CASE WHEN json_type(c, '$.author.email') = 'VARCHAR' THEN json_extract_string(c, '$.author.email') END AS author_email,
       CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN json_extract_string(c, '$.message') END AS message,
       pushes, repos
FROM ranked JOIN totals USING (sha) WHERE nth = 1

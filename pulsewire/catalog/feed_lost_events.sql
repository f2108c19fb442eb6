-- Events whose every occurrence in a feed arrived at or below the mark, so they were never ingested.
WITH pages AS (
    SELECT feed, poll_seq, status, body,
           CASE WHEN status = 200 AND body IS NOT NULL THEN
               CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
           ELSE false END AS readable
    FROM feed_pages
),
arrays AS (
    SELECT feed, poll_seq, json_extract(body, '$[*]') AS l FROM pages WHERE readable
),
elements AS (
    SELECT feed, poll_seq, CAST(i - 1 AS INTEGER) AS pos, e,
           json_type(e, '$.id') AS id_type,
           CASE WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
                     THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
                WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
           END AS id_num
    FROM (SELECT feed, poll_seq, unnest(l) AS e, generate_subscripts(l, 1) AS i FROM arrays)
),
page_max AS (
    SELECT feed, poll_seq, max(id_num) AS page_max FROM elements GROUP BY feed, poll_seq
),
marks AS (
    SELECT p.feed, p.poll_seq, p.status, p.readable, m.page_max,
           max(m.page_max) OVER (PARTITION BY p.feed ORDER BY p.poll_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM pages p LEFT JOIN page_max m USING (feed, poll_seq)
),
annotated AS (
    SELECT e.*, m.mark_before,
           coalesce(e.id_num IS NOT NULL AND m.mark_before IS NOT NULL AND e.id_num <= m.mark_before, false) AS seen,
           e.id_num IS NOT NULL AND (m.mark_before IS NULL OR e.id_num > m.mark_before) AS is_new,
           json_type(e) = 'OBJECT' AS is_object,
           json_type(e, '$.type') AS type_type,
           json_type(e, '$.created_at') AS created_type
    FROM elements e JOIN marks m USING (feed, poll_seq)
),
fates AS (
    SELECT *,
           CASE WHEN seen THEN NULL
                WHEN NOT is_object THEN 'not_object'
                WHEN id_type IS NULL OR id_type = 'NULL' THEN 'missing_id'
                WHEN id_num IS NULL THEN 'bad_id'
                WHEN type_type IS NULL THEN 'missing_type'
                WHEN type_type = 'NULL' THEN 'null_type'
                WHEN created_type IS NULL THEN 'missing_created_at' END AS reason,
           is_new AND is_object AND type_type IS NOT NULL AND type_type <> 'NULL' AND created_type IS NOT NULL AS emitted
    FROM annotated
),
per_id AS (
    SELECT feed, id_num, bool_and(seen) AS all_seen,
           arg_min(poll_seq, (poll_seq, pos)) AS first_poll,
           arg_min(mark_before, (poll_seq, pos)) AS mark_then,
           arg_min(json_extract_string(e, '$.type'), (poll_seq, pos)) AS type,
           arg_min(json_extract_string(e, '$.created_at'), (poll_seq, pos)) AS created_at
    FROM fates WHERE id_num IS NOT NULL GROUP BY feed, id_num
)
SELECT feed, id_num, first_poll, mark_then, type, created_at FROM per_id WHERE all_seen

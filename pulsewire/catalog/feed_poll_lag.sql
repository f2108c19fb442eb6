-- Per readable poll with events: the newest event time on the page and how far it trails the fetch.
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
timed AS (
    SELECT feed, poll_seq,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.created_at'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) END AS t
    FROM elements
),
per_page AS (
    SELECT feed, poll_seq, CAST(count(*) AS INTEGER) AS elements, max(t) AS newest FROM timed GROUP BY feed, poll_seq
)
SELECT p.feed, p.poll_seq, f.fetched_at AT TIME ZONE 'UTC' AS fetched_at, p.elements,
       p.newest AT TIME ZONE 'UTC' AS newest_event_at,
       (epoch_us(f.fetched_at) - epoch_us(p.newest)) / 1000000.0 AS lag_seconds
FROM per_page p JOIN feed_pages f USING (feed, poll_seq)

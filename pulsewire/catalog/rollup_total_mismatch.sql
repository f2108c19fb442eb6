-- Windows where the three stored rollups disagree on the total number of events.
WITH tagged AS (
    SELECT window_start, event_count AS t, 0 AS r, 0 AS a FROM type_minutes
    UNION ALL SELECT window_start, 0, event_count, 0 FROM repo_minutes
    UNION ALL SELECT window_start, 0, 0, event_count FROM actor_minutes
),
totals AS (
    SELECT window_start, CAST(sum(t) AS BIGINT) AS type_total, CAST(sum(r) AS BIGINT) AS repo_total,
           CAST(sum(a) AS BIGINT) AS actor_total
    FROM tagged
    GROUP BY window_start
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, type_total, repo_total, actor_total
FROM totals
WHERE NOT (type_total = repo_total AND repo_total = actor_total)

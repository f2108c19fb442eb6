-- Top 10 by total events over the whole stored history of repo_minutes.
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM repo_minutes
),
totals AS (
    SELECT r.repo_name, CAST(sum(r.event_count) AS BIGINT) AS total_events
    FROM repo_minutes r, params p
    WHERE epoch_us(r.window_start) >= p.as_of_us - p.lb * 60000000
    GROUP BY r.repo_name
)
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, repo_name ASC NULLS FIRST) AS INTEGER) AS rank, repo_name, total_events
FROM totals
ORDER BY rank
LIMIT 10

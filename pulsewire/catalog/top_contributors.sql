-- Top 10 by total events over the whole stored history of actor_minutes.
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM actor_minutes
),
totals AS (
    SELECT r.actor_login, CAST(sum(r.event_count) AS BIGINT) AS total_events
    FROM actor_minutes r, params p
    WHERE epoch_us(r.window_start) >= p.as_of_us - p.lb * 60000000
    GROUP BY r.actor_login
)
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, actor_login ASC NULLS FIRST) AS INTEGER) AS rank, actor_login, total_events
FROM totals
ORDER BY rank
LIMIT 10

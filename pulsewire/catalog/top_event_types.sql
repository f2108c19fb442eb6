-- Top 10 by total events over the whole stored history of type_minutes.
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM type_minutes
),
totals AS (
    SELECT r.event_type, CAST(sum(r.event_count) AS BIGINT) AS total_events
    FROM type_minutes r, params p
    WHERE epoch_us(r.window_start) >= p.as_of_us - p.lb * 60000000
    GROUP BY r.event_type
)
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, event_type ASC NULLS FIRST) AS INTEGER) AS rank, event_type, total_events
FROM totals
ORDER BY rank
LIMIT 10

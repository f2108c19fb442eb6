-- Stored per-minute counts by type over the whole history, oldest first, numbered.
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM type_minutes
)
SELECT CAST(row_number() OVER (ORDER BY t.window_start, t.event_type ASC NULLS FIRST, t.event_count) AS BIGINT) AS seq,
       t.window_start AT TIME ZONE 'UTC' AS window_start, t.event_type, t.event_count
FROM type_minutes t, params p
WHERE epoch_us(t.window_start) >= p.as_of_us - p.lb * 60000000

-- Trending repositories over the whole stored history: as_of is the latest
-- window end, the lookback reaches the earliest window start (whole minutes).
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM repo_minutes
),
counted AS (
    SELECT r.repo_name, epoch_us(r.window_start) AS ws, r.event_count, p.as_of_us, p.lb
    FROM repo_minutes r, params p
    WHERE epoch_us(r.window_start) >= p.as_of_us - p.lb * 60000000
),
halves AS (
    SELECT repo_name,
           CAST(sum(CASE WHEN ws >= as_of_us - lb * 30000000 THEN event_count ELSE 0 END) AS BIGINT) AS recent_events,
           CAST(sum(CASE WHEN ws < as_of_us - lb * 30000000 THEN event_count ELSE 0 END) AS BIGINT) AS prior_events
    FROM counted
    GROUP BY repo_name
)
SELECT CAST(row_number() OVER (ORDER BY prior_events > 0, recent_events - prior_events DESC, repo_name ASC NULLS FIRST) AS INTEGER) AS rank,
       repo_name, recent_events, prior_events,
       CASE WHEN prior_events = 0 THEN 'new'
            ELSE printf('%+.1f%%', (recent_events - prior_events)::DOUBLE / prior_events * 100) END AS change
FROM halves
WHERE recent_events > 0
ORDER BY rank
LIMIT 10

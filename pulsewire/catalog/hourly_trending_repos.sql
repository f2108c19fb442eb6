-- Trending repositories at every hour boundary from the first stored window's hour to the hour
-- after the last, each seeing only rows before it, with a 30-minute lookback.
WITH bounds AS (
    SELECT (min(epoch_us(window_start)) // 3600000000) * 3600000000 AS t0,
           (max(epoch_us(window_start)) // 3600000000) * 3600000000 + 3600000000 AS t1
    FROM repo_minutes
),
hours AS (SELECT unnest(range(t0, t1 + 1, 3600000000)) AS as_of_us FROM bounds),
tagged AS (
    SELECT h.as_of_us, r.repo_name, epoch_us(r.window_start) AS ws, r.event_count
    FROM repo_minutes r JOIN hours h
      ON epoch_us(r.window_start) < h.as_of_us AND epoch_us(r.window_start) >= h.as_of_us - 1800000000
),
halves AS (
    SELECT as_of_us, repo_name,
           CAST(sum(CASE WHEN ws >= as_of_us - 900000000 THEN event_count ELSE 0 END) AS BIGINT) AS recent_events,
           CAST(sum(CASE WHEN ws < as_of_us - 900000000 THEN event_count ELSE 0 END) AS BIGINT) AS prior_events
    FROM tagged GROUP BY as_of_us, repo_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of_us ORDER BY prior_events > 0, recent_events - prior_events DESC, repo_name ASC NULLS FIRST) AS rn
    FROM halves WHERE recent_events > 0
)
SELECT make_timestamp(as_of_us) AS as_of, CAST(rn AS INTEGER) AS rank, repo_name, recent_events, prior_events,
       CASE WHEN prior_events = 0 THEN 'new'
            ELSE printf('%+.1f%%', (recent_events - prior_events)::DOUBLE / prior_events * 100) END AS change
FROM ranked WHERE rn <= 10

-- Trending repositories for every lookback from 5 to 120 minutes in steps of 5, as of the latest window end.
WITH params AS (SELECT max(epoch_us(window_end)) AS as_of_us FROM repo_minutes),
lookbacks AS (SELECT CAST(unnest(range(5, 121, 5)) AS BIGINT) AS lb),
tagged AS (
    SELECT l.lb, r.repo_name, epoch_us(r.window_start) AS ws, r.event_count, p.as_of_us
    FROM repo_minutes r, params p, lookbacks l
    WHERE epoch_us(r.window_start) >= p.as_of_us - l.lb * 60000000
),
halves AS (
    SELECT lb, repo_name,
           CAST(sum(CASE WHEN ws >= as_of_us - lb * 30000000 THEN event_count ELSE 0 END) AS BIGINT) AS recent_events,
           CAST(sum(CASE WHEN ws < as_of_us - lb * 30000000 THEN event_count ELSE 0 END) AS BIGINT) AS prior_events
    FROM tagged GROUP BY lb, repo_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lb ORDER BY prior_events > 0, recent_events - prior_events DESC, repo_name ASC NULLS FIRST) AS rn
    FROM halves WHERE recent_events > 0
)
SELECT CAST(lb AS INTEGER) AS lookback_minutes, CAST(rn AS INTEGER) AS rank, repo_name, recent_events, prior_events,
       CASE WHEN prior_events = 0 THEN 'new'
            ELSE printf('%+.1f%%', (recent_events - prior_events)::DOUBLE / prior_events * 100) END AS change
FROM ranked WHERE rn <= 10

-- The stored rollups after rows older than 120 minutes, by full hours, have moved into hourly tables.
WITH minutes AS (
    SELECT 'type' AS kind, window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, event_type AS name, event_count FROM type_minutes
    UNION ALL
    SELECT 'repo', window_start AT TIME ZONE 'UTC', window_end AT TIME ZONE 'UTC', repo_name, event_count FROM repo_minutes
    UNION ALL
    SELECT 'actor', window_start AT TIME ZONE 'UTC', window_end AT TIME ZONE 'UTC', actor_login, event_count FROM actor_minutes
),
cut AS (SELECT date_trunc('hour', max(window_end) - INTERVAL 120 MINUTE) AS cutoff FROM minutes)
SELECT kind || '_minutes' AS table_name, window_start, window_end, name, event_count FROM minutes, cut WHERE window_start >= cutoff
UNION ALL
SELECT kind || '_hours', date_trunc('hour', window_start), date_trunc('hour', window_start) + INTERVAL 1 HOUR, name, CAST(sum(event_count) AS BIGINT)
FROM minutes, cut WHERE window_start < cutoff GROUP BY ALL

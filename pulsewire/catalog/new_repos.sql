-- Newest registry stamps over the whole registry history.
WITH params AS (
    SELECT max(epoch_us(first_seen_at)) AS as_of_us,
           greatest(1, (max(epoch_us(first_seen_at)) - min(epoch_us(first_seen_at)) + 59999999) // 60000000) AS lb
    FROM repo_registry
)
SELECT CAST(row_number() OVER (ORDER BY r.first_seen_at DESC, r.repo_name ASC NULLS FIRST) AS INTEGER) AS rank,
       r.repo_name, r.first_seen_at AT TIME ZONE 'UTC' AS first_seen_at
FROM repo_registry r, params p
WHERE epoch_us(r.first_seen_at) >= p.as_of_us - p.lb * 60000000
ORDER BY rank
LIMIT 10

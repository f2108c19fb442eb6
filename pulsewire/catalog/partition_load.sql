-- Message count, bytes and arrival range per topic partition and key.
WITH per_key AS (
    SELECT "partition", CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
           CAST(count(*) AS BIGINT) AS messages,
           CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
           CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
           min("timestamp") AT TIME ZONE 'UTC' AS first_arrival,
           max("timestamp") AT TIME ZONE 'UTC' AS last_arrival
    FROM wire_messages
    GROUP BY 1, 2
)
SELECT *, messages / sum(messages) OVER (PARTITION BY "partition") AS share
FROM per_key

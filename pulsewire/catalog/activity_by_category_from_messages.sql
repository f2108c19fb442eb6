-- Events per activity category from a per-minute type rollup of all messages, over its whole history.
WITH raw AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM wire_messages
),
obj AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
    FROM raw
),
fields AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.actor_login') AS actor_login,
           json_extract_string(j, '$.repo_name') AS repo_name,
           json_extract_string(j, '$.created_at') AS created_at
    FROM obj
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS event_time
    FROM fields
),
totals AS (
    SELECT CASE
        WHEN type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', 'CreateEvent', 'DeleteEvent') THEN 'Code Activity'
        WHEN type IN ('IssuesEvent', 'IssueCommentEvent', 'CommitCommentEvent', 'DiscussionEvent', 'DiscussionCommentEvent') THEN 'Discussion'
        WHEN type IN ('WatchEvent', 'ForkEvent', 'MemberEvent', 'PublicEvent', 'SponsorshipEvent') THEN 'Social / Attention'
        ELSE 'Other' END AS category,
        CAST(count(*) AS BIGINT) AS total_events
    FROM parsed WHERE event_time IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, category ASC) AS INTEGER) AS rank, category, total_events
FROM totals
ORDER BY rank

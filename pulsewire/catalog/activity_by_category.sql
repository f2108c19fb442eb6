-- Stored events per activity category over the whole history, largest first.
WITH params AS (
    SELECT max(epoch_us(window_end)) AS as_of_us,
           greatest(1, (max(epoch_us(window_end)) - min(epoch_us(window_start)) + 59999999) // 60000000) AS lb
    FROM type_minutes
),
typed AS (
    SELECT t.event_type, t.event_count
    FROM type_minutes t, params p
    WHERE epoch_us(t.window_start) >= p.as_of_us - p.lb * 60000000
),
totals AS (
    SELECT CASE
        WHEN event_type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', 'CreateEvent', 'DeleteEvent') THEN 'Code Activity'
        WHEN event_type IN ('IssuesEvent', 'IssueCommentEvent', 'CommitCommentEvent', 'DiscussionEvent', 'DiscussionCommentEvent') THEN 'Discussion'
        WHEN event_type IN ('WatchEvent', 'ForkEvent', 'MemberEvent', 'PublicEvent', 'SponsorshipEvent') THEN 'Social / Attention'
        ELSE 'Other' END AS category, CAST(sum(event_count) AS BIGINT) AS total_events
    FROM typed
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, category ASC) AS INTEGER) AS rank, category, total_events
FROM totals
ORDER BY rank

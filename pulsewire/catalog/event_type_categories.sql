-- Every stored event type with its activity category.
SELECT event_type, CASE
        WHEN event_type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent', 'CreateEvent', 'DeleteEvent') THEN 'Code Activity'
        WHEN event_type IN ('IssuesEvent', 'IssueCommentEvent', 'CommitCommentEvent', 'DiscussionEvent', 'DiscussionCommentEvent') THEN 'Discussion'
        WHEN event_type IN ('WatchEvent', 'ForkEvent', 'MemberEvent', 'PublicEvent', 'SponsorshipEvent') THEN 'Social / Attention'
        ELSE 'Other' END AS category
FROM (SELECT DISTINCT event_type FROM type_minutes)

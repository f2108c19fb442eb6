"""Defaults that change results, in one place.

Every function that uses one of these takes it as a keyword argument, so the
defaults here only matter when a caller does not say otherwise.
"""

# Length of the tumbling event-time windows of the stored rollups.
WINDOW = "1 minute"
WINDOW_SECONDS = 60

# Event-time watermark delay of the streaming rollups.
WATERMARK = "2 minutes"
WATERMARK_SECONDS = 120

# Processing-time trigger of the streaming rollups.
TRIGGER = "30 seconds"

# Trailing range of the dashboard queries, in minutes; null or 0 means this.
LOOKBACK_MINUTES = 30

# Lookbacks the dashboard offers: 5 to 120 minutes in steps of 5.
DASHBOARD_LOOKBACKS = tuple(range(5, 121, 5))

# Number of rows kept by the ranked dashboard queries.
TOP_K = 10

# Relative standard error of the approximate distinct-repository counts.
DISTINCT_RSD = 0.05

# Name given to an actor or repository when the feed event has no such object.
UNKNOWN = "unknown"

# Topic the wire messages are published to.
TOPIC = "activity-events"

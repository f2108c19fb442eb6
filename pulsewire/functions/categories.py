"""Event type to activity category.

The mapping is exact and case-sensitive; any other type, null included, is
``Other``.  It is a map literal, so the lookup stays inside generated code and
needs no join.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"

# Activity categories and the event types that belong to each.
CATEGORIES = {
    "Code Activity": [
        "PushEvent", "PullRequestEvent", "PullRequestReviewEvent",
        "PullRequestReviewCommentEvent", "CreateEvent", "DeleteEvent",
    ],
    "Discussion": [
        "IssuesEvent", "IssueCommentEvent", "CommitCommentEvent",
        "DiscussionEvent", "DiscussionCommentEvent",
    ],
    "Social / Attention": [
        "WatchEvent", "ForkEvent", "MemberEvent", "PublicEvent", "SponsorshipEvent",
    ],
}

TYPE_TO_CATEGORY = {t: c for c, types in CATEGORIES.items() for t in types}


def category_map() -> Column:
    """The type-to-category mapping as a ``MAP<STRING, STRING>`` literal."""
    pairs = itertools.chain.from_iterable((F.lit(t), F.lit(c)) for t, c in TYPE_TO_CATEGORY.items())
    return F.create_map(*pairs)


def categorize(event_type: Column) -> Column:
    """Category of an event type; unmapped and null types are ``Other``."""
    return F.coalesce(F.try_element_at(category_map(), event_type), F.lit(OTHER))

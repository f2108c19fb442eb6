"""Fixed schemas of every table the library reads or writes.

Explicit schemas keep scans cheap (no inference pass), make an absent table read
as an empty one, and pin column types so batch and streaming plans line up.
"""

from pyspark.sql import types as T

# A landed message of the event topic, as a message source delivers it.
WIRE_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The five string fields carried in a message value.
WIRE_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
])
WIRE_FIELDS = [f.name for f in WIRE_EVENT.fields]

# One poll of the public activity feed.
FEED_PAGES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TYPE_MINUTES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("distinct_repo_count", T.LongType()),
])

REPO_MINUTES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

ACTOR_MINUTES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

REPO_REGISTRY = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("first_seen_at", T.TimestampType()),
])

# Rollup tables by name: schema and the name of their key column.
ROLLUPS = {
    "type_minutes": (TYPE_MINUTES, "event_type"),
    "repo_minutes": (REPO_MINUTES, "repo_name"),
    "actor_minutes": (ACTOR_MINUTES, "actor_login"),
}

# Hourly tables that take the old rows of each rollup: the same key, without distinct counts,
# which cannot be added up.
HOURLY = {
    "type_minutes": "type_hours",
    "repo_minutes": "repo_hours",
    "actor_minutes": "actor_hours",
}

TABLES = {
    "wire_messages": WIRE_MESSAGES,
    "feed_pages": FEED_PAGES,
    "type_minutes": TYPE_MINUTES,
    "repo_minutes": REPO_MINUTES,
    "actor_minutes": ACTOR_MINUTES,
    "repo_registry": REPO_REGISTRY,
    **{HOURLY[name]: T.StructType([f for f in schema if f.name != "distinct_repo_count"]) for name, (schema, _) in ROLLUPS.items()},
}

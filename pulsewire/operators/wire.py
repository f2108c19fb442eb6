"""Wire messages: decoding, quarantine and topic-level diagnostics.

A message value is UTF-8 JSON with five string fields.  Decoding never fails:
a null value, bad JSON or a value that is not an object gives five null fields,
and an event time that is not an ISO-8601 instant gives a null ``event_time``.
Messages with no event time join no window; they are set aside by
:func:`quarantine_messages` with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire import config, schemas
from pulsewire.functions.scan import max_before
from pulsewire.functions.times import floor_time, parse_event_time, seconds_between, seconds_of

_EVENTS = T.ArrayType(schemas.WIRE_EVENT)
#: The object put behind a message, which shows where the message ended.
_END = "end of message"
#: Any run of strings and other characters, then a number that ends where JSON lets it end.
_NUMBER = (
    r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![0-9A-Za-z.+-])"
)


def decode_value(value: Column) -> Column:
    """The five wire fields of a message value as a struct of strings.

    JSON numbers become their text as written; missing keys and JSON nulls give null; a
    value that is null, invalid or not an object gives a null struct.

    Spark's parser stops after the first JSON value of a text.  Within an array that ends
    with a known object, a value followed by other text is invalid or gives other elements.
    """
    text = value.cast("string")
    # The parser would rewrite numbers, so messages that have any get them as strings.
    text = F.when(text.rlike(r'"\s*:\s*[-0-9]'), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)
    listed = F.concat(F.lit("["), text, F.lit(f',{{"id":"{_END}"}}]'))
    found = F.from_json(listed, _EVENTS, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The array is named once, so that the text is parsed once.
    whole = F.filter(F.array(found), lambda events: (F.size(events) == 2) & (F.get(events, F.lit(1))["id"] == _END))
    return F.get(F.flatten(whole), F.lit(0))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode every message: ``keep`` columns, the five wire fields and ``event_time``.

    One row per message, repeats kept.  Works on batch and streaming input.
    """
    decoded = messages.select(*keep, decode_value(F.col("value")).alias("__event"))
    return decoded.select(
        *keep,
        *[F.col(f"__event.{name}").alias(name) for name in schemas.WIRE_FIELDS],
    ).withColumn("event_time", parse_event_time(F.col("created_at")))


def value_text(value: Column) -> Column:
    """A message value as UTF-8 text with invalid bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


def parse_with_reason(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """:func:`parse_messages` plus ``reason`` (why the message joins no window, else null)
    and ``value_text`` (set only for such messages), from a single JSON pass.

    Reasons: ``null_value`` (no value), ``bad_json`` (not a valid JSON object),
    ``no_time`` (``created_at`` null or missing) and ``bad_time`` (``created_at``
    present but not an instant).  A null type, actor or repository is not a
    reason: such rows form their own groups downstream.
    """
    checked = messages.select(*keep, "value", decode_value(F.col("value")).alias("__e"))
    fields = [F.col(f"__e.{name}").alias(name) for name in schemas.WIRE_FIELDS]
    event_time = parse_event_time(F.col("__e.created_at"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("__e").isNull(), F.lit("bad_json"))
        .when(F.col("__e.created_at").isNull(), F.lit("no_time"))
        .when(event_time.isNull(), F.lit("bad_time"))
    )
    return checked.select(
        *keep, *fields, event_time.alias("event_time"), reason.alias("reason"),
        F.when(reason.isNotNull(), value_text(F.col("value"))).alias("value_text"),
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that can join no time window, with the reason and the value as text.

    See :func:`parse_with_reason` for the reasons.  Everything else flows on to
    the rollups.
    """
    return parse_with_reason(messages).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "reason", "value_text"
    )


def invalid_events(messages: DataFrame) -> DataFrame:
    """Messages that are no event of their own, with the reason: those of
    :func:`quarantine_messages`, and ``no_id`` and ``no_type``."""
    reason = F.coalesce("reason", F.when(F.col("id").isNull(), F.lit("no_id")).when(F.col("type").isNull(), F.lit("no_type")))
    text = F.coalesce("value_text", F.to_json(F.struct(*schemas.WIRE_FIELDS), {"ignoreNullFields": "false"}))
    judged = parse_with_reason(messages).select("partition", "offset", "timestamp", reason.alias("reason"), text.alias("value_text"))
    return judged.where(F.col("reason").isNotNull())


def clean_events(messages: DataFrame) -> DataFrame:
    """Each event once, from its first valid message, with the number of its ``copies``.

    A message is valid with an id, a type and an event time.  Ids are compared as text.
    Later copies count but change nothing else, even if their fields differ.
    """
    valid = parse_messages(messages).where("id is not null and type is not null and event_time is not null")
    fields = F.struct("type", "actor_login", "repo_name", "event_time", F.col("timestamp").alias("first_arrival"))
    first = valid.groupBy("id").agg(
        F.min_by(fields, F.struct("timestamp", "partition", "offset")).alias("e"), F.count(F.lit(1)).alias("copies"))
    return first.select("id", "e.*", "copies")


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message values delivered more than once, with copy counts and arrival spread.

    Values are compared byte for byte.  To keep the shuffle small, only an 8-byte
    hash of each value is shuffled first; the exact grouping then runs over the
    messages whose hash occurs more than once, a small share of the topic.
    """
    present = messages.where(F.col("value").isNotNull()).select(
        "value", "timestamp", F.xxhash64("value").alias("__h")
    )
    repeated_hashes = present.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__h")
    candidates = present.join(repeated_hashes, "__h", "left_semi")
    groups = (
        candidates.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )
    return groups.select(
        value_text(F.col("value")).alias("value_text"),
        decode_value(F.col("value")).getField("id").alias("id"),
        "copies",
        "first_arrival",
        "last_arrival",
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Message count, value bytes and arrival range per topic partition and key.

    Keys are event types, so this exposes how keying by type skews partitions.
    ``share`` is the key's fraction of its partition's messages.
    """
    per_key = messages.groupBy("partition", F.col("key").cast("string").alias("key_text")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    whole_partition = Window.partitionBy("partition")
    return per_key.withColumn(
        "share", F.col("messages") / F.sum("messages").over(whole_partition)
    )


def event_lateness(
    messages: DataFrame,
    *,
    delay=config.WATERMARK,
    window=config.WINDOW,
    blocks: int | None = None,
    rows_per_block: int = 2_000_000,
) -> DataFrame:
    """Each message's lateness against the watermark implied by arrival order.

    Messages are ordered by ``(timestamp, partition, offset)``.  ``max_before`` is
    the largest event time among earlier messages; the watermark trails it by
    ``delay``.  ``late`` marks rows whose window ends at or before the watermark,
    which a streaming rollup with that watermark would drop.

    The running maximum is blockwise over ``blocks`` contiguous slices of the
    arrival order (default: about ``rows_per_block`` messages per slice, at least
    the session's shuffle partitions).  The slices come
    from a range shuffle on the unique arrival key, which samples the data, so
    they stay balanced even when a burst puts many messages at nearly the same
    arrival time.  The sliced rows (four narrow columns) are checkpointed so
    every later step sees the same slices.
    """
    delay_s = seconds_of(delay)
    length_s = seconds_of(window)
    order = ["timestamp", "partition", "offset"]
    parsed = parse_messages(messages).select("partition", "offset", "timestamp", "event_time")
    if blocks is None:
        # Enough slices that each stays near ``rows_per_block`` rows, never fewer
        # than the shuffle partitions; counting reads only file footers.
        floor_n = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = max(floor_n, -(-messages.count() // rows_per_block))
    n = int(blocks)
    sliced = (
        parsed.repartitionByRange(n, *order)
        .withColumn("__slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    scanned = max_before(sliced, value="event_time", order=order, block=F.col("__slice")).where(
        F.col("event_time").isNotNull()
    )
    window_start = floor_time(F.col("event_time"), length_s)
    watermark = F.col("max_before") - F.make_dt_interval(secs=F.lit(delay_s))
    window_end = window_start + F.make_dt_interval(secs=F.lit(length_s))
    lag = F.when(
        F.col("max_before").isNull(), F.lit(0.0)
    ).otherwise(F.greatest(F.lit(0.0), seconds_between(F.col("max_before"), F.col("event_time"))))
    return scanned.select(
        "partition",
        "offset",
        "event_time",
        window_start.alias("window_start"),
        lag.alias("lag_seconds"),
        F.coalesce(watermark.isNotNull() & (window_end <= watermark), F.lit(False)).alias("late"),
    )


def ingest_delay_percentiles(messages: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Per hour of event time: message count and delay percentiles to broker arrival.

    ``percentile_approx`` merges per-task sketches, so a busy hour never lands
    whole in one task; with ``accuracy`` 10,000 the rank error is 0.01% of the
    hour's messages.
    """
    parsed = parse_messages(messages, keep=("timestamp",)).where(F.col("event_time").isNotNull())
    delays = parsed.select(
        floor_time(F.col("event_time"), 3600).alias("hour"),
        seconds_between(F.col("timestamp"), F.col("event_time")).alias("delay_s"),
    )
    agg = delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("__p"),
        F.max("delay_s").alias("max_s"),
    )
    return agg.select(
        "hour",
        "messages",
        F.col("__p")[0].alias("p50_s"),
        F.col("__p")[1].alias("p90_s"),
        F.col("__p")[2].alias("p99_s"),
        "max_s",
    )

"""From polled activity-feed pages to wire messages.

A feed is polled once a minute; each readable page (HTTP 200 with a JSON array
body) holds up to a hundred events, newest first, and consecutive pages overlap.
Ingestion keeps an id *mark* per feed, the largest numeric id seen on earlier
polls, and drops every event at or below it.  The mark only moves after a whole
page, so repeats within one page survive, and an unseen event whose id is below
the mark is lost (:func:`lost_events` lists those).

Steps, each a DataFrame function:

* :func:`explode_pages` – one row per array element with its position.
* :func:`page_marks`    – the mark before each poll, by a blockwise running max.
* :func:`annotate`      – per element: mark, new or seen, reject reason.
* :func:`flatten`       – the five wire fields of accepted events.
* :func:`with_emit_seq` – publishing order: page order reversed.
* :func:`encode`        – message key and JSON value.

Event bodies are held as ``VARIANT`` values, which keep absent keys apart from
JSON nulls and expose each value's JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire import config, schemas
from pulsewire.functions import variants as V
from pulsewire.functions.scan import max_before
from pulsewire.functions.times import parse_event_time, seconds_between

# Reasons an event is rejected, in the order they are tested.
REJECT_REASONS = ["not_object", "missing_id", "bad_id", "missing_type", "null_type", "missing_created_at"]


# Fractions and exponents among the values that become text; a variant would rewrite them.
_WRITTEN_NUMBER = r'(?<!\\)"(id|type|created_at|login|name)"(\s*:\s*)(-?[0-9]+(?:\.[0-9]+|(?=[eE]))(?:[eE][+-]?[0-9]+)?)'


def page_array(body) -> F.Column:
    """The page body as an array of variants; null when not a JSON array.

    The JSON parser stops after the first value of a text.  With an end mark behind the
    body, a body followed by other text is invalid or gives more values.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end of page"]')))
    whole = F.filter(F.array(marked), lambda v: (F.try_variant_get(v, "$[1]", "string") == "end of page") & F.try_variant_get(v, "$[2]", "variant").isNull())
    return F.get(F.transform(whole, lambda v: F.try_variant_get(v, "$[0]", "array<variant>")), F.lit(0))


def explode_pages(pages: DataFrame, keep: tuple[str, ...] = ("feed", "poll_seq")) -> DataFrame:
    """The page's ``keep`` columns, ``pos`` and ``event`` for every element of every readable page.

    Position 0 is the newest event.  Unreadable pages (another status, a null or
    truncated body, not an array) and empty arrays give no rows; elements
    repeated in a page give separate rows.  ``spelled`` is the event with its numbers
    as text, where text would otherwise lose how they were written, and else null.
    """
    readable = pages.where(F.col("status") == 200).select(*keep, page_array(F.col("body")).alias("__arr"), _spelled_array().alias("__spelled"))
    return _with_spelling(readable.select(*keep, "__spelled", F.posexplode("__arr").alias("pos", "event")))


def _spelled_array() -> F.Column:
    body = F.col("body")
    return F.when(body.rlike(_WRITTEN_NUMBER), page_array(F.regexp_replace(body, _WRITTEN_NUMBER, '"$1"$2"$3"')))


def _with_spelling(exploded: DataFrame) -> DataFrame:
    return exploded.withColumn("spelled", F.get("__spelled", F.col("pos"))).drop("__spelled").withColumn("id_num", V.id_number(F.col("event")))


def read_pages(pages: DataFrame) -> DataFrame:
    """All that ingestion needs of the pages, from one parse of each body.

    One row per element of a readable page, as :func:`element_fields` gives it, and one row
    without ``pos`` for every other page.  ``unreadable`` says why a page could not be read.
    """
    keep = ("feed", "poll_seq", "fetched_at", "status")
    # A page without a status is judged by its body, but its elements are not taken.
    body = F.when(F.coalesce(F.col("status") == 200, F.lit(True)), F.col("body"))
    parsed = pages.select(
        *keep, F.col("body").isNull().alias("__empty"), page_array(body).alias("__arr"),
        F.when(F.col("status") == 200, _spelled_array()).alias("__spelled"))
    reason = _unreadable_reason(F.col("__empty"), F.col("__arr"))
    exploded = parsed.select(
        *keep, reason.alias("unreadable"), "__spelled",
        F.posexplode_outer(F.when(F.col("status") == 200, F.col("__arr"))).alias("pos", "event"))
    return element_fields(_with_spelling(exploded), keep=("fetched_at", "status", "unreadable"))


def explode_feed_pages(pages: DataFrame) -> DataFrame:
    """Elements of readable pages with position, id text, numeric id and raw JSON text."""
    return explode_pages(pages).select(
        "feed",
        "poll_seq",
        "pos",
        V.as_text(F.coalesce("spelled", "event"), "$.id").alias("id_text"),
        "id_num",
        F.to_json(F.col("event")).alias("raw"),
    )


def page_marks(
    pages: DataFrame,
    elements: DataFrame | None = None,
    seed: DataFrame | None = None,
    block_polls: int = 1024,
) -> DataFrame:
    """Per poll: ``status``, ``elements`` (null when none), ``page_max`` (largest id
    on the page), ``mark_before`` and ``mark_after``.

    ``mark_before`` is the largest id over the feed's readable pages with a smaller
    ``poll_seq``, null if none.  ``seed`` (``feed, seed_mark``) carries a mark
    persisted by an earlier run; it counts as an earlier poll.  Unreadable pages
    count toward nothing but still get a row.  The running maximum is blockwise
    over ``block_polls`` consecutive polls, so a long-lived feed is never scanned
    in one task.
    """
    elements = elements if elements is not None else explode_pages(pages)
    page_max = elements.groupBy("feed", "poll_seq").agg(
        F.max("id_num").alias("page_max"), F.count(F.lit(1)).cast("int").alias("elements")
    )
    polls = pages.select("feed", "poll_seq", "status").join(page_max, ["feed", "poll_seq"], "left")
    marks = max_before(
        polls,
        value="page_max",
        order=["poll_seq"],
        block=F.floor(F.col("poll_seq") / F.lit(int(block_polls))),
        group=["feed"],
        out="mark_before",
    )
    if seed is not None:
        marks = marks.join(seed.select("feed", "seed_mark"), "feed", "left").withColumn(
            "mark_before", F.greatest("mark_before", "seed_mark")
        ).drop("seed_mark")
    return marks.withColumn("mark_after", F.greatest("mark_before", "page_max"))


def reject_reason(event) -> F.Column:
    """First reason that applies to a raw event, or null when it is accepted."""
    return (
        F.when(~V.is_object(event), F.lit("not_object"))
        .when(~V.is_present(event, "$.id") | V.is_json_null(event, "$.id"), F.lit("missing_id"))
        .when(V.id_number(event).isNull(), F.lit("bad_id"))
        .when(~V.is_present(event, "$.type"), F.lit("missing_type"))
        .when(V.is_json_null(event, "$.type"), F.lit("null_type"))
        .when(~V.is_present(event, "$.created_at"), F.lit("missing_created_at"))
    )


def element_fields(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Everything later steps need from each raw event, taken before any shuffle.

    The raw event body (often kilobytes of payload) is reduced to the reject
    reason an unseen event would get, the five wire fields as text, and the raw
    JSON only for events that would be rejected.  Joining these few short columns with the marks moves far less
    data than joining the bodies.
    """
    pre_reason = reject_reason(F.col("event"))
    return elements.select(
        "feed",
        "poll_seq",
        "pos",
        *keep,
        "id_num",
        pre_reason.alias("__reason"),
        *wire_fields(),
        F.when(pre_reason.isNotNull(), F.to_json("event")).alias("__raw"),
    )


def wire_fields() -> list[F.Column]:
    """The five wire fields of exploded events as text; see :func:`flatten` for the names."""
    e = F.coalesce("spelled", "event")
    return [
        V.as_plain_text(e, "$.id").alias("id"),
        V.as_plain_text(e, "$.type").alias("type"),
        V.nested_name(e, "actor", "login", config.UNKNOWN).alias("actor_login"),
        V.nested_name(e, "repo", "name", config.UNKNOWN).alias("repo_name"),
        V.as_plain_text(e, "$.created_at").alias("created_at"),
    ]


def annotate(pages: DataFrame, seed: DataFrame | None = None, block_polls: int = 1024) -> DataFrame:
    """Every element of every readable page with its mark and fate.

    Columns: ``feed, poll_seq, pos, id_num, mark_before``; the five wire fields as
    text (``actor_login`` and ``repo_name`` flattened, see :func:`flatten`);
    ``seen`` (id at or below the mark), ``validated`` (not seen), ``reason``
    (reject reason of a validated event), ``accepted`` (validated without a
    reason: what ingestion publishes) and ``is_new`` (a numeric id above the mark, or
    any when there is no mark yet).
    """
    elements = explode_pages(pages)
    return annotate_with(elements, page_marks(pages, elements, seed, block_polls))


def annotate_with(elements: DataFrame, marks: DataFrame) -> DataFrame:
    """:func:`annotate` for elements whose page marks are already computed."""
    return judge(element_fields(elements), marks)


def judge(fields: DataFrame, marks: DataFrame) -> DataFrame:
    """The fate of elements, given their :func:`element_fields` and the marks of their pages."""
    joined = fields.join(marks.select("feed", "poll_seq", "mark_before"), ["feed", "poll_seq"], "left")
    seen = F.coalesce(F.col("id_num").isNotNull() & F.col("mark_before").isNotNull() & (F.col("id_num") <= F.col("mark_before")), F.lit(False))
    is_new = F.col("id_num").isNotNull() & (F.col("mark_before").isNull() | (F.col("id_num") > F.col("mark_before")))
    return (
        joined.withColumn("seen", seen)
        .withColumn("validated", ~F.col("seen"))
        .withColumn("reason", F.when(F.col("validated"), F.col("__reason")))
        .withColumn("accepted", F.col("validated") & F.col("reason").isNull())
        .withColumn("is_new", is_new)
    )


def new_events_by_id(pages: DataFrame) -> DataFrame:
    """Elements whose numeric id exceeds the mark of earlier polls (all that have one when there is no mark)."""
    return annotate(pages).where(F.col("is_new")).select("feed", "poll_seq", "pos", "id_num", "mark_before")


def validate_raw_events(pages: DataFrame) -> DataFrame:
    """Every element not already seen, accepted or rejected with a reason."""
    annotated = annotate(pages).where(F.col("validated"))
    return annotated.select("feed", "poll_seq", "pos", F.col("reason").isNull().alias("accepted"), "reason")


def flatten(annotated: DataFrame) -> DataFrame:
    """The wire fields of accepted events, plus ``feed, poll_seq, pos``.

    ``actor_login`` is ``actor.login`` when ``actor`` is an object holding
    ``login`` (a JSON null stays null), otherwise ``unknown``; ``repo_name``
    likewise from ``repo.name``.  Strings are kept byte for byte.
    """
    return annotated.where(F.col("accepted")).select("feed", "poll_seq", "pos", *schemas.WIRE_FIELDS)


def flatten_raw_events(pages: DataFrame) -> DataFrame:
    return flatten(annotate(pages))


def with_emit_seq(flat: DataFrame) -> DataFrame:
    """Number each poll's events 1, 2, ... oldest first, by reversing page order.

    A page holds at most about a hundred events, so each numbering window is small.
    """
    w = Window.partitionBy("feed", "poll_seq").orderBy(F.col("pos").desc())
    return flat.withColumn("emit_seq", F.row_number().over(w).cast("int"))


def replay_order(pages: DataFrame) -> DataFrame:
    return with_emit_seq(flatten(annotate(pages))).select("feed", "poll_seq", "pos", "emit_seq", "id")


def encode(flat: DataFrame) -> DataFrame:
    """Add the message ``key`` (type as UTF-8) and ``value`` (JSON of the five fields, nulls written)."""
    fields = F.struct(*[F.col(name) for name in schemas.WIRE_FIELDS])
    value = F.to_json(fields, {"ignoreNullFields": "false"})
    return flat.withColumn("key", F.col("type").cast("binary")).withColumn("value", value.cast("binary"))


def encode_wire_messages(pages: DataFrame) -> DataFrame:
    return encode(flatten(annotate(pages))).select("feed", "poll_seq", "pos", "key", "value")


MESSAGE_COLUMNS = ["feed", "poll_seq", "emit_seq", *schemas.WIRE_FIELDS, "key", "value"]


def ingest_messages(annotated: DataFrame) -> DataFrame:
    """Wire messages of annotated elements, in publishing order columns."""
    return encode(with_emit_seq(flatten(annotated))).select(*MESSAGE_COLUMNS)


def rejected_events(annotated: DataFrame) -> DataFrame:
    """Validated events that were rejected, with the reason and raw JSON, for quarantine."""
    return annotated.where(F.col("reason").isNotNull()).select(
        "feed", "poll_seq", "pos", "reason", F.col("__raw").alias("raw")
    )


def _unreadable_reason(empty: F.Column, array: F.Column) -> F.Column:
    return (
        F.when(F.col("status") != 200, F.concat(F.lit("status_"), F.col("status").cast("string")))
        .when(empty, F.lit("null_body"))
        .when(array.isNull(), F.lit("not_json_array"))
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no events because they could not be read, with the reason."""
    reason = _unreadable_reason(F.col("body").isNull(), page_array(F.col("body")))
    return pages.select("feed", "poll_seq", "fetched_at", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def poll_stats(pages: DataFrame) -> DataFrame:
    """Per poll: outcome, page size, overlap with earlier polls, new, rejected and emitted counts.

    The marks are computed once and serve both the per-element fates and the
    per-poll figures.
    """
    elements = explode_pages(pages)
    marks = page_marks(pages, elements)
    per_page = annotate_with(elements, marks).groupBy("feed", "poll_seq").agg(
        F.count_if("seen").cast("int").alias("seen"),
        F.count_if("accepted").cast("int").alias("emitted"),
    )
    readable = pages.select(
        "feed", "poll_seq", ((F.col("status") == 200) & page_array(F.col("body")).isNotNull()).alias("readable")
    )
    out = (
        marks.join(readable, ["feed", "poll_seq"])
        .join(per_page, ["feed", "poll_seq"], "left")
        .fillna(0, subset=["elements", "seen", "emitted"])
    )
    gap = F.col("readable") & F.col("mark_before").isNotNull() & (F.col("elements") > 0) & (F.col("seen") == 0)
    return out.select(
        "feed",
        "poll_seq",
        "status",
        "readable",
        "elements",
        "seen",
        "emitted",
        (F.col("elements") - F.col("seen") - F.col("emitted")).cast("int").alias("rejected"),
        "mark_after",
        gap.alias("gap_possible"),
    )


def lost_events(pages: DataFrame) -> DataFrame:
    """Events that reached the feed but were never ingested: every copy was at or below the mark."""
    annotated = annotate(pages).where(F.col("id_num").isNotNull())
    first = F.struct(F.col("poll_seq"), F.col("pos"), F.col("mark_before"), F.col("type"), F.col("created_at"))
    per_id = annotated.groupBy("feed", "id_num").agg(F.bool_and("seen").alias("__all_seen"), F.min(first).alias("__f"))
    return per_id.where(F.col("__all_seen")).select(
        "feed",
        "id_num",
        F.col("__f.poll_seq").alias("first_poll"),
        F.col("__f.mark_before").alias("mark_then"),
        F.col("__f.type").alias("type"),
        F.col("__f.created_at").alias("created_at"),
    )


def poll_lag(pages: DataFrame) -> DataFrame:
    """Per readable poll with events: how far the newest event on the page trails the fetch.

    ``newest_event_at`` is the latest ``created_at`` among the page's events that
    reads as an instant; ``lag_seconds`` is ``fetched_at`` minus it.  A growing lag
    means the feed, or the poller, is falling behind.
    """
    elements = explode_pages(pages).select(
        "feed", "poll_seq", parse_event_time(V.as_plain_text(F.col("event"), "$.created_at")).alias("__t")
    )
    per_page = elements.groupBy("feed", "poll_seq").agg(
        F.count(F.lit(1)).cast("int").alias("elements"), F.max("__t").alias("newest_event_at")
    )
    joined = pages.select("feed", "poll_seq", "fetched_at").join(per_page, ["feed", "poll_seq"])
    return joined.select(
        "feed", "poll_seq", "fetched_at", "elements", "newest_event_at",
        seconds_between(F.col("fetched_at"), F.col("newest_event_at")).alias("lag_seconds"),
    )

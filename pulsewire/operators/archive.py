"""Events with their full payload, each once, and reports that need more than the wire fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.functions import variants as V
from pulsewire.functions.times import parse_event_time, utc_date
from pulsewire.operators import feed

ARCHIVE_COLUMNS = ["id_num", "type", "actor_login", "repo_name", "event_time", "first_fetched_at", "raw"]


def events_to_archive(pages: DataFrame) -> DataFrame:
    """Every valid event of all readable pages once, with its original JSON in ``raw``.

    Ids below a feed's mark count too: what ingestion never published is archived all the
    same.  Pages overlap, so most events come many times; the copy fetched first is kept.
    Copies meet within each task before anything is shuffled.
    """
    events = feed.explode_pages(pages, ("feed", "poll_seq", "fetched_at")).where(feed.reject_reason(F.col("event")).isNull())
    fields = events.select("id_num", "fetched_at", "feed", "poll_seq", "pos", *feed.wire_fields()[1:], F.to_json("event").alias("raw"))
    kept = F.struct("type", "actor_login", "repo_name", parse_event_time(F.col("created_at")).alias("event_time"), F.col("fetched_at").alias("first_fetched_at"), "raw")
    first = fields.groupBy("id_num").agg(F.min_by(kept, F.struct("fetched_at", "feed", "poll_seq", "pos")).alias("e"))
    return first.select("id_num", "e.*").select(*ARCHIVE_COLUMNS)


def repo_daily_report(archive: DataFrame) -> DataFrame:
    """Per repository and UTC day: contributors, pushes, commits, pull requests, issues, stars, forks and releases.

    Events without a time belong to no day.  A null repository is its own group.
    """
    payload = F.try_parse_json("raw")
    detailed = F.col("type").isin("PushEvent", "PullRequestEvent", "IssuesEvent")
    timed = archive.where(F.col("event_time").isNotNull()).select(
        "repo_name", utc_date(F.col("event_time")).alias("day"), "actor_login", "type", F.when(detailed, payload).alias("v"))
    size = V.field(F.col("v"), "$.payload.size")
    read = timed.select(
        "repo_name", "day", "actor_login", "type", V.as_plain_text(F.col("v"), "$.payload.action").alias("action"),
        F.when(V.kind(size).isin(*V.INTEGER_TYPES), F.try_variant_get(size, "$", "bigint")).alias("size"))

    def count(kind: str, action: str | None = None):
        return F.count_if((F.col("type") == kind) & (F.lit(True) if action is None else F.col("action") == action))

    return read.groupBy("repo_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_login").alias("contributors"),
        count("PushEvent").alias("pushes"),
        F.coalesce(F.sum(F.when(F.col("type") == "PushEvent", F.col("size"))), F.lit(0)).alias("commits"),
        count("PullRequestEvent", "opened").alias("pulls_opened"),
        count("PullRequestEvent", "closed").alias("pulls_closed"),
        count("IssuesEvent", "opened").alias("issues_opened"),
        count("IssuesEvent", "closed").alias("issues_closed"),
        count("WatchEvent").alias("stars"),
        count("ForkEvent").alias("forks"),
        count("ReleaseEvent").alias("releases"),
    )


def _json_text(v, path: str):
    """The JSON string at ``path``, decoded; null for anything else."""
    sub = V.field(v, path)
    return F.when(V.kind(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def commit_log(archive: DataFrame) -> DataFrame:
    """Every pushed commit once, with its author, message and first push.

    Forks push the same commits, so a commit is one ``sha`` over all repositories.  An event that
    lists a commit twice counts once, with its first entry.
    """
    pushes = archive.where((F.col("type") == "PushEvent") & F.col("event_time").isNotNull())
    entries = F.try_variant_get(F.try_parse_json("raw"), "$.payload.commits", "array<variant>")
    commits = F.transform(entries, lambda c: F.struct(
        _json_text(c, "$.sha").alias("sha"), _json_text(c, "$.author.name").alias("author_name"),
        _json_text(c, "$.author.email").alias("author_email"), _json_text(c, "$.message").alias("message")))
    listed = pushes.select("id_num", "event_time", "repo_name", "actor_login", commits.alias("commits"))
    once = listed.select("*", F.posexplode("commits").alias("pos", "c")).where(
        (F.col("c.sha") != "") & (F.array_position(F.col("commits.sha"), F.col("c.sha")) == F.col("pos") + 1))
    first = F.struct("repo_name", F.col("actor_login").alias("pushed_by"), F.col("event_time").alias("first_pushed_at"), "c.author_name", "c.author_email", "c.message")
    return once.groupBy(F.col("c.sha").alias("sha")).agg(
        F.min_by(first, F.struct("event_time", "id_num")).alias("e"), F.count(F.lit(1)).alias("pushes"), F.count_distinct("repo_name").alias("repos"),
    ).select("sha", "e.*", "pushes", "repos")


def ticket_timelines(archive: DataFrame) -> DataFrame:
    """Every issue and pull request from opening to closing, with the first answer by somebody else.

    A ticket is a number in a repository.  Its times come from aggregates and its answers from a
    join with them, so a ticket with very many comments is never gathered in one task.
    """
    ticket = ["repo_name", "number"]
    v, number = F.col("v"), V.field(F.col("v"), "$.payload.number")
    events = archive.where(
        F.col("type").isin("IssuesEvent", "PullRequestEvent", "IssueCommentEvent") & F.col("event_time").isNotNull() & (F.col("repo_name") != "unknown")
    ).select("repo_name", "type", "actor_login", "event_time", "id_num", F.try_parse_json("raw").alias("v")).select(
        "repo_name", "type", "actor_login", "event_time", "id_num", _json_text(v, "$.payload.action").alias("action"),
        F.when(V.kind(number).isin(*V.INTEGER_TYPES), F.try_variant_get(number, "$", "bigint")).alias("number"),
    ).where("number is not null and (type = 'IssueCommentEvent' or action in ('opened', 'closed', 'reopened'))")
    comment, order = F.col("type") == "IssueCommentEvent", F.struct("event_time", "id_num")
    opened = ~comment & (F.col("action") == "opened")
    tickets = events.groupBy(*ticket).agg(
        F.max(F.col("type") == "PullRequestEvent").alias("is_pull"),
        F.min(F.when(opened, F.struct("event_time", "id_num", "actor_login"))).alias("o"),
        F.max_by(F.struct("action", "event_time"), F.when(~comment, order)).alias("last"),
        F.count_if(comment).alias("comments"),
        F.count_if(~comment & (F.col("action") == "reopened")).alias("reopenings"))
    later = (F.col("event_time") > F.col("o.event_time")) | ((F.col("event_time") == F.col("o.event_time")) & (F.col("id_num") > F.col("o.id_num")))
    answers = events.where(comment).join(tickets.where("o is not null").select(*ticket, "o"), ticket).where(
        later & ~F.col("actor_login").eqNullSafe(F.col("o.actor_login"))).groupBy(*ticket).agg(F.min("event_time").alias("first_response_at"))

    def seconds(end: str):
        return (F.unix_micros(end) - F.unix_micros("opened_at")) / 1e6

    timed = tickets.join(answers, ticket, "left").select(
        *ticket, "is_pull", F.col("o.event_time").alias("opened_at"), F.col("o.actor_login").alias("opened_by"), "first_response_at",
        F.when(F.col("last.action") == "closed", F.col("last.event_time")).alias("closed_at"), "comments", "reopenings")
    return timed.select(
        *ticket, "is_pull", "opened_at", "opened_by", "first_response_at", "closed_at",
        seconds("first_response_at").alias("response_seconds"), seconds("closed_at").alias("close_seconds"), "comments", "reopenings")

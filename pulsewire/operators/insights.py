"""Reports for alerting and for judging how projects are carried, from events that are each held once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_EVENTS = ["PushEvent", "PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent", "CreateEvent", "DeleteEvent"]


def repo_bus_factor(events: DataFrame) -> DataFrame:
    """Per repository, the smallest number of people who together made half of its code activity.

    Bots, and events without a known actor or repository, don't count.  People are ranked by how
    many of them made equally many events: a repository has few such levels however many
    people work on it, so no task ever holds all of its people.
    """
    known = F.lit(True)
    for name in ("repo_name", "actor_login"):
        known &= F.col(name).isNotNull() & (F.col(name) != "unknown")
    code = events.where(F.col("type").isin(CODE_EVENTS) & known & ~F.col("actor_login").endswith("[bot]"))
    people = code.groupBy("repo_name", "actor_login").agg(F.count(F.lit(1)).alias("n"))
    levels = people.groupBy("repo_name", "n").agg(F.count(F.lit(1)).alias("people"), F.min("actor_login").alias("first"))
    repo = Window.partitionBy("repo_name")
    busier = repo.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("n") * F.col("people")
    ranked = levels.select(
        "repo_name", "n", made.alias("made"),
        F.sum(made).over(repo).alias("events"),
        F.sum("people").over(repo).alias("contributors"),
        F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("made_before"),
        F.coalesce(F.sum("people").over(busier), F.lit(0)).alias("people_before"),
        F.max(F.struct("n", "first")).over(repo).alias("top"),
    )
    half = ranked.where("2 * made_before < events and events <= 2 * (made_before + made)")
    return half.select(
        "repo_name", "events", "contributors",
        F.expr("people_before + (events - 2 * made_before + 2 * n - 1) div (2 * n)").alias("bus_factor"),
        F.col("top.first").alias("top_contributor"),
        (F.col("top.n") / F.col("events")).alias("top_share"),
    )


def activity_anomalies(events: DataFrame, hours: int = 24, deviations: int = 3, least: int = 10) -> DataFrame:
    """Hours in which an event type, repository or actor is far busier or quieter than in the ``hours`` before.

    An hour is far off if it differs from the mean by more than ``deviations`` standard deviations,
    compared in whole numbers, and if it or the mean has at least ``least`` events.  Hours without
    events count as 0.  The first ``hours`` hours and the last one, which may be incomplete, are not judged.
    """
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name")) for kind, column in
                                (("event_type", "type"), ("repo_name", "repo_name"), ("actor_login", "actor_login")))))
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    counts = events.select(hour, kinds.alias("s")).groupBy("s.kind", "s.name", "hour").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    # A mean of ``least`` needs an hour of as many events, so all other subjects can be left out.
    busy = counts.where(F.col("name").isNotNull()).groupBy("kind", "name").agg(F.max("n").alias("most")).where(F.col("most") >= least)
    # Each count is an hour's own and part of the mean of the hours that follow.
    reach = counts.join(busy.select("kind", "name"), ["kind", "name"]).select("kind", "name", "hour", "n", F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("later"))
    own, n = F.col("later") == 0, F.col("n").cast("decimal(18,0)")
    judged = reach.groupBy("kind", "name", (F.col("hour") + F.col("later")).alias("hour")).agg(
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(~own, n * n)), F.lit(0)).cast("decimal(30,0)").alias("squares"),
    ).where(F.col("hour").between((first or 0) + hours, (last or 0) - 1))
    total, gap = F.col("total").cast("decimal(18,0)"), (F.col("events") * hours - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * hours - total * total
    far = judged.where((gap * gap > spread * deviations**2) & ((F.col("events") >= least) | (F.col("total") >= least * hours)))
    return far.select(
        "kind", "name", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "events",
        (F.col("total") / hours).alias("expected"), (F.sqrt(spread.cast("double")) / hours).alias("deviation"))

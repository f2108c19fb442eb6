"""pulsewire: analytics over streams of code-hosting activity events, built on Spark.

The library turns raw activity-feed pages into keyed wire messages, counts those
messages per event type, repository and actor in event-time windows, keeps the
counts and a first-seen registry in idempotently merged tables, and answers
trailing-window questions over them.

Every operator is a ``DataFrame -> DataFrame`` function that works on batch and,
where it makes sense, streaming input.  Time parameters (``as_of``, ``seen_at``)
are always explicit arguments so results are reproducible.

Subpackages:

* ``functions`` – column expressions (event-time parsing, categories, change text,
  distributed running maxima, ranking).
* ``sources``   – readers with fixed schemas, message sources and sinks, the
  partitioned rollup store.
* ``operators`` – feed ingestion steps, message parsing and diagnostics, rollups,
  dashboard queries, merges and reconciliations.
* ``plans``     – whole jobs composed from operators (feed ingestion with a
  persisted mark, batch backfill, dashboard snapshots and backtests).
* ``streaming`` – the Structured Streaming jobs for rollups and feed ingestion.
"""

__version__ = "0.1.0"

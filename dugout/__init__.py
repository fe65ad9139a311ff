"""dugout: baseball schedule, game-feed and fan-engagement analytics on Apache Spark.

The package turns raw schedule documents, fetched game feeds and a packed daily
dump (one JSON array per sub-table and day) into typed tables, a player-by-day
engagement panel and the analyses built on it.  Every step is a lazy Spark
DataFrame plan; nothing is collected to the driver.

Layout:

* ``sources``   -- reading and writing: packed dumps, raw documents, CSV, JDBC,
                   partitioned snapshots and the HTTP fetch operator.
* ``functions`` -- column expressions (dates, season phase, pitching measures,
                   safe statistics).
* ``operators`` -- reusable DataFrame operators (sequence scans, ranking,
                   distribution summaries, autocorrelation, nested documents).
* ``plans``     -- the baseball feature tables, analyses and ingestion jobs.
* ``streaming`` -- Structured Streaming versions of the ingestion jobs.
* ``jobs``      -- one entry point per job, taking ``(spark, tables)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""Affiliate-commission analytics on Apache Spark.

The package turns daily affiliate-marketing feeds (tracked traffic, manual
traffic, scraped back-office earnings, hourly clicks and three lookup files)
into cleaned tables, a star schema and commission reports, with data-quality
checks, restatement of corrected deliveries and Structured Streaming ingest.

Modules:

* ``sources``   -- reading feed tables, landing-zone CSV files and sinks.
* ``functions`` -- column expressions (date layouts, deal terms, keys, money).
* ``operators`` -- reusable DataFrame operators (current delivery, alias join,
  global row numbering, connected components, ...).
* ``plans``     -- the cleaned tables, star schema, reports, quality checks,
  monitoring and analytics built from the operators.
* ``streaming`` -- Structured Streaming versions of ingest and reports.
"""

from commission_engine.session import build_session, durable_dir

__all__ = ["build_session", "durable_dir"]

"""Order analytics on Spark.

Turns order-header and order-line change logs into deduplicated, enriched
paid-order lines; keeps hourly revenue, units and distinct-order totals up to
date through idempotent upserts; and offers keyed metrics (counters, latest
values, sets, sketches, scores) as DataFrame and Structured Streaming jobs.

Layout:

* ``sources``   -- landed topics, JSON decoding with declared schemas,
  quarantine of unusable messages, the key-value dimension snapshot, sinks.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, joins,
  deduplication, lookups, hourly aggregates, keyed metrics).
* ``plans``     -- whole batch jobs over a folder of tables.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"

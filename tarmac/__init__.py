"""tarmac: a PySpark ingestion and data-quality engine for ground-support equipment data.

Raw telemetry messages, technician-log uploads and schedule uploads are landed as
bronze, reduced to their latest versions, split into validated and quarantined silver
snapshots by row rules, checked against data contracts, and summarised into gold
tables.  Every job is a DataFrame plan (or a Structured Streaming query) built from
Spark's built-in functions, so Catalyst and whole-stage code generation do the work.

Layout:

* ``functions``  -- column expressions: unit IDs, event times, payload codec, keys.
* ``sources``    -- declared schemas and readers for the raw tables and landed data.
* ``operators``  -- reusable DataFrame operators: decoding, last-write-wins, row rules,
  contract checks, ordered per-unit sequences (gaps, sessions, as-of lookups).
* ``plans``      -- the named jobs and reports, each a function of (spark, data_dir).
* ``streaming``  -- Structured Streaming landing, validation and live aggregates.
"""

__version__ = "0.1.0"

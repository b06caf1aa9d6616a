"""kestrel: event-stream and trip analytics as Spark DataFrame jobs.

The library lands topic messages (framed Avro pings, JSON posts) and paginated
API logs in tables, validates them with declarative rule suites, scores post
sentiment, profiles tables and computes fleet and trip metrics.  Every job is a
DataFrame (or Structured Streaming) plan; nothing is collected to the driver.

Subpackages:

* ``functions``  Column-level helpers (Avro codec, JSON codec, time parsing,
  rounding, trip metrics, sentiment scoring).
* ``operators``  DataFrame -> DataFrame building blocks (rule suites,
  profiling, exact quantiles, lookup joins, top-k).
* ``sources``    Readers and writers (tables, topic logs, API page logs).
* ``plans``      The batch jobs, one function per job, taking
  ``(spark, data_dir)``.
* ``streaming``  The Structured Streaming jobs and their exactly-once sinks.

``python -m kestrel list`` lists the jobs; ``python -m kestrel run <job>
--data-dir <folder>`` runs one.
"""

from kestrel.config import build_session, new_work_path, work_root

__all__ = ["build_session", "new_work_path", "work_root"]

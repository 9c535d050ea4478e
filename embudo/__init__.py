"""embudo: Spark-native sales-funnel scorecards and job-history analytics.

The package is a set of pure DataFrame functions:

* ``embudo.sources``    – table readers with declared schemas and the log-tree reader.
* ``embudo.functions``  – reusable Column expressions (e-mail normalisation, recency, id parsing).
* ``embudo.operators``  – generic table operators (top-1 per key, calendar-range sums,
  calendar spines, cron expansion, partition overwrite, graph closure, user callables).
* ``embudo.plans``      – the business jobs: the broker scorecard, the follow-up work list,
  job-schedule and run-history analytics.
* ``embudo.streaming``  – Structured Streaming ingestion and alerting jobs.
* ``embudo.jobs``       – one entry point per job taking ``(spark, root)``.
"""

__version__ = "0.1.0"

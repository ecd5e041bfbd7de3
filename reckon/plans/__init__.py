"""End-to-end jobs and the named queries built on the operators.

* :mod:`reckon.plans.jobs` -- the storage, counter and prune jobs with their writes,
  dry runs, input checks and metrics.
* :mod:`reckon.plans.storage`, :mod:`reckon.plans.counters`, :mod:`reckon.plans.prune`,
  :mod:`reckon.plans.checks` -- one function per named query, each taking
  ``(spark, source_dir)`` and reading the five tables from ``source_dir``.
"""

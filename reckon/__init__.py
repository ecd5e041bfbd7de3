"""reckon: reconcile summary tables with the detail tables they summarise, on Spark.

An image-hosting service keeps two summary tables next to its detail tables:

* ``customer_storage`` holds per-space and per-customer storage totals recomputed
  from ``image_storage`` and ``adjuncts``;
* ``entity_counters`` holds per-space and per-customer image counters recomputed
  from ``images``.

The summaries drift. This package recomputes them at scale, reports the drift,
repairs the summaries (upsert live spaces, zero emptied ones, roll spaces up into
customer totals), prunes dead counters and publishes drift metrics.

Layout:

* :mod:`reckon.schemas` -- explicit schemas of the five tables and the five measures.
* :mod:`reckon.functions` -- column expressions (integer parsing, deltas, positions).
* :mod:`reckon.sources` -- reading inputs and publishing outputs.
* :mod:`reckon.operators` -- pure ``DataFrame -> DataFrame`` building blocks.
* :mod:`reckon.plans` -- end-to-end jobs and the named queries built on the operators.
* :mod:`reckon.streaming` -- incremental counts over appended detail files.
"""

__version__ = "0.1.0"

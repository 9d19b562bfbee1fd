"""sluice: Spark jobs that turn changing JSON feeds of a used-cooking-oil collection
service into staged tables, an enriched reporting table, a type-2 box status history
and data-quality reports.

Layers:

* ``sluice.functions``  Column-level helpers (JSON scalars, casts, local time, labels).
* ``sluice.operators``  DataFrame-level operators (flatten, latest-by, upserts, history, checks).
* ``sluice.sources``    Raw envelopes, saved API responses, the live API data source, sinks.
* ``sluice.plans``      The domain models: field specs, staging, reporting, history, reports.
* ``sluice.streaming``  Structured Streaming forms of the refresh and of the live reports.
* ``sluice.jobs``       Ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

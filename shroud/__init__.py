"""shroud: privacy-aware ingest, protect, store and monitor jobs on Spark.

The package is a set of plain functions over DataFrames:

* ``shroud.functions``  column expressions (hashing, masking, parsing).
* ``shroud.sources``    batch and stream readers (CSV, JDBC, REST, message bus).
* ``shroud.sinks``      Parquet/lake writes, catalog publishing, JDBC export.
* ``shroud.operators``  table-level transforms: privacy, merge, quality,
  profiling, alerts, sketches, sampling and a failure model.
* ``shroud.streaming``  Structured Streaming landing, dedup, windows, upserts.
* ``shroud.plans``      the named end-to-end jobs, each a function of
  ``(spark, base_dir)`` that reads the input tables under ``base_dir``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]

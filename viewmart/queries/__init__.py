"""Predefined reports. Those that depend on the taxonomy or thresholds accept ``rules``.

Each report takes a SparkSession and ``sf_dir``, the source directory described in ``viewmart.sources.tables``, and
returns a DataFrame. Reports that publish a mart or model overwrite the ``target`` directory on each run. If ``target``
is omitted, or the report wraps a ``viewmart.plans`` job, output is written to the session's scratch directory.

Each ``_SQL`` constant is the DuckDB reference query for the adjacent report. The tests compare their results.
"""

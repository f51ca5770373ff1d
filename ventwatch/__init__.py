"""ventwatch: Spark jobs for industrial ventilation telemetry.

The package turns topic-addressed JSON messages into typed, day-partitioned
time series with a growing metric catalog, answers dashboard queries over the
stored readings, monitors a fleet for dangerous readings, commands and node
lifecycle problems, decodes recorded controller registers and appends tagged
rows to wide store tables.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so batch and Structured Streaming share code.

Subpackages:

* ``sources``   - fixed-schema readers for the landed tables.
* ``functions`` - column expressions (topics, payload decoding, naming, time).
* ``operators`` - the jobs themselves, DataFrame in, DataFrame out.
* ``plans``     - multi-output batch jobs that write tables.
* ``streaming`` - the same jobs run continuously from a checkpoint.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

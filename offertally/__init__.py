"""offertally: running statistics over property offers on Apache Spark.

The library turns a feed of property offers (typed rows, or raw CSV text)
into per-key statistics: average price, average living area, average price
per square metre and the number of offers, per district and type or any
other key. The same logic serves batch backfills and Structured Streaming
jobs that emit cumulative results every 30 seconds of event time.

Subpackages:

* ``functions``  -- column expressions (filters, IEEE ratio, time buckets,
  Java float text, key normal forms).
* ``sources``    -- table readers, CSV-from-lines parsing, replay staging.
* ``operators``  -- DataFrame -> DataFrame building blocks (aggregates,
  watermarks, de-duplication, state upserts, result-log parsing).
* ``plans``      -- the jobs: each takes a SparkSession and a table folder.
* ``streaming``  -- Structured Streaming jobs.
* ``sinks``      -- text line rendering, hourly bucketed files, compaction.
"""

__version__ = "0.1.0"

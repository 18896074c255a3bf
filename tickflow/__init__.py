"""tickflow: a Spark-native engine for streams of spot-price ticks.

The package turns polled vendor quotes into a record stream, lands stream
records as JSON lines partitioned by coin and event date, curates landed
objects into a Parquet table partitioned by coin and hour, answers
max-price questions over that table and raises price alerts.

Layout:

* ``functions``  column expressions (JSON splitting, time and number parsing,
  text rendering) that stay inside Spark's JVM code generation;
* ``sources``    readers and writers for the stream, the landing zone, the
  dead-letter zone, file notifications and the curated table;
* ``operators``  DataFrame -> DataFrame transforms (filters, projections,
  as-of join, peak aggregations);
* ``plans``      end-to-end batch pipelines built from the operators;
* ``streaming``  the same pipelines as checkpointed Structured Streaming
  queries;
* ``jobs``       ready-to-run jobs taking ``(spark, data_dir)`` that read
  the tick tables from ``data_dir`` and return a DataFrame.
"""

__version__ = "0.1.0"

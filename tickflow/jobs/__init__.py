"""Ready-to-run jobs.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables
as ``<name>.parquet`` (see :mod:`tickflow.sources.tables`).  A job reads the
tables it needs, runs its pipeline on Spark and returns a DataFrame; jobs
that write (landing zone, curated table, outbox, result folders) do so in a
new folder under the session's shared work folder and return what they
read back.
"""

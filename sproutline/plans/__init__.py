"""Named jobs over a folder of telemetry tables: each takes ``(spark, root)``
and returns the job's result as a DataFrame."""

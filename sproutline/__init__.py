"""sproutline: farm sensor telemetry on Apache Spark.

Ingests raw device messages and gateway envelopes, validates and routes them,
scores every sensor reading against a rolling window of its peers, and answers
per-field agronomy questions (growth stage, evapotranspiration, irrigation,
soil-moisture outlook, vegetation index, yield) over whole tables.

Everything is a ``DataFrame -> DataFrame`` function so that Catalyst sees the
whole plan; ``sproutline.plans`` wires them into named jobs over a folder of
Parquet tables.
"""

__version__ = "0.1.0"

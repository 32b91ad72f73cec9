"""Structured Streaming jobs: continuous ingestion, stateful rolling scores,
and keyed tables maintained from the broker stream."""

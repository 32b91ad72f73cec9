"""DataFrame -> DataFrame operators of the telemetry pipeline and field analytics."""

"""Scans of the telemetry tables and the sinks the jobs write to."""

from sproutline.sources.tables import read_table, scan_device_messages, scan_sensor_topics

__all__ = ["read_table", "scan_device_messages", "scan_sensor_topics"]

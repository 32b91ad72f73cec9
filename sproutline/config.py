"""Constants shared by the ingestion, scoring and analytics jobs."""

from __future__ import annotations

# The six sensor parameters carried on the broker, each on topic "sensor.<parameter>".
SENSOR_PARAMETERS = (
    "soil_moisture",
    "soil_temp",
    "ambient_temp",
    "humidity",
    "pressure",
    "solar_radiation",
)
SENSOR_UNITS = {
    "soil_moisture": "%",
    "soil_temp": "C",
    "ambient_temp": "C",
    "humidity": "%",
    "pressure": "hPa",
    "solar_radiation": "W/m2",
}
SENSOR_TOPICS = tuple(f"sensor.{p}" for p in SENSOR_PARAMETERS)

DEAD_LETTER_TOPIC = "sensor.dlq"
ANOMALY_TOPIC = "sensor.anomaly_candidates"

# MQTT topic tree selected by the device bridge, and the four device topics it maps:
# topic -> (parameter, unit).
DEVICE_TOPIC_FILTER = "zone1/sensors/#"
DEVICE_TOPIC_MAP = {
    "zone1/sensors/temperature": ("ambient_temp", "C"),
    "zone1/sensors/humidity": ("humidity", "%"),
    "zone1/sensors/pressure": ("pressure", "hPa"),
    "zone1/sensors/soil_moisture": ("soil_moisture", "%"),
}

# Identity stamped on envelopes built from bare device payloads.
BRIDGE_DEVICE_ID = "esp32-c1-01"
BRIDGE_FIELD_ID = "field1"

# Envelope fields, in envelope order; all six are required.
ENVELOPE_FIELDS = ("device_id", "field_id", "timestamp", "parameter", "value", "unit")

# Defaults applied to scored readings.
UNKNOWN_DEVICE = "unknown"
DEFAULT_FIELD = "field1"

# Rolling-window scoring.
WINDOW_SIZE = 100
ZSCORE_THRESHOLD = 3.0
ANOMALY_TYPE = "statistical_outlier"

# Arrival order of broker records (ties broken by the record identity).
RECORD_ORDER = ("kafka_time", "topic", "partition", "offset")

# Fixed answers of the irrigation service when no field analytics are supplied.
DEFAULT_GROWTH_STAGE = "Vegetative"
DEFAULT_CROP_ET_MM = 4.42

"""Explicit schemas of the tables and records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# JSON envelope carried in a broker record; value is decoded as a 32-bit float.
ENVELOPE_JSON = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.FloatType()),
    T.StructField("unit", T.StringType()),
])

# JSON message of the dead-letter topic; error and dlq_at are absent when only the parameter was unknown.
DEAD_LETTER_JSON = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("dlq_at", T.StringType()),
])

SENSOR_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

DEVICE_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ENVELOPES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

TABLE_SCHEMAS = {
    "sensor_records": SENSOR_RECORDS,
    "device_messages": DEVICE_MESSAGES,
    "envelopes": ENVELOPES,
}

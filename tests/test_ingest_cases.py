"""Ingestion edge cases on small hand-built inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F
from sproutline.operators.decode import decode_readings, fill_defaults
from sproutline.sources.tables import topic_filter

T0 = dt.datetime(2026, 3, 1, 0, 45, 39, 933000)
ENVELOPE = ("seq long, received_at timestamp, device_id string, field_id string, timestamp string, "
            "parameter string, value double, unit string")


def test_topic_filter(spark):
    topics = ["zone1/sensors", "zone1/sensors/a/b", "zone1/sensors/humidity", "zone2/sensors/humidity",
              "zone1/sensorsX", "Zone1/sensors/humidity", "zone1/sensors/humidity "]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    kept = {r.topic for r in df.where(topic_filter(F.col("topic"))).collect()}
    assert kept == {"zone1/sensors", "zone1/sensors/a/b", "zone1/sensors/humidity", "zone1/sensors/humidity "}


def test_decode_cases(spark):
    # Envelopes made up for the test, including deliberately broken JSON.
    values = [b'{"device_id":"a","value":24.3}', b'{"device_id":"a","value":"42.5"}', b'{"device_id":"a","value":true}',
              b'{oops', b'', b'[{"device_id":"a"}]', b'{"device_id":"a","timestamp":1772323200,"field_id":""}']
    df = spark.createDataFrame([("sensor.humidity", 0, i, T0, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r for r in fill_defaults(decode_readings(df)).collect()}
    assert got[0].value == 24.299999237060547
    assert got[1].value is None and got[1].device_id == "a"
    assert got[2].value is None and got[2].device_id == "a"
    for i in (3, 4, 5):
        assert all(getattr(got[i], c) is None for c in ("device_id", "field_id", "timestamp", "parameter", "value", "unit"))
        assert (got[i].v, got[i].device_key, got[i].field_key) == (0.0, "unknown", "field1")
    assert got[6].timestamp == "1772323200" and got[6].field_key == "field1"

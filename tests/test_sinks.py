"""What jobs write: topics' records and alerts arrive exactly once. Envelopes and values are made up for the tests."""

import datetime as dt
import json
from collections import Counter
from sproutline.plans import fields, ingestion, scoring
from tests.conftest import data_dir


def test_topics_hold_the_complete_envelopes(spark, sf001):
    rows = ingestion.encode_routed_readings_sink(spark, sf001).collect()
    valid = ingestion.ingest_device_feed(spark, sf001).where("error is null").collect()
    assert (Counter((r.topic, r.device_id, r.timestamp, r.unit) for r in rows)
            == Counter((r.topic, r.device_id, r.timestamp, r.unit) for r in valid))


def test_alerts_are_written_once(spark, sf001, tmp_path):
    flagged = scoring.anomaly_candidates(spark, sf001, f"file://{tmp_path}/alerts").collect()
    alerts = spark.read.json(f"file://{tmp_path}/alerts").collect()
    assert sorted((r.topic, r.partition, r.offset) for r in flagged) == sorted((r.topic, r.partition, r.offset) for r in alerts)


def test_measured_readings_leave_out_missing_values(spark, sf001):
    got = scoring.score_measured_readings(spark, sf001)
    assert got.count() == scoring.decode_sensor_records(spark, sf001).where("value is not null").count()
    assert [r.processed_at for r in got.select("processed_at").distinct().collect()] == [dt.datetime(2026, 3, 31)]


def test_an_earlier_result_outlives_a_later_run(spark, sf001):
    first = fields.yield_predictor_model(spark, sf001)
    fields.yield_predictor_model(spark, data_dir("sf0.001")).count()
    assert first.count() > 0

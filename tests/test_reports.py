"""Properties of jobs whose results SQL cannot state exactly: approximate
summaries within their error bounds, JSON messages that decode to the
envelope, tables that equal the frames they were written from."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sproutline.operators.irrigation import recommendation, water_depth
from sproutline.plans import fields, ingestion, scoring


def test_routed_json_decodes_to_the_envelope(spark, sf001):
    rows = ingestion.ingest_device_feed(spark, sf001).collect()
    routed = {(r.source, r.seq): r for r in rows}
    encoded = ingestion.encode_routed_readings(spark, sf001).collect()
    assert len(encoded) == sum(1 for r in rows if r.error is None)
    for e in encoded[:2000]:
        body = json.loads(e.value)
        env = routed[(e.source, e.seq)]
        assert set(body) == {"device_id", "field_id", "timestamp", "parameter", "value", "unit"}
        assert e.topic == env.topic
        v = env.value
        assert body["value"] == (None if v is None or not math.isfinite(v) else pytest.approx(v))


def test_dead_letters_carry_error_only_when_fields_are_missing(spark, sf001):
    routed = {(r.source, r.seq): r for r in ingestion.ingest_device_feed(spark, sf001).collect()}
    for m in ingestion.dead_letter_messages(spark, sf001).collect():
        body = json.loads(m.value)
        env = routed[(m.source, m.seq)]
        if env.error is None:
            assert "error" not in body and "dlq_at" not in body
        else:
            assert body["error"] == env.error and body["dlq_at"] == env.dlq_at


def test_alert_messages_hold_the_candidate(spark, sf001):
    cands = {(r.topic, r.partition, r.offset): r for r in scoring.anomaly_candidates(spark, sf001).collect()}
    alerts = scoring.anomaly_alert_messages(spark, sf001).collect()
    assert len(alerts) == len(cands)
    for a in alerts:
        body = json.loads(a.value)
        c = cands[(a.topic, a.partition, a.offset)]
        assert a.alert_topic == "sensor.anomaly_candidates"
        assert body["zscore"] == c.zscore and body["is_anomaly"] is True and "value" in body
        assert pd.Timestamp(body["kafka_time"]).tz_convert("UTC").tz_localize(None) == pd.Timestamp(c.kafka_time)


def test_anomaly_report_lists_each_registered_fields_candidates(spark, sf001):
    report = {r.field_id: r for r in fields.sensor_anomaly_report(spark, sf001).collect()}
    cands = scoring.anomaly_candidates(spark, sf001).toPandas()
    for fid, r in report.items():
        mine = cands[cands.field_id == fid].sort_values(["kafka_time", "topic", "partition", "offset"])
        assert r.total_count == len(mine) == len(r.anomalies)
        assert [a.detected_at for a in r.anomalies] == [t.to_pydatetime() for t in mine.kafka_time]


@pytest.mark.parametrize("moisture,mm,minutes", [
    (0.0, 4.42, 26), (20.0, 2.42, 14), (42.5, 0.17, 1), (42.54, 0.17, 0), (44.2, 0.0, 0),
    (95.0, 0.0, 0), (-10.0, 5.42, 32), (float("nan"), 0.0, 0)])
def test_irrigation_answers(spark, moisture, mm, minutes):
    df = spark.createDataFrame([(moisture,)], "m double")
    mm_col, min_col = recommendation(water_depth(F.lit(4.42), F.col("m")))
    r = df.select(mm_col, min_col).first()
    assert (r.recommended_water_mm, r.irrigation_duration_mins) == (mm, minutes)


def test_dashboard_repeats_each_answer(spark, sf001):
    dash = {r.field_id: r for r in fields.field_dashboard(spark, sf001).collect()}
    stages = {r.field_id: r for r in fields.growth_stage_classifier(spark, sf001).collect()}
    outlook = {r.field_id: r for r in fields.soil_moisture_forecast(spark, sf001).collect()}
    anomalies = {r.field_id: r.total_count for r in fields.sensor_anomaly_report(spark, sf001).collect()}
    yields = {r.field_id: r for r in fields.yield_prediction(spark, sf001).collect()}
    assert set(dash) == set(stages)
    for fid, d in dash.items():
        assert (d.growth_stage, d.stage_number, d.kc) == (stages[fid].growth_stage, stages[fid].stage_number, stages[fid].kc)
        assert d.current_moisture == outlook[fid].current
        assert d.moisture_in_24h == (outlook[fid].forecast_24h[23] if outlook[fid].forecast_24h else None)
        assert d.anomaly_count == anomalies[fid]
        assert d.predicted_yield_kg_per_ha == yields[fid].predicted_yield_kg_per_ha

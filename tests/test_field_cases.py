"""Field analytics on small hand-built inputs (values invented for the tests)."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sproutline.operators import fields as ops
from sproutline.operators.yield_model import predict_yield, train_yield_model

AS_OF = dt.datetime(2026, 3, 31)
CALENDAR = [("rice", 1, "Initial", 0, 20, 0.5), ("rice", 2, "Vegetative", 20, 50, 0.85),
            ("rice", 3, "Mid-season", 50, 90, 1.2), ("rice", 4, "Late-season", 90, 120, 0.75)]
CAL_SCHEMA = "crop_type string, stage_number int, growth_stage string, start_day int, end_day int, kc double"
FIELDS = "field_id string, crop_type string, planted_on date, latitude_deg double, area_ha double"


def test_growth_stage(spark):
    fields = spark.createDataFrame([
        ("f1", " Rice ", dt.date(2026, 2, 25), 10.0, 1.0),   # 34 days: Vegetative, 14 days in stage
        ("f2", "quinoa", dt.date(2026, 2, 25), 10.0, 1.0),   # no calendar
        ("f3", "rice", dt.date(2026, 4, 2), 10.0, 1.0),      # not yet planted
        ("f4", None, None, None, 1.0)], FIELDS)
    got = {r.field_id: r for r in ops.growth_stages(fields, spark.createDataFrame(CALENDAR, CAL_SCHEMA),
                                                     AS_OF.date()).collect()}
    assert (got["f1"].crop_type, got["f1"].age_days, got["f1"].growth_stage, got["f1"].stage_number,
            got["f1"].days_in_stage, got["f1"].kc) == ("rice", 34, "Vegetative", 2, 14, 0.85)
    assert got["f2"].growth_stage is None and got["f3"].age_days == -2 and got["f3"].stage_number is None
    assert got["f4"].age_days is None and got["f4"].crop_type is None


def test_moisture_forecast_continues_the_trend(spark):
    fields = spark.createDataFrame([("f1", "rice", None, None, 1.0), ("f2", "rice", None, None, 1.0)], FIELDS)
    rows = [("sensor.soil_moisture", 0, i, AS_OF - dt.timedelta(hours=3 - i), "f1", "soil_moisture", v)
            for i, v in enumerate([43.5, 43.0, 42.5])]
    readings = spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_time timestamp, "
                                           "field_id string, parameter string, value double")
    got = {r.field_id: r for r in ops.soil_moisture_forecast(readings, fields, AS_OF).collect()}
    assert got["f1"].current == 42.5 and got["f1"].slope_per_hour == pytest.approx(-0.5)
    assert got["f1"].forecast_24h[0] == pytest.approx(42.0) and got["f1"].forecast_24h[-1] == pytest.approx(30.5)
    assert got["f2"].current is None and got["f2"].forecast_24h is None


def test_ndvi_of_latest_scene(spark):
    pixels = spark.createDataFrame([
        (1, "f1", "s1", dt.datetime(2026, 3, 3), "Sentinel-2", 0.07, 0.43),
        (2, "f1", "s2", dt.datetime(2026, 3, 28), "Landsat-9", 700.0, 4300.0),
        (3, "f2", "s1", dt.datetime(2026, 3, 3), "Sentinel-2", None, 0.4),
        (4, "f3", "s9", dt.datetime(2026, 4, 2), "Sentinel-2", 0.1, 0.2)],
        "pixel_id long, field_id string, scene_id string, captured_at timestamp, satellite string, red double, nir double")
    got = {r.field_id: r for r in ops.latest_field_ndvi(pixels, AS_OF).collect()}
    assert set(got) == {"f1", "f2"}
    assert got["f1"].scene_id == "s2" and got["f1"].ndvi == pytest.approx(0.72)
    assert got["f1"].classification == "Healthy Vegetation" and got["f1"].status == "ok"
    assert got["f2"].ndvi is None and got["f2"].status == "no_valid_pixels"


def test_yield_line_and_prediction(spark):
    harvests = spark.createDataFrame(
        [(1, "f", "Rice", 0.5, 3000.0), (2, "f", "rice", 0.6, 3500.0), (3, "f", "rice ", 0.8, 4500.0),
         (4, "g", "maize", 0.5, 1.0), (5, "g", "maize", 0.5, 2.0), (6, "g", "maize", 0.5, 3.0)],
        "harvest_id long, field_id string, crop_type string, season_ndvi double, yield_kg_per_ha double")
    lines = {r.crop_type: r for r in ops.yield_lines(harvests).collect()}
    assert lines["rice"].slope == pytest.approx(5000) and lines["rice"].r2 == pytest.approx(1.0)
    assert lines["maize"].n == 3 and lines["maize"].slope is None
    fields = spark.createDataFrame([("f1", "RICE", None, None, 1.0), ("f2", "maize", None, None, 1.0)], FIELDS)
    ndvi = spark.createDataFrame([("f1", 0.72), ("f2", 0.5)], "field_id string, ndvi double")
    got = {r.field_id: r for r in ops.yield_predictions(fields, ndvi, ops.yield_lines(harvests)).collect()}
    assert got["f1"].predicted_yield_kg_per_ha == pytest.approx(4100) and got["f1"].confidence == pytest.approx(1.0)
    assert got["f2"].predicted_yield_kg_per_ha is None and got["f2"].confidence is None


def test_yield_model_predicts_every_example(spark):
    ex = spark.createDataFrame([(i, "rice" if i % 2 else "maize", 0.3 + (i % 7) / 20, 3000.0 + 100 * (i % 7))
                                for i in range(1, 60)], "harvest_id long, crop_type string, x double, y double")
    model = train_yield_model(ex)
    new = spark.createDataFrame([(100, "rice", 0.5), (101, "sorghum", 0.5)], "harvest_id long, crop_type string, x double")
    got = {r.harvest_id: r.predicted for r in predict_yield(new, model).collect()}
    assert got[100] == pytest.approx(3000 + 100 * 4, rel=1e-6)
    assert got[101] == pytest.approx(ex.agg(F.avg("y")).first()[0])


def _brute_force_trend(readings, as_of, lookback_hours):
    """Latest value and population least-squares slope over raw readings in the window."""
    lo = as_of - dt.timedelta(hours=lookback_hours)
    inside = [r for r in readings if lo <= r[3] < as_of]
    if not inside:
        return None
    latest = max(inside, key=lambda r: (r[3], r[0], r[1], r[2]))[6]
    xs = [(r[3] - as_of).total_seconds() / 3600 for r in inside]
    ys = [r[6] for r in inside]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    var = sum((x - mx) ** 2 for x in xs)
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    return latest, (cov / var if len(set(xs)) > 1 else 0.0)


def test_moisture_trends_equal_a_fit_over_raw_readings(spark):
    """Hourly moments merged per window give the same latest value and slope as a
    direct fit, including repeated instants, a lone reading, NaN, window edges and
    a field holding most of the readings."""
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 20)
    rows, offset = [], 0

    def add(field, t, v):
        nonlocal offset
        rows.append(("sensor.soil_moisture", offset % 3, offset, t, field, "soil_moisture", v))
        offset += 1

    for _ in range(3000):                       # hot field: most readings
        add("hot", base + dt.timedelta(seconds=rng.randrange(0, 10 * 86400)), rng.uniform(10, 60))
    for _ in range(40):
        add("cool", base + dt.timedelta(seconds=rng.randrange(0, 10 * 86400)), rng.uniform(10, 60))
    same = base + dt.timedelta(days=5, hours=3, minutes=7)
    add("flat", same, 30.0)                     # three readings at one instant: no slope
    add("flat", same, 34.0)
    add("flat", same, 32.0)
    add("lone", base + dt.timedelta(days=6, hours=1), 25.0)
    add("edge", base + dt.timedelta(days=4), 20.0)                             # exactly 72 h before: inside
    add("edge", base + dt.timedelta(days=7) - dt.timedelta(minutes=30), 21.0)  # inside
    add("edge", base + dt.timedelta(days=7), 99.0)                             # at as_of: outside
    add("nan", base + dt.timedelta(days=6, hours=2), float("nan"))
    add("nan", base + dt.timedelta(days=6, hours=5), 40.0)
    schema = ("topic string, partition int, offset long, kafka_time timestamp, "
              "field_id string, parameter string, value double")
    readings = spark.createDataFrame(rows, schema)
    days = [base + dt.timedelta(days=d) for d in range(3, 10)]
    fields = sorted({r[4] for r in rows})
    origins = spark.createDataFrame([(f, d) for f in fields for d in days], "field_id string, as_of timestamp")
    got = {(r.field_id, r.as_of): r for r in ops.moisture_trends(readings, origins, 72).collect()}
    expected = {}
    for f in fields:
        mine = [r for r in rows if r[4] == f]
        for d in days:
            want = _brute_force_trend(mine, d, 72)
            if want is not None:
                expected[(f, d)] = want
    assert got.keys() == expected.keys()
    for k, (latest, slope) in expected.items():
        r = got[k]
        if math.isnan(latest) or math.isnan(slope):
            assert math.isnan(r.current) == math.isnan(latest)
            assert math.isnan(r.slope_per_hour) == math.isnan(slope)
            continue
        assert r.current == latest, k
        assert r.slope_per_hour == pytest.approx(slope, rel=1e-9, abs=1e-12), k
    assert got[("flat", base + dt.timedelta(days=6))].slope_per_hour == 0.0
    assert got[("edge", base + dt.timedelta(days=7))].current == 21.0

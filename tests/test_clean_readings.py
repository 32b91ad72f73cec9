"""Quarantine, repair and weather formulas. Records, envelopes and letters are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sproutline.functions.agronomy import penman_monteith_et0
from sproutline.operators.fields import crop_coefficients

AT = dt.datetime(2026, 3, 2)
GOOD = {"device_id": "d", "field_id": "f", "timestamp": "2026-03-02T00:00:00Z", "parameter": "humidity", "value": 1.5, "unit": "%"}


def records_of(spark, values):
    rows = [("sensor.humidity", 0, offset, AT, value if isinstance(value, bytes) else json.dumps(value).encode())
            for offset, value in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_penman_monteith_matches_a_worked_example(spark):
    # FAO Irrigation and Drainage Paper 56, example 18: Brussels, 6 July, 3.9 mm/day.
    day = spark.createDataFrame([(12.3, 21.5, 12.07, 2.078, 13.28, 100.1), (12.3, 21.5, None, 2.078, 13.28, 100.1)],
                                "a double, b double, c double, d double, e double, f double")
    found = [r[0] for r in day.select(penman_monteith_et0(*map(F.col, "abcdef"))).collect()]
    assert found[0] == pytest.approx(3.88, abs=0.01) and found[1] is None


def test_crop_coefficient_follows_the_growth_stage(spark):
    calendar = spark.createDataFrame([("rice", 0, 10, 0.5), ("rice", 10, 20, 1.1), ("rice", 15, 20, 1.2)],
                                     "crop_type string, start_day int, end_day int, kc double")
    planted = dt.date(2026, 3, 1)
    days = [(planted + dt.timedelta(days=age), crop, planted) for age, crop in ((-1, "rice"), (0, " RICE"), (12, "rice"), (16, "rice"), (20, "rice"), (5, None))]
    found = crop_coefficients(spark.createDataFrame(days, "day date, crop_type string, planted_on date"), calendar)
    assert {(r.day - planted).days: r.kc for r in found.collect()} == {-1: None, 0: 0.5, 12: 1.1, 16: 1.2, 20: None, 5: None}

"""Rolling scores on small hand-built series (one key unless stated)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sproutline.operators.decode import fill_defaults
from sproutline.operators.rolling import anomaly_candidates, flag_anomalies, rolling_scores

T0 = dt.datetime(2026, 3, 1)
SCHEMA = ("topic string, partition int, offset long, kafka_time timestamp, device_id string, field_id string, "
          "timestamp string, parameter string, value double, unit string")


def series_frame(spark, values, parameter="soil_moisture"):
    rows = [("sensor.soil_moisture", 0, i, T0 + dt.timedelta(minutes=i), "dev-1", "fld-1",
             "2026-03-01T00:00:00Z", parameter, v, "%") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def score(df, **kw):
    return flag_anomalies(rolling_scores(fill_defaults(df), **kw))


CASES = [
    ([40.0], 40, 0, 0, 0, False),
    ([40.0, 50.0], 45, 5, 1, 10, False),
    ([24.3] * 100, 24.3, 0, 0, 0, False),
    ([40.0] * 9 + [95.0], 45.5, 16.5, 3, 55, False),
    ([24.3] * 9 + [30.1], 24.88, 1.74, 3, 5.8, False),
    ([40.0] * 10 + [95.0], 45, 15.8114, 3.1623, 55, True),
    ([40.0] * 10 + [None], 36.3636, 11.4992, 3.1623, -40, True),
    ([40.0] * 99 + [95.0], 40.55, 5.4724, 9.9499, 55, True),
    ([95.0] + [40.0] * 100, 40, 0, 0, 0, False),
    ([math.nan] + [40.0] * 20 + [95.0], math.nan, math.nan, 0, 55, False),
]


@pytest.mark.parametrize("values,mean,std,z,delta,flag", CASES)
def test_last_reading_statistics(spark, values, mean, std, z, delta, flag):
    last = score(series_frame(spark, values)).orderBy(F.desc("offset")).first()
    for got, want in ((last.rolling_mean, mean), (last.rolling_std, std), (last.zscore, z)):
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(got)
        else:
            assert got == pytest.approx(want, abs=1e-4)
    assert last.delta_value == pytest.approx(delta, abs=1e-9)
    assert last.is_anomaly is flag
    assert last.window_count == min(len(values), 100)


def test_constant_window_has_exactly_zero_deviation(spark):
    rows = score(series_frame(spark, [24.299999237060547] * 150)).collect()
    assert all(r.rolling_std == 0.0 and r.zscore == 0.0 for r in rows)


def test_alert_keeps_the_null_value(spark):
    alerts = anomaly_candidates(score(series_frame(spark, [40.0] * 10 + [None]))).collect()
    assert len(alerts) == 1 and alerts[0].value is None and alerts[0].zscore == 3.1623


def test_devices_share_the_parameter_window(spark):
    df = series_frame(spark, [40.0] * 10 + [95.0]).withColumn(
        "device_id", F.when(F.col("offset") % 2 == 0, "dev-a").otherwise("dev-b"))
    last = score(df).orderBy(F.desc("offset")).first()
    assert last.window_count == 11 and last.is_anomaly


def test_scores_do_not_depend_on_blocks_or_ranges(spark):
    import random
    rng = random.Random(3)
    params = ["soil_moisture", "humidity", None, "Humidity"]
    rows = []
    for i in range(3000):
        p = params[rng.randrange(4)] if rng.random() > 0.3 else "soil_moisture"
        v = rng.gauss(40, 5) if rng.random() > 0.02 else 95.0
        rows.append(("sensor.soil_moisture", i % 3, i, T0 + dt.timedelta(seconds=rng.randrange(100000)), "d", "f",
                     "x", p, None if rng.random() < 0.01 else v, "%"))
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["topic", "partition", "offset", "window_count", "rolling_mean", "rolling_std", "zscore", "delta_value"]
    baseline = {(r.partition, r.offset): r for r in score(df, block_rows=100_000, ranges=1).select(*cols).collect()}
    for block_rows, ranges in ((100, 7), (137, 3), (1000, 16)):
        got = score(df, block_rows=block_rows, ranges=ranges).select(*cols).collect()
        assert len(got) == len(baseline)
        for r in got:
            ref = baseline[(r.partition, r.offset)]
            assert r.window_count == ref.window_count
            for c in ("rolling_mean", "rolling_std", "zscore", "delta_value"):
                assert r[c] == pytest.approx(ref[c], rel=1e-12, abs=1e-12)

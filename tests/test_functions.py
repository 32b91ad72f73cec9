import math
import random

import pytest
from pyspark.sql import functions as F

from sproutline.functions.agronomy import extraterrestrial_radiation, ndvi_class
from sproutline.functions.numbers import leading_number, round_half_even
from sproutline.functions.times import iso_utc_millis, parse_event_time


@pytest.mark.parametrize("payload,expected", [
    (" 65.3%", 65.3), ("1e3x", 1000.0), (".5", 0.5), ("-4.", -4.0), ("1e", 1.0), ("0x10", 0.0),
    ("1,5", 1.0), ("2.810e+01x", 28.1), ("12.", 12.0), ("0x1F", 0.0), ("+7", 7.0),
    ("Infinity", math.inf), ("-Infinity", -math.inf), ("  3", 3.0),
    ("abc", math.nan), ("", math.nan), ("n/a", math.nan), ("NaN", math.nan),
])
def test_leading_number(spark, payload, expected):
    got = spark.createDataFrame([(payload,)], "p string").select(leading_number(F.col("p"))).first()[0]
    if math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1000, 1000) for _ in range(3000)]
    # Values near decimal ties, where the binary value decides the direction.
    values += [k / 10_000 + 0.00005 for k in range(-500, 500)]
    values += [24.30625, 0.03125, 2.675, 1.005, 0.00005, -0.00005, 0.0, 123456.78905]
    values += [(40 * 15 + 24.299999237060547) / 16 for _ in range(1)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_even(F.col("x"), 4).alias("r4"), round_half_even(F.col("x"), 2).alias("r2")).collect()
    for r in rows:
        assert r.r4 == round(r.x, 4), r
        assert r.r2 == round(r.x, 2), r


def test_round_half_even_passes_non_finite(spark):
    df = spark.createDataFrame([(math.nan,), (math.inf,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert math.isnan(got[0]) and got[1] == math.inf and got[2] is None


def test_parse_event_time(spark):
    rows = [("2026-03-01T00:01:13.722Z",), ("2026-03-01T05:31:13+05:30",), ("1772323200",),
            ("2026-03-01 00:01:13",), (None,), ("garbage",), ("2026-03-01T00:01:13Z",)]
    df = spark.createDataFrame(rows, "t string").select(F.unix_micros(parse_event_time(F.col("t"))).alias("us"))
    got = [r.us for r in df.collect()]
    assert got == [1772323273722000, 1772323273000000, 1772323200000000, None, None, None, 1772323273000000]


def test_iso_utc_millis(spark):
    df = spark.createDataFrame([(1772325939933000,)], "us long").select(
        iso_utc_millis(F.timestamp_micros("us")).alias("s"))
    assert df.first().s == "2026-03-01T00:45:39.933Z"


def test_extraterrestrial_radiation_textbook_example(spark):
    """Latitude 20 degrees south on 3 September (day 246) receives about 32.2 MJ/m2/day."""
    got = spark.range(1).select(extraterrestrial_radiation(F.lit(-20.0), F.lit(246))).first()[0]
    assert abs(got - 32.2) < 0.05


def test_ndvi_classes(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.39,), (0.5,), (0.72,), (None,)], "n double")
    got = [r[0] for r in df.select(ndvi_class(F.col("n"))).collect()]
    assert got == ["Bare Soil", "Sparse Vegetation", "Sparse Vegetation", "Moderate Vegetation",
                   "Healthy Vegetation", None]

"""Properties that hold for any input."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sproutline.operators.irrigation import recommendation, water_depth
from sproutline.plans import ingestion, scoring


def test_scores_never_exceed_their_window_bound(spark, sf001):
    scored = scoring.batch_score_readings(spark, sf001)
    bad = scored.where(F.col("zscore") > F.sqrt(F.col("window_count") - 1) + 1e-9)
    assert bad.count() == 0


def test_every_envelope_is_routed_or_dead_lettered_once(spark, sf001):
    rows = ingestion.routing_reconciliation(spark, sf001).collect()
    assert all(r.balanced for r in rows)
    validated = ingestion.validate_envelopes(spark, sf001).count()
    assert ingestion.ingest_device_feed(spark, sf001).count() == validated


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=150, allow_nan=False), min_size=2, max_size=20),
       st.floats(min_value=0, max_value=12, allow_nan=False))
def test_water_never_rises_with_moisture(spark, moistures, etc):
    df = spark.createDataFrame([(m,) for m in sorted(moistures)], "m double")
    mm, mins = recommendation(water_depth(F.lit(etc), F.col("m")))
    rows = df.orderBy("m").select("m", mm, mins).collect()
    for a, b in zip(rows, rows[1:]):
        assert b.recommended_water_mm <= a.recommended_water_mm
        assert b.irrigation_duration_mins <= a.irrigation_duration_mins
        assert not math.isnan(b.recommended_water_mm)

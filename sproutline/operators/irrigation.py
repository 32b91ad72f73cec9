"""Irrigation recommendations: water depth from crop evapotranspiration and
soil moisture, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import round_half_even
from sproutline.functions.times import utc_date

REQUIRED = ("field_id", "crop_type", "soil_moisture", "temperature", "humidity")
# Millimetres of water per percentage point of soil moisture, and minutes per millimetre.
MM_PER_MOISTURE_POINT = 0.1
MINUTES_PER_MM = 6


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (identical repeated rows collapse; retries keep their own id)."""
    return requests.dropDuplicates(["request_id"])


def _all_present() -> Column:
    cond = None
    for name in REQUIRED:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with every required field present (empty text and NaN count as present)."""
    return distinct_requests(requests).where(_all_present())


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests set aside, with the names of their null fields joined by ', '."""
    missing = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in REQUIRED]))
    return (distinct_requests(requests).where(~_all_present())
            .withColumn("missing_fields", F.array_join(missing, ", ")))


def water_depth(etc: Column, soil_moisture: Column) -> Column:
    """max(0, ETc - 0.1 x moisture); NaN moisture needs no water; null ETc gives null."""
    raw = etc - soil_moisture * F.lit(MM_PER_MOISTURE_POINT)
    return F.when(etc.isNull(), F.lit(None).cast("double")) \
            .when(F.isnan(soil_moisture), F.lit(0.0)) \
            .otherwise(F.greatest(F.lit(0.0), raw))


def recommendation(water: Column) -> tuple[Column, Column]:
    """Depth shown to two decimals, and minutes truncated from the unrounded depth."""
    return (round_half_even(water, 2).alias("recommended_water_mm"),
            F.floor(water * F.lit(MINUTES_PER_MM)).cast("int").alias("irrigation_duration_mins"))


def plan_requests(accepted: DataFrame, growth_stage: Column, etc: Column) -> DataFrame:
    """Answer accepted requests given growth-stage and ETc columns (literals or joined)."""
    water = water_depth(etc, F.col("soil_moisture"))
    mm, mins = recommendation(water)
    return accepted.select("request_id", "field_id", mm, mins,
                           growth_stage.alias("growth_stage"), etc.alias("evapotranspiration"),
                           "requested_at")


def water_budget(plans: DataFrame) -> DataFrame:
    """Recommended irrigation totalled per field and UTC day."""
    return (plans.groupBy("field_id", utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("recommended_water_mm").alias("total_water_mm"),
                 F.sum("irrigation_duration_mins").cast("long").alias("total_minutes"),
                 F.max("recommended_water_mm").alias("max_water_mm")))

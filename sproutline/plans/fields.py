"""Per-field analytics jobs: growth stage, evapotranspiration, irrigation,
soil-moisture outlook, anomaly report, vegetation index, yield and the
dashboard that combines them. Reports are as of midnight UTC on 2026-03-31
unless another time is passed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.config import DEFAULT_CROP_ET_MM, DEFAULT_GROWTH_STAGE
from sproutline.functions.agronomy import normalise_crop
from sproutline.functions.times import utc_date
from sproutline.operators import fields as ops
from sproutline.operators import forecaster as fc
from sproutline.operators import irrigation as irr
from sproutline.operators.yield_model import predict_yield, train_yield_model, yield_examples
from sproutline.plans.scoring import decoded_sensor_readings, flagged_readings
from sproutline.session import new_folder, use_utc, write_once
from sproutline.sources.tables import read_table

REPORT_AS_OF = dt.datetime(2026, 3, 31)
RECORD_FIRST_DAY = dt.date(2026, 3, 1)
BACKTEST_FIRST_DAY = dt.date(2026, 3, 4)


def _last_full_day(as_of: dt.datetime) -> dt.date:
    return (as_of - dt.timedelta(days=1)).date()


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- growth stage and ET

def growth_stage_classifier(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Growth stage, days in stage and crop coefficient of every registered field."""
    fields, calendar = _tables(spark, root, "farm_fields", "crop_calendar")
    return ops.growth_stages(fields, calendar, as_of.date())


def growth_stage_distribution(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Fields and area per crop and growth stage."""
    fields, calendar = _tables(spark, root, "farm_fields", "crop_calendar")
    stages = ops.growth_stages(fields, calendar, as_of.date())
    return (stages.join(fields.select("field_id", "area_ha"), "field_id")
            .groupBy("crop_type", "growth_stage")
            .agg(F.count(F.lit(1)).alias("fields"), F.sum("area_ha").alias("total_area_ha"),
                 F.avg("days_in_stage").alias("mean_days_in_stage")))


def _evapotranspiration(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    fields, calendar = _tables(spark, root, "farm_fields", "crop_calendar")
    stages = ops.growth_stages(fields, calendar, as_of.date())
    readings = decoded_sensor_readings(spark, root)
    return ops.evapotranspiration(readings, fields, stages, _last_full_day(as_of))


def evapotranspiration(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Reference (Hargreaves) and crop evapotranspiration of every field for the last full day."""
    return _evapotranspiration(spark, root, as_of)


def daily_et0_history(spark: SparkSession, root: str, first_day: dt.date = RECORD_FIRST_DAY,
                      as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Reference evapotranspiration per field for every day of the record."""
    (fields,) = _tables(spark, root, "farm_fields")
    readings = decoded_sensor_readings(spark, root)
    return ops.daily_et0_history(readings, fields, first_day, _last_full_day(as_of))


def penman_monteith_evapotranspiration(spark: SparkSession, root: str) -> DataFrame:
    """Reference and crop evapotranspiration per field and day from the weather service's measurements."""
    return ops.weather_evapotranspiration(*_tables(spark, root, "weather_daily", "farm_fields", "crop_calendar"))


def crop_water_demand(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Daily crop water volume per field: ETc over the field's area (1 mm on 1 ha is 10 m³)."""
    (fields,) = _tables(spark, root, "farm_fields")
    et = _evapotranspiration(spark, root, as_of).where(F.col("etc_mm_per_day").isNotNull())
    return (et.join(fields.select("field_id", "area_ha"), "field_id")
            .select("field_id", "area_ha", "etc_mm_per_day",
                    (F.col("etc_mm_per_day") * F.col("area_ha") * F.lit(10.0)).alias("water_m3_per_day")))


# ---------------------------------------------------------------- irrigation

def irrigation_optimizer(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation answers with the service's fixed growth stage and crop ET."""
    (requests,) = _tables(spark, root, "irrigation_requests")
    plans = irr.plan_requests(irr.accepted_requests(requests), F.lit(DEFAULT_GROWTH_STAGE),
                              F.lit(DEFAULT_CROP_ET_MM))
    return plans.drop("requested_at")


def irrigation_from_field_analytics(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Irrigation answers using each field's own growth stage and crop ET."""
    requests, fields, calendar = _tables(spark, root, "irrigation_requests", "farm_fields", "crop_calendar")
    stages = ops.growth_stages(fields, calendar, as_of.date())
    et = _evapotranspiration(spark, root, as_of)
    accepted = (irr.accepted_requests(requests)
                .join(stages.select("field_id", "growth_stage"), "field_id", "left")
                .join(et.select("field_id", "etc_mm_per_day"), "field_id", "left"))
    return irr.plan_requests(accepted, F.col("growth_stage"), F.col("etc_mm_per_day")).drop("requested_at")


def irrigation_from_latest_readings(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Irrigation plan for every field from its latest soil-moisture reading."""
    fields, calendar = _tables(spark, root, "farm_fields", "crop_calendar")
    stages = ops.growth_stages(fields, calendar, as_of.date())
    et = _evapotranspiration(spark, root, as_of)
    moisture = ops.moisture_readings(decoded_sensor_readings(spark, root), fields) \
                  .where(F.col("kafka_time") <= F.lit(as_of).cast("timestamp"))
    latest = moisture.groupBy("field_id").agg(F.max_by(F.struct("value", "kafka_time"),
                                                       F.struct("kafka_time", "topic", "partition", "offset")).alias("_m"))
    joined = (fields.select("field_id")
              .join(latest, "field_id", "left")
              .join(stages.select("field_id", "growth_stage"), "field_id", "left")
              .join(et.select("field_id", "etc_mm_per_day"), "field_id", "left"))
    sm = F.col("_m.value")
    water = F.when(sm.isNotNull(), irr.water_depth(F.col("etc_mm_per_day"), sm))
    mm, mins = irr.recommendation(water)
    return joined.select("field_id", sm.alias("soil_moisture"), F.col("_m.kafka_time").alias("measured_at"),
                         "growth_stage", F.col("etc_mm_per_day").alias("evapotranspiration"), mm, mins)


def irrigation_water_budget(spark: SparkSession, root: str) -> DataFrame:
    """Recommended water per field and day over all answered requests."""
    (requests,) = _tables(spark, root, "irrigation_requests")
    plans = irr.plan_requests(irr.accepted_requests(requests), F.lit(DEFAULT_GROWTH_STAGE),
                              F.lit(DEFAULT_CROP_ET_MM))
    return irr.water_budget(plans)


def irrigation_request_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Requests set aside for missing fields, per UTC day and combination of missing fields."""
    (requests,) = _tables(spark, root, "irrigation_requests")
    return (irr.rejected_requests(requests)
            .groupBy(utc_date(F.col("requested_at")).alias("day"), "missing_fields")
            .agg(F.count(F.lit(1)).alias("requests")))


# ---------------------------------------------------------------- soil moisture

def soil_moisture_forecast(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Next-24-hour soil-moisture outlook of every field from its last 72 hours."""
    (fields,) = _tables(spark, root, "farm_fields")
    return ops.soil_moisture_forecast(decoded_sensor_readings(spark, root), fields, as_of)


def forecast_backtest(spark: SparkSession, root: str, first_day: dt.date = BACKTEST_FIRST_DAY,
                      as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Daily backtest of the trend forecast against the hourly means that followed."""
    (fields,) = _tables(spark, root, "farm_fields")
    return ops.forecast_backtest(decoded_sensor_readings(spark, root), fields, first_day, _last_full_day(as_of))


# ---------------------------------------------------------------- anomalies

def sensor_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistical-outlier readings of every registered field, in detection order."""
    (fields,) = _tables(spark, root, "farm_fields")
    return ops.field_anomaly_report(flagged_readings(spark, root), fields)


# ---------------------------------------------------------------- vegetation and yield

def ndvi_scene_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean NDVI of every field and satellite scene."""
    (pixels,) = _tables(spark, root, "ndvi_pixels")
    return ops.ndvi_scenes(pixels).select("field_id", "scene_id", "captured_at", "satellite",
                                          "pixels", "valid_pixels", "ndvi")


def ndvi_change_between_scenes(spark: SparkSession, root: str) -> DataFrame:
    """NDVI change from each usable scene of a field to the next."""
    (pixels,) = _tables(spark, root, "ndvi_pixels")
    return ops.ndvi_changes(ops.ndvi_scenes(pixels))


def field_ndvi(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Mean NDVI and vegetation class of each field's latest scene."""
    (pixels,) = _tables(spark, root, "ndvi_pixels")
    return ops.latest_field_ndvi(pixels, as_of)


def yield_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-crop straight line of yield on season NDVI with its size and R²."""
    (harvests,) = _tables(spark, root, "harvests")
    return ops.yield_lines(harvests)


def yield_prediction(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Each field's yield predicted from its current NDVI by its crop's line."""
    harvests, pixels, fields = _tables(spark, root, "harvests", "ndvi_pixels", "farm_fields")
    return ops.yield_predictions(fields, ops.latest_field_ndvi(pixels, as_of), ops.yield_lines(harvests))


# ---------------------------------------------------------------- dashboard

def field_dashboard(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """One row per field combining stage, ET, moisture outlook, anomalies, NDVI and yield."""
    fields, calendar, pixels, harvests = _tables(spark, root, "farm_fields", "crop_calendar",
                                                 "ndvi_pixels", "harvests")
    readings = decoded_sensor_readings(spark, root)
    stages = ops.growth_stages(fields, calendar, as_of.date())
    et = ops.evapotranspiration(readings, fields, stages, _last_full_day(as_of))
    outlook = ops.soil_moisture_forecast(readings, fields, as_of)
    anomalies = flagged_readings(spark, root).groupBy("field_id").agg(F.count(F.lit(1)).alias("anomaly_count"))
    ndvi = ops.latest_field_ndvi(pixels, as_of)
    yields = ops.yield_predictions(fields, ndvi, ops.yield_lines(harvests))
    return (fields.select("field_id")
            .join(stages.select("field_id", "growth_stage", "stage_number", "kc"), "field_id", "left")
            .join(et.select("field_id", "et0_mm_per_day", "etc_mm_per_day"), "field_id", "left")
            .join(outlook.select("field_id", F.col("current").alias("current_moisture"),
                                 F.element_at("forecast_24h", 24).alias("moisture_in_24h")), "field_id", "left")
            .join(anomalies, "field_id", "left")
            .join(ndvi.select("field_id", "ndvi", "classification"), "field_id", "left")
            .join(yields.select("field_id", "predicted_yield_kg_per_ha", "confidence"), "field_id", "left")
            .select("field_id", "growth_stage", "stage_number", "kc", "et0_mm_per_day", "etc_mm_per_day",
                    "current_moisture", "moisture_in_24h", F.coalesce("anomaly_count", F.lit(0)).alias("anomaly_count"), "ndvi", "classification",
                    "predicted_yield_kg_per_ha", "confidence"))




def yield_predictor_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train the yield model on harvests whose id is not a multiple of 5, keep it
    (saved under ``model_path``, by default a new folder in the shared one) and predict the held-out harvests."""
    (harvests,) = _tables(spark, root, "harvests")
    examples = yield_examples(harvests)
    held_out = F.pmod(F.col("harvest_id"), F.lit(5)) == 0
    model = train_yield_model(examples.where(~held_out))
    path = model_path or new_folder(spark, "models/yield")
    model.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    return predict_yield(examples.where(held_out), saved).select(
        "harvest_id", F.col("y").alias("yield_kg_per_ha"), "predicted")


def score_fields_with_yield_model(spark: SparkSession, root: str, model_path: str,
                                  as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Apply a kept yield model to every field's current NDVI."""
    pixels, farm = _tables(spark, root, "ndvi_pixels", "farm_fields")
    current = (farm.select("field_id", normalise_crop(F.col("crop_type")).alias("crop_type"))
               .join(ops.latest_field_ndvi(pixels, as_of).select("field_id", F.col("ndvi").alias("x")), "field_id", "left"))
    return predict_yield(current, spark.read.parquet(model_path)).select(
        "field_id", "crop_type", F.col("x").alias("ndvi"),
        F.when(F.col("x").isNotNull(), F.col("predicted")).alias("predicted_yield_kg_per_ha"))


def soil_moisture_forecaster_model(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                                   evaluation_days: int = 7) -> DataFrame:
    """Learned 24-hour moisture forecaster trained on all but the last week, compared
    per field with the trend forecast over that week, and its forecast from ``as_of``."""
    (farm,) = _tables(spark, root, "farm_fields")
    readings = decoded_sensor_readings(spark, root)
    # The hourly series is small (fields x hours); written once, it feeds training,
    # evaluation and the forecast without decoding the broker records again.
    series = write_once(fc.hourly_field_series(readings, farm), "moisture-series")
    rows = fc.training_rows(series)
    first_eval = (as_of - dt.timedelta(days=evaluation_days)).date()
    train = rows.where(F.col("target") < F.lit(dt.datetime.combine(first_eval, dt.time())).cast("timestamp"))
    model = fc.train_forecaster(train)
    model.write().overwrite().save(new_folder(spark, "models/moisture_forecaster"))
    scores = fc.evaluate_against_trend(model, rows, readings, farm, first_eval, _last_full_day(as_of))
    ahead = fc.forecast_next_day(model, rows, as_of)
    return (farm.select("field_id").join(ahead, "field_id", "left").join(scores, "field_id", "left")
            .select("field_id", "current", "forecast_from", "forecast_24h", "learned_mae", "trend_mae", "compared_hours"))


def field_yield_from_model(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                           model_path: str | None = None) -> DataFrame:
    """Train the yield model on every usable harvest, keep it, and predict each
    registered field's yield from its current NDVI."""
    (harvests,) = _tables(spark, root, "harvests")
    path = model_path or new_folder(spark, "models/yield")
    train_yield_model(yield_examples(harvests)).write.mode("overwrite").parquet(path)
    return score_fields_with_yield_model(spark, root, path, as_of)

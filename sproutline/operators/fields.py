"""Per-field agronomy: growth stage, evapotranspiration, soil-moisture outlook,
vegetation index and yield. Every operator answers for all fields at once;
a single field is a filter on the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sproutline.config import ANOMALY_TYPE
from sproutline.functions.agronomy import (
    extraterrestrial_radiation,
    hargreaves_et0,
    ndvi_class,
    normalise_crop,
    penman_monteith_et0,
    pixel_ndvi,
    valid_pixel,
)
from sproutline.functions.times import day_start, hours_between, utc_date, utc_hour
from sproutline.session import write_once


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- growth stage

def growth_stages(fields: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Stage of each field's crop on ``as_of``: the calendar row with
    ``start_day <= age < end_day`` (the latest start if several), matching crops
    trimmed and lower-cased. No match leaves the stage columns null."""
    f = fields.select("field_id", normalise_crop(F.col("crop_type")).alias("crop_type"),
                      F.datediff(F.lit(as_of), F.col("planted_on")).alias("age_days"))
    cal = calendar.select(normalise_crop(F.col("crop_type")).alias("_crop"), "stage_number", "growth_stage",
                          "start_day", "end_day", "kc")
    cond = (f["crop_type"] == cal["_crop"]) & (f["age_days"] >= cal["start_day"]) & (f["age_days"] < cal["end_day"])
    stage = F.struct("start_day", "growth_stage", "stage_number", "kc")
    best = (f.join(cal, cond, "left")
            .groupBy("field_id", "crop_type", "age_days")
            .agg(F.max_by(stage, F.col("start_day")).alias("_s")))
    return best.select(
        "field_id", "crop_type", F.col("age_days").cast("int").alias("age_days"),
        F.col("_s.growth_stage").alias("growth_stage"),
        F.col("_s.stage_number").alias("stage_number"),
        (F.col("age_days") - F.col("_s.start_day")).cast("int").alias("days_in_stage"),
        F.col("_s.kc").alias("kc"),
    )


def crop_coefficients(field_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``kc``, the crop coefficient of the growth stage that a field is in on its ``day``.

    ``field_days`` has ``crop_type`` and ``planted_on``. The calendar becomes one
    row per crop, so that days are looked up without being multiplied by stages.
    """
    stages = calendar.groupBy(normalise_crop(F.col("crop_type")).alias("_crop")).agg(
        F.collect_list(F.struct("start_day", "end_day", "kc")).alias("_stages"))
    age = F.datediff("day", "planted_on")
    current = F.array_max(F.filter("_stages", lambda s: (age >= s["start_day"]) & (age < s["end_day"])))
    return (field_days.join(stages, normalise_crop(F.col("crop_type")) == F.col("_crop"), "left")
            .withColumn("kc", current["kc"]).drop("_crop", "_stages"))


# ---------------------------------------------------------------- evapotranspiration

def daily_temperature_extremes(readings: DataFrame, fields: DataFrame, first_day: dt.date,
                               last_day: dt.date) -> DataFrame:
    """Per registered field and UTC day: min and max air temperature."""
    air = readings.where((F.col("parameter") == "ambient_temp") & F.col("value").isNotNull()
                         & (F.col("kafka_time") >= _ts(dt.datetime.combine(first_day, dt.time())))
                         & (F.col("kafka_time") < _ts(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()))))
    registered = air.join(fields.select("field_id"), "field_id", "left_semi")
    return (registered.groupBy("field_id", utc_date(F.col("kafka_time")).alias("day"))
            .agg(F.min("value").alias("tmin"), F.max("value").alias("tmax")))


def reference_et(extremes: DataFrame, fields: DataFrame) -> DataFrame:
    """Add latitude, Ra and Hargreaves ET0 to per-(field, day) temperature extremes."""
    ra = extraterrestrial_radiation(F.col("latitude_deg"), F.dayofyear("day"))
    return (extremes.join(fields.select("field_id", "latitude_deg"), "field_id")
            .withColumn("ra", ra)
            .withColumn("et0_mm_per_day", hargreaves_et0(F.col("tmin"), F.col("tmax"), F.col("ra"))))


def daily_et0_history(readings: DataFrame, fields: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """ET0 per field and day with readings and a known latitude."""
    et = reference_et(daily_temperature_extremes(readings, fields, first_day, last_day), fields)
    return et.where(F.col("latitude_deg").isNotNull()).select("field_id", "day", "tmin", "tmax", "et0_mm_per_day")


def evapotranspiration(readings: DataFrame, fields: DataFrame, stages: DataFrame, day: dt.date) -> DataFrame:
    """Reference and crop evapotranspiration of every field on ``day``."""
    et = reference_et(daily_temperature_extremes(readings, fields, day, day), fields)
    return (fields.select("field_id")
            .join(et.select("field_id", "et0_mm_per_day"), "field_id", "left")
            .join(stages.select("field_id", "kc"), "field_id", "left")
            .select("field_id", "et0_mm_per_day", "kc",
                    (F.col("kc") * F.col("et0_mm_per_day")).alias("etc_mm_per_day")))


def weather_evapotranspiration(weather: DataFrame, fields: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reference and crop evapotranspiration of registered fields for every day of ``weather``,
    by the energy balance (Penman-Monteith) and each day's own growth stage."""
    days = weather.join(fields.select("field_id", "crop_type", "planted_on"), "field_id")
    et0 = penman_monteith_et0(*map(F.col, ("tmin_c", "tmax_c", "dew_point_c", "wind_speed_ms", "net_radiation_mj_m2", "pressure_kpa")))
    return crop_coefficients(days.withColumn("et0_mm_per_day", et0), calendar).select(
        "field_id", "day", "et0_mm_per_day", "kc", (F.col("kc") * F.col("et0_mm_per_day")).alias("etc_mm_per_day"))


# ---------------------------------------------------------------- soil moisture outlook

def moisture_readings(readings: DataFrame, fields: DataFrame) -> DataFrame:
    """Soil-moisture readings of registered fields with a value."""
    sm = readings.where((F.col("parameter") == "soil_moisture") & F.col("value").isNotNull())
    return sm.join(fields.select("field_id"), "field_id", "left_semi")


def _latest_value() -> Column:
    return F.max_by(F.col("value"), F.struct("kafka_time", "topic", "partition", "offset"))


def trend_forecast(current: Column, slope: Column, horizon: int) -> Column:
    """``horizon`` hourly values continuing the trend, clamped to [0, 100]."""
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)),
                       lambda h: F.least(F.greatest(current + slope * h, F.lit(0.0)), F.lit(100.0)))


def hourly_moments(moisture: DataFrame) -> DataFrame:
    """Per field and UTC hour: what a trend fit over whole hours needs.

    ``_n`` readings, their mean offset into the hour ``_mu`` (in hours) and mean
    value ``_my``, the centred sum of squares of the offsets ``_m2`` and of
    cross products ``_c``, the smallest and largest offset, and the latest
    reading. Every aggregate combines map-side, so a field holding most of the
    readings still ships one small row per hour from each task.
    """
    hour = utc_hour(F.col("kafka_time"))
    u = hours_between(F.col("kafka_time"), hour)
    n = F.count(F.lit(1))
    return moisture.groupBy("field_id", hour.alias("_hour")).agg(
        n.alias("_n"),
        F.avg(u).alias("_mu"),
        F.avg("value").alias("_my"),
        (F.var_pop(u) * n).alias("_m2"),
        (F.covar_pop(u, F.col("value")) * n).alias("_c"),
        F.min(u).alias("_umin"),
        F.max(u).alias("_umax"),
        F.max(F.struct("kafka_time", "topic", "partition", "offset", "value")).alias("_latest"),
    )


def moisture_trends(moisture: DataFrame, origins: DataFrame, lookback_hours: int) -> DataFrame:
    """Per (field_id, as_of) in ``origins``: latest value and least-squares slope
    per hour over ``[as_of - lookback, as_of)``; ``as_of`` must fall on a whole
    UTC hour.

    Readings are first reduced to hourly moments (:func:`hourly_moments`); each
    hour then joins only the origins whose window holds it (an equi-join on the
    day plus a range filter), and the hours of a window are merged exactly with
    the pairwise update for means and centred sums (Chan, Golub and LeVeque,
    1979). The slope is the population covariance over the population
    variance of the hour offsets, and 0.0 when the offsets do not vary, as for
    ``regr_slope`` on the raw readings.
    """
    return hourly_trends(hourly_moments(moisture), origins, lookback_hours)


def hourly_trends(hours: DataFrame, origins: DataFrame, lookback_hours: int) -> DataFrame:
    """:func:`moisture_trends` from the hourly moments of the readings."""
    days = (lookback_hours + 23) // 24 + 1
    keyed = hours.withColumn("_day", utc_date(F.col("_hour"))) \
        .withColumn("_lag", F.explode(F.sequence(F.lit(0), F.lit(days))))
    keyed = keyed.withColumn("_origin_day", F.date_add(F.col("_day"), F.col("_lag")))
    o = origins.withColumn("_origin_day", utc_date(F.col("as_of")))
    joined = keyed.join(o, ["field_id", "_origin_day"]).where(
        (F.col("_hour") >= F.col("as_of") - F.expr(f"INTERVAL {lookback_hours} HOURS"))
        & (F.col("_hour") < F.col("as_of")))
    window = Window.partitionBy("field_id", "as_of")
    x = hours_between(F.col("_hour"), F.col("as_of")) + F.col("_mu")
    n = F.col("_n")
    total = F.sum(n).over(window)
    centred = (joined.withColumn("_x", x)
               .withColumn("_dx", F.col("_x") - F.sum(n * F.col("_x")).over(window) / total)
               .withColumn("_dy", F.col("_my") - F.sum(n * F.col("_my")).over(window) / total))
    m2 = F.sum(F.col("_m2") + n * F.col("_dx") * F.col("_dx"))
    c = F.sum(F.col("_c") + n * F.col("_dx") * F.col("_dy"))
    offset = hours_between(F.col("_hour"), F.col("as_of"))
    varies = F.max(offset + F.col("_umax")) > F.min(offset + F.col("_umin"))
    return centred.groupBy("field_id", "as_of").agg(
        F.max("_latest").getField("value").alias("current"),
        F.when(varies, c / m2).otherwise(F.lit(0.0)).alias("slope_per_hour"),
    )


def soil_moisture_forecast(readings: DataFrame, fields: DataFrame, as_of: dt.datetime,
                           lookback_hours: int = 72, horizon: int = 24) -> DataFrame:
    """24-hour moisture outlook of every field from the trend of its recent readings."""
    moisture = moisture_readings(readings, fields)
    window = moisture.where((F.col("kafka_time") >= _ts(as_of - dt.timedelta(hours=lookback_hours)))
                            & (F.col("kafka_time") < _ts(as_of)))
    x = hours_between(F.col("kafka_time"), _ts(as_of))
    trend = window.groupBy("field_id").agg(
        _latest_value().alias("current"),
        F.coalesce(F.regr_slope(F.col("value"), x), F.lit(0.0)).alias("slope_per_hour"))
    return (fields.select("field_id").join(trend, "field_id", "left")
            .select("field_id", "current", "slope_per_hour",
                    F.when(F.col("current").isNotNull(),
                           trend_forecast(F.col("current"), F.col("slope_per_hour"), horizon)).alias("forecast_24h")))


def forecast_backtest(readings: DataFrame, fields: DataFrame, first_day: dt.date, last_day: dt.date,
                      lookback_hours: int = 72, horizon: int = 24) -> DataFrame:
    """Score the trend forecast made at each midnight against the hourly means that followed."""
    hours = write_once(hourly_moments(moisture_readings(readings, fields)), "hourly-moisture")
    origins = (fields.select("field_id", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
               .withColumn("as_of", day_start(F.col("day"))))
    trends = hourly_trends(hours, origins, lookback_hours)
    hourly = hours.select("field_id", F.col("_hour").alias("hour"), F.col("_my").alias("actual"))
    steps = trends.select("field_id", "as_of", "current", "slope_per_hour",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    steps = steps.withColumn("hour", F.col("as_of") + F.make_dt_interval(hours=F.col("h") - 1)) \
                 .withColumn("forecast", F.least(F.greatest(F.col("current") + F.col("slope_per_hour") * F.col("h"),
                                                            F.lit(0.0)), F.lit(100.0)))
    err = F.col("forecast") - F.col("actual")
    return (steps.join(hourly, ["field_id", "hour"])
            .groupBy("field_id", "as_of")
            .agg(F.count(F.lit(1)).cast("int").alias("compared_hours"),
                 F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))
            .select("field_id", utc_date(F.col("as_of")).alias("day"), "compared_hours", "mae", "bias"))


# ---------------------------------------------------------------- vegetation index

def ndvi_scenes(pixels: DataFrame) -> DataFrame:
    """Mean NDVI of every (field, scene) over its valid pixels."""
    return pixels.groupBy("field_id", "scene_id").agg(
        F.max("captured_at").alias("captured_at"),
        F.max("satellite").alias("satellite"),
        F.count(F.lit(1)).alias("pixels"),
        F.count(F.when(valid_pixel(F.col("red"), F.col("nir")), 1)).alias("valid_pixels"),
        F.avg(pixel_ndvi(F.col("red"), F.col("nir"))).alias("ndvi"),
    )


def latest_field_ndvi(pixels: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each field's latest scene up to ``as_of`` with its mean NDVI and class."""
    scenes = ndvi_scenes(pixels.where(F.col("captured_at") <= _ts(as_of)))
    latest = scenes.groupBy("field_id").agg(
        F.max_by(F.struct("scene_id", "ndvi", "captured_at", "satellite"),
                 F.struct("captured_at", "scene_id")).alias("_s"))
    ndvi = F.col("_s.ndvi")
    return latest.select(
        "field_id", F.col("_s.scene_id").alias("scene_id"), ndvi.alias("ndvi"),
        ndvi_class(ndvi).alias("classification"),
        F.col("_s.captured_at").alias("captured_at"), F.col("_s.satellite").alias("satellite"),
        F.when(ndvi.isNull(), F.lit("no_valid_pixels")).otherwise(F.lit("ok")).alias("status"),
    )


def ndvi_changes(scenes: DataFrame) -> DataFrame:
    """Change of NDVI from each usable scene to the field's next one."""
    usable = scenes.where(F.col("ndvi").isNotNull())
    w = Window.partitionBy("field_id").orderBy("captured_at", "scene_id")
    prev = usable.select("field_id", "scene_id", "ndvi", "captured_at",
                         F.lag("scene_id").over(w).alias("previous_scene_id"),
                         F.lag("ndvi").over(w).alias("previous_ndvi"),
                         F.lag("captured_at").over(w).alias("_prev_at"))
    return prev.where(F.col("previous_scene_id").isNotNull()).select(
        "field_id", "scene_id", "previous_scene_id", "ndvi", "previous_ndvi",
        (F.col("ndvi") - F.col("previous_ndvi")).alias("change"),
        ((F.unix_micros("captured_at") - F.unix_micros("_prev_at")) / F.lit(86_400e6)).alias("days_between"))


# ---------------------------------------------------------------- yield

def yield_lines(harvests: DataFrame) -> DataFrame:
    """Least-squares line of yield on season NDVI per crop, with R²."""
    pts = harvests.select(normalise_crop(F.col("crop_type")).alias("crop_type"),
                          F.col("season_ndvi").alias("x"), F.col("yield_kg_per_ha").alias("y"))
    usable = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(usable, F.col("x")), F.when(usable, F.col("y"))
    agg = pts.groupBy("crop_type").agg(
        F.count(F.when(usable, 1)).alias("n"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"))
    fits = (F.col("n") >= 3) & (F.col("vx") > 0)
    slope = F.when(fits, F.col("cxy") / F.col("vx"))
    return agg.select(
        "crop_type", "n",
        F.when(fits, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(fits & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def yield_predictions(fields: DataFrame, field_ndvi: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply each crop's line to the field's current NDVI."""
    f = fields.select("field_id", normalise_crop(F.col("crop_type")).alias("crop_type"))
    joined = (f.join(field_ndvi.select("field_id", "ndvi"), "field_id", "left")
              .join(lines.where(F.col("slope").isNotNull()), "crop_type", "left"))
    ok = F.col("ndvi").isNotNull() & F.col("slope").isNotNull()
    return joined.select("field_id", "crop_type", "ndvi",
                         F.when(ok, F.col("intercept") + F.col("slope") * F.col("ndvi")).alias("predicted_yield_kg_per_ha"),
                         F.when(ok, F.col("r2")).alias("confidence"))


# ---------------------------------------------------------------- anomaly report

ANOMALY_ITEM = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("field_id", T.StringType()),
    T.StructField("parameter", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("zscore", T.DoubleType()), T.StructField("anomaly_type", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
])


def field_anomaly_report(candidates: DataFrame, fields: DataFrame,
                         since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Per registered field: its anomaly items in detection order and their count.

    ``since``/``until`` bound the reported time range; by default all are listed.
    """
    c = candidates
    if since is not None:
        c = c.where(F.col("kafka_time") >= _ts(since))
    if until is not None:
        c = c.where(F.col("kafka_time") < _ts(until))
    item = F.struct("device_id", "field_id", "parameter", "value", "zscore",
                    F.lit(ANOMALY_TYPE).alias("anomaly_type"), F.col("kafka_time").alias("detected_at"))
    keyed = F.struct(F.col("kafka_time"), "topic", "partition", "offset", item.alias("item"))
    lists = (c.join(fields.select("field_id"), "field_id", "left_semi")
             .groupBy("field_id").agg(F.sort_array(F.collect_list(keyed)).alias("_l")))
    items = F.transform(F.col("_l"), lambda e: e["item"])
    empty = F.array().cast(T.ArrayType(ANOMALY_ITEM))
    return (fields.select("field_id").join(lists, "field_id", "left")
            .select("field_id", F.coalesce(items, empty).alias("anomalies"))
            .withColumn("total_count", F.size("anomalies").cast("long")))

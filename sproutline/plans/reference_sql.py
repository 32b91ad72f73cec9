"""Reference SQL (DuckDB dialect) stating what the jobs compute, over views
named after the tables. The test suite runs these in DuckDB and compares them
with the Spark jobs."""

# Typed readings of the six sensor topics: JSON text fields keep their text,
# value is a JSON number narrowed to 32-bit float, non-objects decode to nulls.
DECODED_READINGS_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS kafka_time,
       CASE WHEN ok THEN json_extract_string(j, '$.device_id') END AS device_id,
       CASE WHEN ok THEN json_extract_string(j, '$.field_id') END AS field_id,
       CASE WHEN ok THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
       CASE WHEN ok THEN json_extract_string(j, '$.parameter') END AS parameter,
       CASE WHEN ok AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(CAST(CAST(json_extract(j, '$.value') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS value,
       CASE WHEN ok THEN json_extract_string(j, '$.unit') END AS unit
FROM (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok
  FROM (SELECT topic, "partition", "offset", "timestamp", decode(value) AS j FROM sensor_records)
)
WHERE topic IN ('sensor.soil_moisture', 'sensor.soil_temp', 'sensor.ambient_temp',
                'sensor.humidity', 'sensor.pressure', 'sensor.solar_radiation')
"""

# Rolling statistics over the latest 100 readings of a key; {keys} is filled in.
_ROLLING_TEMPLATE = """
WITH base AS (
  SELECT *, coalesce(value, 0.0) AS v,
         coalesce(nullif(device_id, ''), 'unknown') AS device_key,
         coalesce(nullif(field_id, ''), 'field1') AS field_key
  FROM ({decoded})
), stats AS (
  SELECT *, count(*) OVER w AS window_count, avg(v) OVER w AS rolling_mean,
         stddev_pop(v) OVER w AS rolling_std, lag(v) OVER o AS prev
  FROM base
  WINDOW o AS (PARTITION BY {keys} ORDER BY kafka_time, topic, "partition", "offset"),
         w AS (PARTITION BY {keys} ORDER BY kafka_time, topic, "partition", "offset"
               ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT *, CASE WHEN rolling_std > 0 AND NOT isnan(rolling_std)
                 THEN abs((v - rolling_mean) / rolling_std) ELSE 0.0 END AS zscore,
         coalesce(v - prev, 0.0) AS delta_value
  FROM stats
)
SELECT topic, "partition", "offset", kafka_time, device_key AS device_id, field_key AS field_id,
       parameter, v AS value, CAST(window_count AS INTEGER) AS window_count, rolling_mean,
       rolling_std, zscore, delta_value, zscore > 3 AND window_count >= 11 AS is_anomaly
FROM scored
"""

BATCH_SCORES_SQL = _ROLLING_TEMPLATE.format(decoded=DECODED_READINGS_SQL, keys="parameter")
FIELD_PARAMETER_SCORES_SQL = _ROLLING_TEMPLATE.format(decoded=DECODED_READINGS_SQL, keys="field_key, parameter")
DEVICE_PARAMETER_SCORES_SQL = _ROLLING_TEMPLATE.format(decoded=DECODED_READINGS_SQL, keys="device_key, parameter")

_SIX = "('soil_moisture', 'soil_temp', 'ambient_temp', 'humidity', 'pressure', 'solar_radiation')"
_ISO_MS = "strftime({c}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"
_NUMBER = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"

# Envelopes built from raw device messages of the four mapped topics.
NORMALIZED_MESSAGES_SQL = f"""
SELECT seq, received_at, 'esp32-c1-01' AS device_id, 'field1' AS field_id,
       {_ISO_MS.format(c="received_at")} AS "timestamp", m.parameter,
       CASE WHEN regexp_extract(payload, {_NUMBER}, 1) <> ''
                 THEN TRY_CAST(regexp_extract(payload, {_NUMBER}, 1) AS DOUBLE)
            WHEN regexp_matches(payload, '^\\s*-Infinity') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_matches(payload, '^\\s*[+]?Infinity') THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST('NaN' AS DOUBLE) END AS value,
       m.unit
FROM device_messages
JOIN (VALUES ('zone1/sensors/temperature', 'ambient_temp', 'C'), ('zone1/sensors/humidity', 'humidity', '%'),
             ('zone1/sensors/pressure', 'pressure', 'hPa'), ('zone1/sensors/soil_moisture', 'soil_moisture', '%'))
     AS m(topic, parameter, unit) USING (topic)
"""

_VALIDATED = f"""
SELECT *, list_filter([
         CASE WHEN device_id IS NULL OR device_id = '' THEN 'device_id' END,
         CASE WHEN field_id IS NULL OR field_id = '' THEN 'field_id' END,
         CASE WHEN "timestamp" IS NULL OR "timestamp" = '' THEN 'timestamp' END,
         CASE WHEN parameter IS NULL OR parameter = '' THEN 'parameter' END,
         CASE WHEN value IS NULL THEN 'value' END,
         CASE WHEN unit IS NULL OR unit = '' THEN 'unit' END], lambda x: x IS NOT NULL) AS missing
FROM (
  SELECT 'device_messages' AS source, * FROM ({NORMALIZED_MESSAGES_SQL})
  UNION ALL
  SELECT 'envelopes' AS source, seq, received_at, device_id, field_id, "timestamp", parameter, value, unit
  FROM envelopes
)
"""

# Both feeds' envelopes with their missing required fields.
VALIDATED_ENVELOPES_SQL = f"""
SELECT source, seq, device_id, field_id, "timestamp", parameter, value, unit, missing, len(missing) = 0 AS is_valid
FROM ({_VALIDATED})
"""

_ROUTED = f"""
SELECT source, seq, received_at,
       CASE WHEN len(missing) > 0 THEN 'sensor.dlq' WHEN parameter IN {_SIX} THEN 'sensor.' || parameter
            ELSE 'sensor.dlq' END AS topic,
       device_id, field_id, "timestamp", parameter, value, unit,
       CASE WHEN len(missing) > 0 THEN 'Missing fields: ' || array_to_string(missing, ', ') END AS error,
       CASE WHEN len(missing) > 0 THEN {_ISO_MS.format(c="received_at")} END AS dlq_at
FROM ({_VALIDATED})
"""

# Every envelope with its destination topic, or its dead-letter error and time.
ROUTED_ENVELOPES_SQL = f"""
SELECT source, seq, topic, device_id, field_id, "timestamp", parameter, value, unit, error, dlq_at FROM ({_ROUTED})
"""

# Dead letters per UTC day, source and error with their share of the day's envelopes.
DEAD_LETTER_SUMMARY_SQL = f"""
WITH r AS (SELECT *, CAST(received_at AS DATE) AS day FROM ({_ROUTED})),
t AS (SELECT day, source, count(*) AS envelopes_total FROM r GROUP BY ALL)
SELECT day, source, error, count(*) AS dead_letters, any_value(envelopes_total) AS envelopes_total,
       count(*) / any_value(envelopes_total) AS share
FROM r JOIN t USING (day, source) WHERE topic = 'sensor.dlq' GROUP BY day, source, error
"""

# Every input message accounted for, per source.
ROUTING_RECONCILIATION_SQL = f"""
WITH r AS (SELECT source, count(*) AS envelopes,
                  count(*) FILTER (WHERE topic <> 'sensor.dlq') AS routed,
                  count(*) FILTER (WHERE topic = 'sensor.dlq' AND error IS NOT NULL) AS dead_missing,
                  count(*) FILTER (WHERE topic = 'sensor.dlq' AND error IS NULL) AS dead_unknown
           FROM ({_ROUTED}) GROUP BY source),
i AS (SELECT 'device_messages' AS source, count(*) AS messages_in,
             count(*) FILTER (WHERE topic NOT IN ('zone1/sensors/temperature', 'zone1/sensors/humidity',
                                                  'zone1/sensors/pressure', 'zone1/sensors/soil_moisture')) AS dropped
      FROM device_messages
      UNION ALL SELECT 'envelopes', count(*), 0 FROM envelopes)
SELECT source, messages_in, dropped, envelopes, routed, dead_missing, dead_unknown,
       messages_in = dropped + envelopes AND envelopes = routed + dead_missing + dead_unknown AS balanced
FROM i JOIN r USING (source)
"""

# Audit of raw device topics.
DEVICE_TOPIC_AUDIT_SQL = f"""
WITH m AS (
  SELECT d.*, p.parameter AS mapped,
         CASE WHEN regexp_extract(payload, {_NUMBER}, 1) <> ''
                   THEN TRY_CAST(regexp_extract(payload, {_NUMBER}, 1) AS DOUBLE)
              WHEN regexp_matches(payload, '^\\s*[+-]?Infinity') THEN CAST('Infinity' AS DOUBLE)
              ELSE CAST('NaN' AS DOUBLE) END AS v
  FROM device_messages d
  LEFT JOIN (VALUES ('zone1/sensors/temperature', 'ambient_temp'), ('zone1/sensors/humidity', 'humidity'),
                    ('zone1/sensors/pressure', 'pressure'), ('zone1/sensors/soil_moisture', 'soil_moisture'))
       AS p(topic, parameter) USING (topic)
)
SELECT topic, count(*) AS messages, count(DISTINCT seq) AS distinct_seq,
       topic = 'zone1/sensors' OR starts_with(topic, 'zone1/sensors/') AS selected,
       any_value(mapped) AS parameter,
       count(*) FILTER (WHERE mapped IS NOT NULL AND isnan(v)) AS payload_nan,
       count(*) FILTER (WHERE mapped IS NOT NULL AND isinf(v)) AS payload_infinite,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM m GROUP BY topic
"""

# Hourly count, mean, min and max per field and parameter.
DOWNSAMPLE_HOURLY_SQL = f"""
SELECT coalesce(nullif(field_id, ''), 'field1') AS field_id, parameter, date_trunc('hour', kafka_time) AS hour,
       count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({DECODED_READINGS_SQL}) WHERE parameter IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

# Field x parameter x day cells of March 1-30 without a reading.
MISSING_CELLS_SQL = f"""
SELECT f.field_id, p.parameter, CAST(d.day AS DATE) AS day
FROM farm_fields f,
     (VALUES ('soil_moisture'), ('soil_temp'), ('ambient_temp'), ('humidity'), ('pressure'), ('solar_radiation')) p(parameter),
     (SELECT range AS day FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) d
EXCEPT
SELECT field_id, parameter, CAST(kafka_time AS DATE) FROM ({DECODED_READINGS_SQL})
"""

# Devices silent for the six hours before 2026-03-31T00:00Z.
DEVICE_SILENCE_SQL = f"""
SELECT device_id, max(kafka_time) AS last_seen,
       arg_max(field_id, row(kafka_time, topic, "partition", "offset")) AS last_field_id,
       count(*) AS records,
       (epoch(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch(max(kafka_time))) / 3600.0 AS silent_hours
FROM ({DECODED_READINGS_SQL}) WHERE device_id IS NOT NULL AND device_id <> ''
GROUP BY device_id HAVING max(kafka_time) < TIMESTAMPTZ '2026-03-30 18:00:00+00'
"""

# Every gap over one hour between consecutive records of a device (direct scan).
DEVICE_OUTAGE_GAPS_SQL = f"""
SELECT device_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM (SELECT device_id, kafka_time AS gap_end,
             lag(kafka_time) OVER (PARTITION BY device_id ORDER BY kafka_time, topic, "partition", "offset") AS gap_start
      FROM ({DECODED_READINGS_SQL}) WHERE device_id IS NOT NULL AND device_id <> '')
WHERE epoch(gap_end) - epoch(gap_start) > 3600
"""

# Growth stage of every field on 2026-03-31.
GROWTH_STAGE_SQL = """
WITH f AS (SELECT field_id, lower(trim(crop_type)) AS crop_type,
                  CAST(DATE '2026-03-31' - planted_on AS INTEGER) AS age_days FROM farm_fields),
c AS (SELECT lower(trim(crop_type)) AS crop, stage_number, growth_stage, start_day, end_day, kc FROM crop_calendar),
m AS (SELECT f.*, c.growth_stage, c.stage_number, c.start_day, c.kc,
             row_number() OVER (PARTITION BY f.field_id ORDER BY c.start_day DESC NULLS LAST) AS rn
      FROM f LEFT JOIN c ON c.crop = f.crop_type AND f.age_days >= c.start_day AND f.age_days < c.end_day)
SELECT field_id, crop_type, age_days, growth_stage, stage_number,
       CAST(age_days - start_day AS INTEGER) AS days_in_stage, kc
FROM m WHERE rn = 1
"""

_REQUESTS = """
SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM irrigation_requests)
WHERE field_id IS NOT NULL AND crop_type IS NOT NULL AND soil_moisture IS NOT NULL
  AND temperature IS NOT NULL AND humidity IS NOT NULL
"""

# Accepted requests with their water depth: NaN moisture needs no water.
_WATER = f"""
SELECT *, greatest(0.0, CAST(4.42 AS DOUBLE) - soil_moisture * 0.1) AS water
FROM ({_REQUESTS}) WHERE isnan(soil_moisture) IS FALSE
UNION ALL
SELECT *, 0.0 AS water FROM ({_REQUESTS}) WHERE isnan(soil_moisture) IS NOT FALSE
"""

# Irrigation answers with the fixed stage and crop ET of 4.42 mm.
IRRIGATION_OPTIMIZER_SQL = f"""
SELECT request_id, field_id, round(water, 2) AS recommended_water_mm,
       CAST(floor(water * 6) AS INTEGER) AS irrigation_duration_mins,
       'Vegetative' AS growth_stage, CAST(4.42 AS DOUBLE) AS evapotranspiration
FROM ({_WATER})
"""

# Recommended water per field and UTC day.
IRRIGATION_WATER_BUDGET_SQL = f"""
SELECT field_id, CAST(requested_at AS DATE) AS day, count(*) AS requests,
       sum(round(water, 2)) AS total_water_mm, sum(CAST(floor(water * 6) AS BIGINT)) AS total_minutes,
       max(round(water, 2)) AS max_water_mm
FROM ({_WATER})
GROUP BY ALL
"""

# Rejected requests per UTC day and combination of missing fields.
IRRIGATION_REJECTIONS_SQL = """
SELECT CAST(requested_at AS DATE) AS day,
       array_to_string(list_filter([CASE WHEN field_id IS NULL THEN 'field_id' END,
                                    CASE WHEN crop_type IS NULL THEN 'crop_type' END,
                                    CASE WHEN soil_moisture IS NULL THEN 'soil_moisture' END,
                                    CASE WHEN temperature IS NULL THEN 'temperature' END,
                                    CASE WHEN humidity IS NULL THEN 'humidity' END], lambda x: x IS NOT NULL), ', ')
         AS missing_fields,
       count(*) AS requests
FROM (SELECT DISTINCT ON (request_id) * FROM irrigation_requests)
WHERE field_id IS NULL OR crop_type IS NULL OR soil_moisture IS NULL OR temperature IS NULL OR humidity IS NULL
GROUP BY ALL
"""

# Mean NDVI per field and scene.
NDVI_SCENES_SQL = """
SELECT field_id, scene_id, max(captured_at) AS captured_at, max(satellite) AS satellite, count(*) AS pixels,
       count(*) FILTER (WHERE red IS NOT NULL AND nir IS NOT NULL AND red + nir <> 0) AS valid_pixels,
       avg(CASE WHEN red IS NOT NULL AND nir IS NOT NULL AND red + nir <> 0 THEN (nir - red) / (nir + red) END) AS ndvi
FROM ndvi_pixels GROUP BY field_id, scene_id
"""

# Latest scene per field up to 2026-03-31T00:00Z with its class.
FIELD_NDVI_SQL = """
WITH s AS (
  SELECT field_id, scene_id, max(captured_at) AS captured_at, max(satellite) AS satellite,
         avg(CASE WHEN red IS NOT NULL AND nir IS NOT NULL AND red + nir <> 0 THEN (nir - red) / (nir + red) END) AS ndvi
  FROM ndvi_pixels WHERE captured_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY field_id, scene_id),
l AS (SELECT *, row_number() OVER (PARTITION BY field_id ORDER BY captured_at DESC, scene_id DESC) AS rn FROM s)
SELECT field_id, scene_id, ndvi,
       CASE WHEN ndvi < 0.2 THEN 'Bare Soil' WHEN ndvi < 0.4 THEN 'Sparse Vegetation'
            WHEN ndvi < 0.6 THEN 'Moderate Vegetation' WHEN ndvi IS NOT NULL THEN 'Healthy Vegetation' END AS classification,
       captured_at, satellite, CASE WHEN ndvi IS NULL THEN 'no_valid_pixels' ELSE 'ok' END AS status
FROM l WHERE rn = 1
"""

# Per-crop least-squares line of yield on season NDVI.
YIELD_FIT_SQL = """
WITH p AS (SELECT lower(trim(crop_type)) AS crop_type,
                  CASE WHEN season_ndvi IS NOT NULL AND yield_kg_per_ha IS NOT NULL THEN season_ndvi END AS x,
                  CASE WHEN season_ndvi IS NOT NULL AND yield_kg_per_ha IS NOT NULL THEN yield_kg_per_ha END AS y
           FROM harvests),
a AS (SELECT crop_type, count(x) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(y, x) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM p GROUP BY crop_type)
SELECT crop_type, n,
       CASE WHEN n >= 3 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 3 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""

# Readings, anomalies and rate per UTC day, field and parameter.
ANOMALY_COUNTS_DAILY_SQL = f"""
SELECT CAST(kafka_time AS DATE) AS day, field_id, parameter, count(*) AS readings,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate, max(zscore) AS max_zscore
FROM ({BATCH_SCORES_SQL}) GROUP BY ALL
"""

# Flag counts per parameter at z-score thresholds 2 to 4.
THRESHOLD_SWEEP_SQL = f"""
SELECT parameter, k AS threshold, count(*) AS readings,
       count(*) FILTER (WHERE zscore > k AND window_count - 1 > k * k) AS flagged,
       count(*) FILTER (WHERE zscore > k AND window_count - 1 > k * k) / count(*) AS share
FROM ({BATCH_SCORES_SQL}), (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) t(k)
GROUP BY parameter, k
"""

_RA = """(1440 / pi()) * 0.0820 * (1 + 0.033 * cos(2 * pi() * {j} / 365))
        * (acos(greatest(-1.0, least(1.0, -tan(radians(latitude_deg)) * tan(0.409 * sin(2 * pi() * {j} / 365 - 1.39)))))
           * sin(radians(latitude_deg)) * sin(0.409 * sin(2 * pi() * {j} / 365 - 1.39))
           + cos(radians(latitude_deg)) * cos(0.409 * sin(2 * pi() * {j} / 365 - 1.39))
             * sin(acos(greatest(-1.0, least(1.0, -tan(radians(latitude_deg)) * tan(0.409 * sin(2 * pi() * {j} / 365 - 1.39)))))))"""

# Hargreaves ET0 per field and day of March 1-30 from air-temperature extremes.
DAILY_ET0_SQL = f"""
WITH t AS (SELECT field_id, CAST(kafka_time AS DATE) AS day, min(value) AS tmin, max(value) AS tmax
           FROM ({DECODED_READINGS_SQL})
           WHERE parameter = 'ambient_temp' AND value IS NOT NULL
             AND kafka_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND kafka_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'
             AND field_id IN (SELECT field_id FROM farm_fields)
           GROUP BY ALL)
SELECT field_id, day, tmin, tmax,
       0.0023 * ((tmax + tmin) / 2 + 17.8) * sqrt(tmax - tmin) * 0.408 * {_RA.format(j="dayofyear(day)")} AS et0_mm_per_day
FROM t JOIN farm_fields USING (field_id) WHERE latitude_deg IS NOT NULL
"""

# Reference and crop ET of every field for 2026-03-30.
EVAPOTRANSPIRATION_SQL = f"""
WITH e AS (SELECT field_id, et0_mm_per_day FROM ({DAILY_ET0_SQL}) WHERE day = DATE '2026-03-30')
SELECT f.field_id, e.et0_mm_per_day, g.kc, g.kc * e.et0_mm_per_day AS etc_mm_per_day
FROM farm_fields f LEFT JOIN e USING (field_id) LEFT JOIN ({GROWTH_STAGE_SQL}) g USING (field_id)
"""

# Daily crop water volume from ETc and area.
CROP_WATER_DEMAND_SQL = f"""
SELECT field_id, area_ha, etc_mm_per_day, etc_mm_per_day * area_ha * 10 AS water_m3_per_day
FROM ({EVAPOTRANSPIRATION_SQL}) JOIN farm_fields USING (field_id) WHERE etc_mm_per_day IS NOT NULL
"""

# Fields and area per crop and growth stage.
GROWTH_STAGE_DISTRIBUTION_SQL = f"""
SELECT crop_type, growth_stage, count(*) AS fields, sum(area_ha) AS total_area_ha,
       avg(days_in_stage) AS mean_days_in_stage
FROM ({GROWTH_STAGE_SQL}) JOIN (SELECT field_id, area_ha FROM farm_fields) USING (field_id)
GROUP BY ALL
"""

# Trend forecast of soil moisture from the 72 hours before 2026-03-31T00:00Z.
SOIL_MOISTURE_TREND_SQL = f"""
WITH r AS (SELECT * FROM ({DECODED_READINGS_SQL})
           WHERE parameter = 'soil_moisture' AND value IS NOT NULL
             AND kafka_time >= TIMESTAMPTZ '2026-03-28 00:00:00+00' AND kafka_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'
             AND field_id IN (SELECT field_id FROM farm_fields)),
t AS (SELECT field_id, arg_max(value, row(kafka_time, topic, "partition", "offset")) AS current,
             coalesce(regr_slope(value, (epoch(kafka_time) - epoch(TIMESTAMPTZ '2026-03-31 00:00:00+00')) / 3600.0), 0.0)
               AS slope_per_hour
      FROM r GROUP BY field_id)
SELECT f.field_id, current, slope_per_hour,
       CASE WHEN current IS NOT NULL THEN
            list_transform(range(1, 25), lambda h: least(greatest(current + slope_per_hour * h, 0.0), 100.0)) END
         AS forecast_24h
FROM farm_fields f LEFT JOIN t USING (field_id)
"""

# NDVI change between consecutive usable scenes of a field.
NDVI_CHANGES_SQL = f"""
SELECT field_id, scene_id, previous_scene_id, ndvi, previous_ndvi, ndvi - previous_ndvi AS change,
       (epoch(captured_at) - epoch(previous_at)) / 86400.0 AS days_between
FROM (SELECT *, lag(scene_id) OVER w AS previous_scene_id, lag(ndvi) OVER w AS previous_ndvi,
             lag(captured_at) OVER w AS previous_at
      FROM ({NDVI_SCENES_SQL}) WHERE ndvi IS NOT NULL
      WINDOW w AS (PARTITION BY field_id ORDER BY captured_at, scene_id))
WHERE previous_scene_id IS NOT NULL
"""

# Yield predicted from current NDVI by each crop's line.
YIELD_PREDICTION_SQL = f"""
SELECT f.field_id, lower(trim(f.crop_type)) AS crop_type, n.ndvi,
       CASE WHEN n.ndvi IS NOT NULL AND y.slope IS NOT NULL THEN y.intercept + y.slope * n.ndvi END
         AS predicted_yield_kg_per_ha,
       CASE WHEN n.ndvi IS NOT NULL AND y.slope IS NOT NULL THEN y.r2 END AS confidence
FROM farm_fields f LEFT JOIN ({FIELD_NDVI_SQL}) n USING (field_id)
LEFT JOIN ({YIELD_FIT_SQL}) y ON y.crop_type = lower(trim(f.crop_type))
"""

# Quality profile of broker records per topic and UTC day, all topics.
SENSOR_RECORD_QUALITY_SQL = """
WITH d AS (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok,
         lag(value) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_value,
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_offset
  FROM (SELECT *, decode(value) AS j FROM sensor_records)),
e AS (
  SELECT topic, CAST("timestamp" AS DATE) AS day,
         prev_offset = "offset" - 1 AND prev_value = value AS retry,
         CASE WHEN ok THEN json_extract_string(j, '$.device_id') END AS device_id,
         CASE WHEN ok THEN json_extract_string(j, '$.field_id') END AS field_id,
         CASE WHEN ok THEN json_extract_string(j, '$.parameter') END AS parameter,
         CASE WHEN ok AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 END AS value,
         NOT ok AS malformed
  FROM d)
SELECT topic, day, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE NOT malformed AND parameter IS NULL) AS null_parameter,
       count(*) FILTER (WHERE NOT malformed AND parameter IS NOT NULL AND 'sensor.' || parameter <> topic)
         AS parameter_mismatch,
       count(*) FILTER (WHERE NOT malformed AND value IS NULL) AS null_value,
       count(*) FILTER (WHERE NOT malformed AND (device_id IS NULL OR device_id = '')) AS missing_device,
       count(*) FILTER (WHERE NOT malformed AND (field_id IS NULL OR field_id = '')) AS missing_field,
       count(*) FILTER (WHERE coalesce(retry, false)) AS retries
FROM e GROUP BY topic, day
"""

_MOISTURE = f"""
SELECT * FROM ({DECODED_READINGS_SQL})
WHERE parameter = 'soil_moisture' AND value IS NOT NULL AND field_id IN (SELECT field_id FROM farm_fields)
"""

# Trend forecast made at each midnight of March 4-30 against the hourly means that followed.
FORECAST_BACKTEST_SQL = f"""
WITH r AS ({_MOISTURE}),
o AS (SELECT f.field_id, CAST(d.range AS DATE) AS day, CAST(CAST(d.range AS DATE) AS TIMESTAMPTZ) AS as_of
      FROM farm_fields f, range(DATE '2026-03-04', DATE '2026-03-31', INTERVAL 1 DAY) d),
t AS (SELECT o.field_id, o.day, o.as_of,
             arg_max(r.value, row(r.kafka_time, r.topic, r."partition", r."offset")) AS current,
             coalesce(regr_slope(r.value, (epoch(r.kafka_time) - epoch(o.as_of)) / 3600.0), 0.0) AS slope
      FROM o JOIN r ON r.field_id = o.field_id AND r.kafka_time >= o.as_of - INTERVAL 72 HOUR AND r.kafka_time < o.as_of
      GROUP BY o.field_id, o.day, o.as_of),
h AS (SELECT field_id, date_trunc('hour', kafka_time) AS hour, avg(value) AS actual FROM r GROUP BY ALL),
s AS (SELECT t.field_id, t.day, least(greatest(current + slope * g.range, 0.0), 100.0) AS fc,
             t.as_of + (g.range - 1) * INTERVAL 1 HOUR AS hour
      FROM t, range(1, 25) g)
SELECT s.field_id, s.day, CAST(count(*) AS INTEGER) AS compared_hours, avg(abs(fc - actual)) AS mae,
       avg(fc - actual) AS bias
FROM s JOIN h USING (field_id, hour) GROUP BY s.field_id, s.day
"""

# Lag of envelope event times behind broker times per device.
LATE_READINGS_SQL = f"""
WITH e AS (
  SELECT coalesce(nullif(device_id, ''), 'unknown') AS device_id, kafka_time,
         CASE WHEN regexp_full_match("timestamp",
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                   THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
              WHEN regexp_full_match("timestamp", '[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) <= 253402300799
                   THEN to_timestamp(CAST("timestamp" AS BIGINT)) END AS ev
  FROM ({DECODED_READINGS_SQL})),
l AS (SELECT *, (epoch_us(kafka_time) - epoch_us(ev)) / 1e6 AS lag FROM e)
SELECT device_id, count(*) AS records, count(*) FILTER (WHERE ev IS NULL) AS unparseable,
       count(*) FILTER (WHERE lag > 600) AS late, count(*) FILTER (WHERE lag < -60) AS ahead,
       max(lag) AS max_lag_seconds
FROM l GROUP BY device_id
"""

_FIELD_REQUESTS = f"""
SELECT r.*, g.growth_stage, e.etc_mm_per_day
FROM ({_REQUESTS}) r
LEFT JOIN ({GROWTH_STAGE_SQL}) g USING (field_id)
LEFT JOIN ({EVAPOTRANSPIRATION_SQL}) e USING (field_id)
"""

_FIELD_WATER = f"""
SELECT *, CASE WHEN etc_mm_per_day IS NOT NULL THEN greatest(0.0, etc_mm_per_day - soil_moisture * 0.1) END AS water
FROM ({_FIELD_REQUESTS}) WHERE isnan(soil_moisture) IS FALSE
UNION ALL
SELECT *, CASE WHEN etc_mm_per_day IS NOT NULL THEN 0.0 END AS water
FROM ({_FIELD_REQUESTS}) WHERE isnan(soil_moisture) IS NOT FALSE
"""

# Irrigation answers with each field's own stage and crop ET.
IRRIGATION_FROM_FIELDS_SQL = f"""
SELECT request_id, field_id, round(water, 2) AS recommended_water_mm,
       TRY_CAST(floor(water * 6) AS INTEGER) AS irrigation_duration_mins,
       growth_stage, etc_mm_per_day AS evapotranspiration
FROM ({_FIELD_WATER})
"""

# Irrigation plan per field from its latest soil-moisture reading before 2026-03-31T00:00Z.
IRRIGATION_FROM_LATEST_SQL = f"""
WITH m AS (SELECT field_id, arg_max(value, row(kafka_time, topic, "partition", "offset")) AS soil_moisture,
                  max(kafka_time) AS measured_at
           FROM ({_MOISTURE}) WHERE kafka_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY field_id),
w AS (SELECT f.field_id, m.soil_moisture, m.measured_at, g.growth_stage, e.etc_mm_per_day AS evapotranspiration,
             CASE WHEN m.soil_moisture IS NULL OR e.etc_mm_per_day IS NULL THEN NULL
                  WHEN isnan(m.soil_moisture) IS NOT FALSE THEN 0.0
                  ELSE greatest(0.0, e.etc_mm_per_day - m.soil_moisture * 0.1) END AS water
      FROM farm_fields f LEFT JOIN m USING (field_id) LEFT JOIN ({GROWTH_STAGE_SQL}) g USING (field_id)
      LEFT JOIN ({EVAPOTRANSPIRATION_SQL}) e USING (field_id))
SELECT field_id, soil_moisture, measured_at, growth_stage, evapotranspiration,
       round(water, 2) AS recommended_water_mm, TRY_CAST(floor(water * 6) AS INTEGER) AS irrigation_duration_mins
FROM w
"""

# Flagged readings with their decoded fields as they arrived (no defaults).
ANOMALY_CANDIDATES_SQL = f"""
SELECT d.topic, d."partition", d."offset", d.kafka_time, d.device_id, d.field_id, d."timestamp",
       d.parameter, d.value, d.unit, round(s.zscore, 4) AS zscore,
       'statistical_outlier' AS anomaly_type, true AS is_anomaly
FROM ({DECODED_READINGS_SQL}) d JOIN ({BATCH_SCORES_SQL}) s USING (topic, "partition", "offset")
WHERE s.is_anomaly
"""

# Every scored reading as a time-series point.
TIMESERIES_POINTS_SQL = f"""
SELECT topic, "partition", "offset", kafka_time AS time, device_id, field_id, parameter, value,
       round(zscore, 4) AS zscore, round(rolling_mean, 4) AS rolling_mean,
       round(delta_value, 4) AS delta_value, is_anomaly
FROM ({BATCH_SCORES_SQL})
"""

# Each registered field's flagged readings in arrival order, with their count.
SENSOR_ANOMALY_REPORT_SQL = f"""
WITH a AS ({ANOMALY_CANDIDATES_SQL})
SELECT f.field_id,
       coalesce(list({{'device_id': a.device_id, 'field_id': a.field_id, 'parameter': a.parameter,
                      'value': a.value, 'zscore': a.zscore, 'anomaly_type': a.anomaly_type,
                      'detected_at': a.kafka_time}}
                     ORDER BY a.kafka_time, a.topic, a."partition", a."offset")
                  FILTER (WHERE a.topic IS NOT NULL), []) AS anomalies,
       count(a.topic) AS total_count
FROM farm_fields f LEFT JOIN a ON a.field_id = f.field_id
GROUP BY f.field_id
"""

# One row per field gathering the stage, ET, moisture outlook, anomalies, NDVI and yield answers.
FIELD_DASHBOARD_SQL = f"""
SELECT f.field_id, g.growth_stage, g.stage_number, g.kc, e.et0_mm_per_day, e.etc_mm_per_day,
       m.current AS current_moisture, m.forecast_24h[24] AS moisture_in_24h,
       r.total_count AS anomaly_count, n.ndvi, n.classification,
       y.predicted_yield_kg_per_ha, y.confidence
FROM farm_fields f
LEFT JOIN ({GROWTH_STAGE_SQL}) g USING (field_id)
LEFT JOIN ({EVAPOTRANSPIRATION_SQL}) e USING (field_id)
LEFT JOIN ({SOIL_MOISTURE_TREND_SQL}) m USING (field_id)
LEFT JOIN ({SENSOR_ANOMALY_REPORT_SQL}) r USING (field_id)
LEFT JOIN ({FIELD_NDVI_SQL}) n USING (field_id)
LEFT JOIN ({YIELD_PREDICTION_SQL}) y USING (field_id)
"""

# Every record of the sensor topics with the first check it fails, null for clean readings.
CLEAN_READINGS_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", value AS raw, decode(value) AS j FROM sensor_records),
d AS (SELECT d.*, r.j, r.raw = p.raw AS retry,
             CASE WHEN regexp_full_match("timestamp",
                       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
                       THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
                  WHEN regexp_full_match("timestamp", '[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) <= 9223372036854
                       THEN to_timestamp(CAST("timestamp" AS BIGINT)) END AS event_time,
             list_filter([CASE WHEN coalesce(device_id, '') = '' THEN 'device_id' END, CASE WHEN coalesce(field_id, '') = '' THEN 'field_id' END,
                          CASE WHEN coalesce("timestamp", '') = '' THEN 'timestamp' END, CASE WHEN coalesce(parameter, '') = '' THEN 'parameter' END,
                          CASE WHEN d.value IS NULL THEN 'value' END, CASE WHEN coalesce(unit, '') = '' THEN 'unit' END],
                         lambda x: x IS NOT NULL) AS missing
      FROM ({DECODED_READINGS_SQL}) d JOIN r USING (topic, "partition", "offset")
      LEFT JOIN r p ON p.topic = d.topic AND p."partition" = d."partition" AND p."offset" = d."offset" - 1)
SELECT topic, "partition", "offset", event_time, device_id, field_id, parameter, value, unit,
       CASE WHEN retry THEN 'retry'
            WHEN NOT json_valid(j) OR json_type(CASE WHEN json_valid(j) THEN j END) <> 'OBJECT' THEN 'malformed'
            WHEN len(missing) > 0 THEN 'Missing fields: ' || array_to_string(missing, ', ')
            WHEN parameter NOT IN {_SIX} THEN 'Unknown parameter'
            WHEN event_time IS NULL THEN 'Bad timestamp' END AS reject_reason
FROM d
"""

# Dead letters after repair: known defaults filled, complete ones bound for their topic.
REPLAYED_LETTERS_SQL = f"""
WITH l AS (SELECT * REPLACE (CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS value) FROM ({_ROUTED})
           WHERE topic = 'sensor.dlq'),
f AS (SELECT CASE WHEN error IS NULL THEN device_id ELSE coalesce(nullif(device_id, ''), 'unknown') END AS device_id,
             CASE WHEN error IS NULL THEN field_id ELSE coalesce(nullif(field_id, ''), 'field1') END AS field_id,
             CASE WHEN error IS NULL THEN "timestamp" ELSE coalesce(nullif("timestamp", ''), dlq_at) END AS "timestamp",
             parameter, value,
             CASE WHEN error IS NULL THEN unit ELSE coalesce(nullif(unit, ''), map {{
                 'soil_moisture': '%', 'soil_temp': 'C', 'ambient_temp': 'C', 'humidity': '%', 'pressure': 'hPa',
                 'solar_radiation': 'W/m2'}}[parameter], unit) END AS unit, error
      FROM l)
SELECT CASE WHEN parameter IN {_SIX} AND value IS NOT NULL AND unit <> '' THEN 'sensor.' || parameter ELSE 'sensor.dlq' END AS topic, *
FROM f
"""

# Daily evapotranspiration by the energy balance, with each day's crop coefficient.
WEATHER_EVAPOTRANSPIRATION_SQL = """
WITH w AS (SELECT *, (tmin_c + tmax_c) / 2 AS t, 0.000665 * pressure_kpa AS g,
                  (0.6108 * exp(17.27 * tmin_c / (tmin_c + 237.3)) + 0.6108 * exp(17.27 * tmax_c / (tmax_c + 237.3))) / 2
                  - 0.6108 * exp(17.27 * dew_point_c / (dew_point_c + 237.3)) AS deficit
           FROM weather_daily),
e AS (SELECT *, 4098 * 0.6108 * exp(17.27 * t / (t + 237.3)) / (t + 237.3) ** 2 AS s FROM w),
k AS (SELECT e.field_id, day, (0.408 * s * net_radiation_mj_m2 + g * 900 / (t + 273) * wind_speed_ms * deficit)
                              / (s + g * (1 + 0.34 * wind_speed_ms)) AS et0_mm_per_day,
             (SELECT arg_max(kc, start_day) FROM crop_calendar c
              WHERE lower(trim(c.crop_type)) = lower(trim(f.crop_type))
                AND day - planted_on >= start_day AND day - planted_on < end_day) AS kc
      FROM e JOIN farm_fields f USING (field_id))
SELECT *, kc * et0_mm_per_day AS etc_mm_per_day FROM k
"""

# Both feeds' routed readings scored against the latest 100 of their parameter.
DEVICE_FEED_SCORES_SQL = f"""
WITH b AS (SELECT *, CASE WHEN isnan(x) OR isinf(x) THEN 0.0 ELSE x END AS v
           FROM (SELECT *, CAST(CASE WHEN abs(value) > 3.4028235677973366e38 THEN 'inf'::DOUBLE ELSE value END AS FLOAT)::DOUBLE AS x
                 FROM ({_ROUTED}) WHERE topic <> 'sensor.dlq')),
s AS (SELECT *, count(*) OVER w AS n, avg(v) OVER w AS m, stddev_pop(v) OVER w AS d, lag(v) OVER o AS prev FROM b
      WINDOW o AS (PARTITION BY parameter ORDER BY received_at, source, seq),
             w AS (PARTITION BY parameter ORDER BY received_at, source, seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)),
z AS (SELECT *, CASE WHEN d > 0 THEN abs((v - m) / d) ELSE 0.0 END AS z FROM s)
SELECT source, seq, received_at AS time, device_id, field_id, parameter, v AS value, round(z, 4) AS zscore,
       round(m, 4) AS rolling_mean, round(coalesce(v - prev, 0.0), 4) AS delta_value, z > 3 AND n >= 11 AS is_anomaly
FROM z
"""

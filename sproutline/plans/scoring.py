"""Scoring jobs: decode broker records and score each reading against the
latest 100 readings of its key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.config import ANOMALY_TYPE, DEAD_LETTER_TOPIC, RECORD_ORDER, ZSCORE_THRESHOLD
from sproutline.functions.numbers import is_finite, null_if_not_finite, round_half_even
from sproutline.operators.decode import decode_readings, fill_defaults
from sproutline.operators.ingest import broker_records
from sproutline.operators.rolling import anomaly_candidates as candidate_rows
from sproutline.operators.rolling import classify_readings, flag_anomalies, rolling_scores, timeseries_points
from sproutline.plans.ingestion import publish, routed_feeds
from sproutline.session import new_folder, use_utc, write_once
from sproutline.sources.sinks import anomaly_alerts, write_alerts, write_timeseries
from sproutline.sources.tables import read_table, scan_sensor_topics

SCORE_COLUMNS = ("topic", "partition", "offset", "kafka_time", "device_id", "field_id", "parameter",
                 "value", "window_count", "rolling_mean", "rolling_std", "zscore", "delta_value", "is_anomaly")
KEY_COLUMNS = ("device_key", "field_key", "parameter")
DECODED_COLUMNS = ("device_id", "field_id", "timestamp", "parameter", "value", "unit")
REPORT_AS_OF = dt.datetime(2026, 3, 31)


def decoded_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_readings(scan_sensor_topics(read_table(spark, root, "sensor_records")))


def scored_readings(spark: SparkSession, root: str, keys: Sequence[str] = ("parameter",),
                    threshold: float = ZSCORE_THRESHOLD, columns: Sequence[str] = KEY_COLUMNS,
                    measured_only: bool = False) -> DataFrame:
    """Decoded readings with defaults, rolling statistics and the anomaly flag.

    ``keys`` name the window key among ``parameter``, ``device_key`` (device id
    after its default) and ``field_key`` (field id after its default).
    ``columns`` are those the caller reads besides the keys, the record's order
    and its scored value. ``measured_only`` leaves out readings without a value,
    which otherwise count as 0.0. The typed readings are written once, so that
    sampling them for ranges does not parse their JSON again.
    """
    readings = decoded_sensor_readings(spark, root)
    if measured_only:
        readings = readings.where(F.col("value").isNotNull())
    needed = fill_defaults(readings).select(*dict.fromkeys([*keys, *RECORD_ORDER, "v", *columns]))
    return flag_anomalies(rolling_scores(write_once(needed, "readings"), keys=keys), threshold)


def _score_output(scored: DataFrame, *more: str) -> DataFrame:
    return scored.select(
        "topic", "partition", "offset", "kafka_time",
        F.col("device_key").alias("device_id"), F.col("field_key").alias("field_id"),
        "parameter", F.col("v").alias("value"),
        "window_count", "rolling_mean", "rolling_std", "zscore", "delta_value", "is_anomaly", *more,
    )


def decode_sensor_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the six sensor topics, one row per broker record."""
    return decoded_sensor_readings(spark, root)


def batch_score_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading scored against the latest 100 readings of its parameter."""
    return _score_output(scored_readings(spark, root, keys=("parameter",)))


def rolling_scores_by_field_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Every reading scored against the latest 100 readings of its field and parameter."""
    return _score_output(scored_readings(spark, root, keys=("field_key", "parameter")))


def rolling_scores_by_device_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Every reading scored against the latest 100 readings of its device and parameter."""
    return _score_output(scored_readings(spark, root, keys=("device_key", "parameter")))


def score_measured_readings(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                            target: str | None = None) -> DataFrame:
    """Scores of the readings that hold a value, stamped with the processing time.

    Readings without one would score as 0.0 and raise false alerts. Alerts are
    appended to the JSON sink ``target``.
    """
    scored = scored_readings(spark, root, columns=(*KEY_COLUMNS, *DECODED_COLUMNS), measured_only=True)
    scored = write_once(classify_readings(scored, as_of), "scored")
    write_alerts(anomaly_alerts(candidate_rows(scored)), target or new_folder(spark, "sinks/anomaly_candidates"))
    return _score_output(scored, "processed_at")


def score_device_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole path from device messages and ready-made envelopes to scored points, in one run.

    Below ``target`` (default: a new folder in the shared one) it appends every
    envelope to its topic or the dead letters (``topics``), replaces the points
    table (``points``) and appends anomaly alerts (``alerts``). Readings are
    scored against the latest 100 of their parameter in order of arrival, at the
    precision of broker values; NaN and infinite values score as 0.0. Returns
    the points with the source and number of their message.
    """
    path = target or new_folder(spark, "device_feed")
    routed = write_once(routed_feeds(spark, root), "routed")
    publish(broker_records(routed), f"{path}/topics")
    value = F.col("value").cast("float").cast("double")
    readings = routed.where(F.col("topic") != DEAD_LETTER_TOPIC).withColumn("v", F.when(is_finite(value), value).otherwise(0.0))
    scored = flag_anomalies(rolling_scores(readings, order=("received_at", "source", "seq")))
    scored = write_once(scored.withColumnRenamed("received_at", "kafka_time"), "scored")
    candidates = scored.where("is_anomaly").select(
        "source", "seq", "topic", "kafka_time", "device_id", "field_id", "timestamp", "parameter",
        null_if_not_finite(F.col("value")).alias("value"), "unit", round_half_even(F.col("zscore"), 4).alias("zscore"),
        F.lit(ANOMALY_TYPE).alias("anomaly_type"), "is_anomaly")
    write_alerts(anomaly_alerts(candidates, record=("source", "seq")), f"{path}/alerts")
    points = scored.select(
        "source", "seq", F.col("kafka_time").alias("time"), "device_id", "field_id", "parameter", F.col("v").alias("value"),
        *(round_half_even(F.col(c), 4).alias(c) for c in ("zscore", "rolling_mean", "delta_value")), "is_anomaly")
    return write_timeseries(points, f"{path}/points")


def flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings flagged as statistical outliers, with their decoded fields."""
    return candidate_rows(scored_readings(spark, root, columns=DECODED_COLUMNS))


def anomaly_candidates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Readings flagged as statistical outliers; each is also appended as a JSON
    alert to the sink ``target`` (default: a new folder in the shared one)."""
    flagged = write_once(flagged_readings(spark, root), "flagged")
    write_alerts(anomaly_alerts(flagged), target or new_folder(spark, "sinks/anomaly_candidates"))
    return flagged


def anomaly_alert_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """JSON alert messages for the anomaly-candidates topic, one per flagged reading.

    The messages are appended to the JSON sink ``target`` (default:
    a new folder in the shared one) and
    returned as written.
    """
    alerts = anomaly_alerts(flagged_readings(spark, root))
    path = target or new_folder(spark, "sinks/anomaly_candidates")
    write_alerts(alerts, path)
    return spark.read.schema(alerts.schema).json(path)


def timeseries_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Time-series points of every reading, as the stream would store them."""
    return timeseries_points(scored_readings(spark, root))

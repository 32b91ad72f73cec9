"""Batch and streaming scans of the telemetry tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Scans select
columns and filter early so that Spark pushes both into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.config import DEVICE_TOPIC_FILTER, SENSOR_TOPICS
from sproutline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a file stream (oldest file first)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_filter(topic_col, pattern: str = DEVICE_TOPIC_FILTER):
    """MQTT topic-filter match for a filter ending in '/#' (case-sensitive, untrimmed).

    ``a/b/#`` matches ``a/b`` itself and every topic below it.
    """
    if not pattern.endswith("/#"):
        return topic_col == pattern
    prefix = pattern[:-2]
    return (topic_col == prefix) | topic_col.startswith(prefix + "/")


def scan_sensor_topics(records: DataFrame, topics: Iterable[str] = SENSOR_TOPICS) -> DataFrame:
    """Broker records of the subscribed sensor topics (dead letters and alerts excluded)."""
    return records.where(F.col("topic").isin(list(topics)))


def scan_device_messages(messages: DataFrame, pattern: str = DEVICE_TOPIC_FILTER) -> DataFrame:
    """Raw device messages whose MQTT topic matches the bridge's subscription."""
    return messages.where(topic_filter(F.col("topic"), pattern))

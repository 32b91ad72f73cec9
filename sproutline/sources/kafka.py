"""Kafka transport for the broker topics (needs the spark-sql-kafka connector on
the classpath). Records come out with the columns of the ``sensor_records``
table, so every job runs unchanged on a live broker or on landed files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.config import SENSOR_TOPICS


def read_sensor_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str] = SENSOR_TOPICS,
                       starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the sensor topics as a stream of ``(topic, partition, offset, timestamp, value)``.

    ``max_offsets_per_trigger`` caps a micro-batch so a backlog is worked off in
    bounded batches instead of one that does not fit in memory.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def read_sensor_batch(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str] = SENSOR_TOPICS,
                      starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """The retained history of the sensor topics as a batch frame (for backfills)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load().select("topic", "partition", "offset", "timestamp", "value"))


def write_records(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Publish ``(topic, value)`` records (a batch or one micro-batch): each row goes to
    its ``topic`` column unless a fixed ``topic`` is given. Delivery is at least once."""
    out = records.select(*(["topic"] if topic is None else []), F.col("value").cast("string").alias("value"))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()

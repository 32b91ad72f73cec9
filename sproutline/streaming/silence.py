"""Alerts for devices that have fallen silent, kept from one micro-batch to the next.

The state is one row per device: when it was last seen, and whether its silence
has been reported. The clock is the latest time in the stream, whoever sent the
record, so a device's silence shows without a record of its own. Records without
a device only move the clock: a feed that may fall silent as a whole should send
such heartbeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.functions.times import hours_between, utc_hour
from sproutline.streaming.snapshots import read_version, write_version


def silence_events(records: DataFrame, batch_id: int, state_path: str, silence_hours: float) -> DataFrame:
    """``device_id, last_seen, resumed_at``: silences that began to count or ended in this micro-batch.

    ``records`` have ``device_id`` and ``kafka_time`` and come in the order of
    their times, batch after batch. A batch's records are first reduced to one row
    per device and hour, so a busy device is no busier task than others. A replayed
    batch starts from the same state and gives the same events.
    """
    if silence_hours < 1:
        raise ValueError("hourly reduction needs silences of at least one hour")
    path = f"{state_path.rstrip('/')}/_hours"  # written, so that the records are read once
    (records.groupBy("device_id", utc_hour(F.col("kafka_time")).alias("_hour"))
     .agg(F.min("kafka_time").alias("first"), F.max("kafka_time").alias("last")).write.mode("overwrite").parquet(path))
    seen = records.sparkSession.read.schema("device_id string, first timestamp, last timestamp").parquet(path)
    hours = seen.where("device_id <> ''").withColumn("reported", F.lit(False))
    if batch_id > 0:
        before = read_version(records.sparkSession, state_path, batch_id - 1)
        hours = hours.unionByName(before.select("device_id", F.col("last").alias("first"), "last", "reported"))

    def too_long(later: Column, earlier: Column) -> Column:
        return hours_between(later, earlier) > F.lit(float(silence_hours))

    now = F.lit(seen.agg(F.max("last")).first()[0]).cast("timestamp")
    latest = hours.groupBy("device_id").agg(F.max(F.struct("last", "reported")).alias("latest")).select("device_id", "latest.*")
    silent = F.coalesce(too_long(now, F.col("last")), F.lit(False))
    write_version(latest.select("device_id", "last", (F.col("reported") | silent).alias("reported")), state_path, batch_id)

    in_order = Window.partitionBy("device_id").orderBy("first", "last")
    ended = (hours.select("device_id", F.lag("last").over(in_order).alias("last_seen"), F.col("first").alias("resumed_at"))
             .where(too_long(F.col("resumed_at"), F.col("last_seen"))))
    begun = latest.where(silent & ~F.col("reported")).select("device_id", F.col("last").alias("last_seen"))
    return ended.unionByName(begun, allowMissingColumns=True)

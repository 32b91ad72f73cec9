"""Silence alerts, stored quantiles and the learned fault detector. Device records are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from sproutline.operators.quantiles import hourly_summaries, period_quantiles
from sproutline.streaming.silence import silence_events

T0 = dt.datetime(2026, 3, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_silences_are_reported_once_and_closed(spark, tmp_path):
    batches = [[("a", 0), ("b", 0), ("c", 0), ("c", 7)],  # c's silence begins and ends within the batch; a and b fall silent
               [(None, 8), ("", 8)],  # nothing new to report
               [("a", 9), ("b", 9.5), ("c", 13)],  # a and b are back; c was away for exactly six hours
               [(None, 30)]]  # a heartbeat alone raises alerts
    expected = [{("c", 0, 7), ("a", 0, None), ("b", 0, None)}, set(), {("a", 0, 9), ("b", 0, 9.5)},
                {("a", 9, None), ("b", 9.5, None), ("c", 13, None)}]
    for batch_id, (batch, events) in enumerate(zip(batches, expected)):
        records = spark.createDataFrame([(device, at(hour)) for device, hour in batch], "device_id string, kafka_time timestamp")
        for _ in range(2):  # a replayed batch gives the same events
            found = silence_events(records, batch_id, f"file://{tmp_path}/state", 6.0).collect()
            assert len(found) == len(events)
            assert {tuple(r) for r in found} == {(d, at(seen), None if back is None else at(back)) for d, seen, back in events}


def test_silences_read_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def device(k):
        read.add(1)
        return f"dev-{k % 5}"

    records = spark.range(40).select(device("id").alias("device_id"), F.timestamp_seconds(F.col("id") * 9000).alias("kafka_time"))
    assert silence_events(records, 0, f"file://{tmp_path}/state", 6.0).count() == 37
    assert read.value == 40


def test_quantiles_of_an_empty_table(spark):
    readings = spark.createDataFrame([], "parameter string, value double, kafka_time timestamp")
    assert period_quantiles(hourly_summaries(readings), [(1, T0, at(24))]).count() == 0

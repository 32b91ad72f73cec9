"""Streaming jobs and the tables they maintain.

Every sink is keyed by micro-batch id: a batch writes its own folder
``.../batch_id=<n>`` in overwrite mode, so when a query restarts from its
checkpoint and replays its last batch, the replay replaces that batch's output
instead of adding to it. Tables with one row per device, field or error are
merged into snapshots (:mod:`~sproutline.streaming.snapshots`). The hourly
series, which grows with time, is kept as what each batch adds to its hours
and merged when it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sproutline.config import DEAD_LETTER_TOPIC, RECORD_ORDER
from sproutline.functions.times import utc_date, utc_hour
from sproutline.operators import ingest
from sproutline.operators.decode import decode_readings, default_device, default_field, fill_defaults
from sproutline.operators.rolling import anomaly_candidates, flag_anomalies, timeseries_points
from sproutline.sources.sinks import anomaly_alerts
from sproutline.sources.tables import scan_sensor_topics
from sproutline.streaming.rolling_batches import BLOCK, in_time_blocks, join_blocks, score_blocks, whole_windows
from sproutline.streaming.rolling_chunks import keep_states, scores_and_states
from sproutline.streaming.rolling_state import stream_rolling_scores
from sproutline.streaming.silence import silence_events
from sproutline.streaming.snapshots import merge_batch, read_keyed_table

DEFAULT_TRIGGER = "30 seconds"
SCORE_COLUMNS = ("topic", "partition", "offset", "kafka_time", "device_id", "field_id", "parameter", "value",
                 "window_count", "rolling_mean", "rolling_std", "zscore", "delta_value", "is_anomaly")
RAW_ORDER = ("timestamp", "topic", "partition", "offset")  # RECORD_ORDER before decoding
DEFAULTED_IDS = {"device_key", "field_key"}
HOURLY_KEYS = ("field_id", "parameter", "hour")


def _start(df: DataFrame, write_batch, checkpoint: str, trigger: str | None, available_now: bool,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(write_batch).outputMode("append") \
               .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


# ---------------------------------------------------------------- scoring

def decoded_readings(records: DataFrame) -> DataFrame:
    """The six sensor topics of a broker-record stream, decoded, with the scoring inputs."""
    return fill_defaults(decode_readings(scan_sensor_topics(records)))


def scored_stream(records: DataFrame, keys: Sequence[str] = ("parameter",)) -> DataFrame:
    """Decode a broker-record stream and score each reading against the latest 100
    readings of its key, carried as per-key state across batches."""
    return flag_anomalies(stream_rolling_scores(decoded_readings(records), keys=keys, order=RECORD_ORDER))


def start_scoring(records: DataFrame, output: str, checkpoint: str, keys: Sequence[str] = ("parameter",),
                  trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                  method: str = "blocks") -> StreamingQuery:
    """Score a broker-record stream and fan each micro-batch out to:

    * ``points``: time-series points, partitioned by UTC date and parameter;
    * ``alerts``: JSON anomaly alerts for the anomaly-candidates topic;
    * ``scores``: the full rolling statistics of every reading;
    * ``anomaly_counts``: running reading and anomaly counts per field and parameter.

    ``method`` picks how a key's latest readings travel between batches:
    ``"blocks"`` (few, hot keys such as the parameter alone) cuts each batch by
    time, so that a hot key's rows spread over many tasks; ``"chunks"`` (many
    keys, such as field and parameter) cuts it by key and scores the sorted rows
    piece by piece, so that a key's backlog may be of any length. Both keep one
    row per key under the checkpoint folder; ``"state"`` keeps them in Spark's state store, which writes
    only the keys a batch changed, but needs memory for each key's rows of a
    batch. All give the same scores. Empty batches write no output. The scored
    batch is persisted so that scoring runs once per batch although four sinks
    read it; ``"blocks"`` reads the raw records twice, first only their times.
    """
    if method not in ("blocks", "chunks", "state"):
        raise ValueError("method must be 'blocks', 'chunks' or 'state'")
    source = {"state": lambda: scored_stream(records, keys), "chunks": lambda: decoded_readings(records),
              "blocks": lambda: scan_sensor_topics(records)}[method]()
    state_root = f"{checkpoint.rstrip('/')}/rolling_tail"

    def write(batch: DataFrame, batch_id: int) -> None:
        held = []
        try:
            if method == "blocks":
                blocks = in_time_blocks(batch, RAW_ORDER)
                readings = fill_defaults(decode_readings(blocks, keep=(BLOCK,)))
                # Defaulted ids that are no keys follow again from the decoded ones.
                held.append(score_blocks(readings.drop(*DEFAULTED_IDS - set(keys)), keys).persist())
                held.append(join_blocks(held[0], batch_id, state_root, keys).persist())
                scored = whole_windows(*held, batch_id, state_root, keys)
                batch = flag_anomalies(fill_defaults(scored.drop("v", *DEFAULTED_IDS)))
            elif method == "chunks":
                held.append(scores_and_states(batch, batch_id, state_root, keys).persist())
                batch = flag_anomalies(keep_states(held[0], batch_id, state_root, keys))
            else:
                held.append(batch.persist())
            counts = batch.select(
                F.col("field_key").alias("field_id"), "parameter", F.lit(1).cast("long").alias("readings"),
                F.col("is_anomaly").cast("long").alias("anomalies"), F.when(F.col("is_anomaly"), F.col("kafka_time")).alias("last_anomaly_at"))
            merge_batch(counts, batch_id, f"{output}/anomaly_counts", ["field_id", "parameter"],
                        {"readings": F.sum, "anomalies": F.sum, "last_anomaly_at": F.max})
            if batch.isEmpty():
                return
            points = timeseries_points(batch).withColumn("date", utc_date(F.col("time")))
            points = points.withColumn("series", F.col("parameter")).hint("rebalance", "date", "series")
            points.write.mode("overwrite").partitionBy("date", "series") \
                  .parquet(_batch_path(output, "points", batch_id))
            anomaly_alerts(anomaly_candidates(batch)).write.mode("overwrite") \
                .json(_batch_path(output, "alerts", batch_id))
            batch.select(*[F.col(c) for c in ("topic", "partition", "offset", "kafka_time")],
                         F.col("device_key").alias("device_id"), F.col("field_key").alias("field_id"),
                         "parameter", F.col("v").alias("value"), "window_count", "rolling_mean",
                         "rolling_std", "zscore", "delta_value", "is_anomaly") \
                 .write.mode("overwrite").parquet(_batch_path(output, "scores", batch_id))
        finally:
            for table in held:
                table.unpersist()

    return _start(source, write, checkpoint, trigger, available_now)


POINT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("time", T.TimestampType()),
    T.StructField("device_id", T.StringType()), T.StructField("field_id", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("zscore", T.DoubleType()),
    T.StructField("rolling_mean", T.DoubleType()), T.StructField("delta_value", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()), T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("parameter", T.StringType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("alert_topic", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType()),
])


REPLAYED_SCHEMA = ("topic string, device_id string, field_id string, timestamp string, parameter string, value double, "
                   "unit string, error string, batch_id long")


def read_points(spark: SparkSession, output: str) -> DataFrame:
    """The time-series points written by ``start_scoring``."""
    return spark.read.schema(POINT_SCHEMA).parquet(f"{output}/points").select(
        "topic", "partition", "offset", "time", "device_id", "field_id", "parameter",
        "value", "zscore", "rolling_mean", "delta_value", "is_anomaly")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).json(f"{output}/alerts").drop("batch_id")


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/scores").select(*SCORE_COLUMNS)


def read_anomaly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Running reading and anomaly counts per field and parameter, as of the latest batch."""
    return read_keyed_table(spark, f"{output}/anomaly_counts")


# ---------------------------------------------------------------- ingestion

def start_ingestion(messages: DataFrame, envelopes: DataFrame, output: str, checkpoint: str,
                    trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Continuous device-feed ingestion. Each micro-batch appends

    * ``envelopes``: every routed or dead-lettered envelope with its destination;
    * ``topics``: JSON broker records of complete envelopes, one folder per topic;
    * ``dlq``: JSON dead-letter messages.
    """
    routed = ingest.ingest_feeds(messages, envelopes)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count() == 0:
                return
            batch.select(*ingest.ROUTED_COLUMNS).write.mode("overwrite") \
                 .parquet(_batch_path(output, "envelopes", batch_id))
            ingest.encode_readings(batch.where(F.col("error").isNull())).drop("source", "seq") \
                  .write.mode("overwrite").partitionBy("topic").json(_batch_path(output, "topics", batch_id))
            ingest.dead_letter_messages(batch).drop("source", "seq").write.mode("overwrite") \
                  .json(_batch_path(output, "dlq", batch_id))
        finally:
            batch.unpersist()

    return _start(routed, write, checkpoint, trigger, available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/envelopes").select(*ingest.ROUTED_COLUMNS)


def start_dead_letter_replay(letters: DataFrame, output: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                             available_now: bool = False) -> StreamingQuery:
    """Repair JSON dead letters (``value``) and send them on, each once: the checkpoint
    remembers which were read. Each micro-batch appends

    * ``replayed``: every letter after repair, with the topic it belongs to now;
    * ``topics``: JSON records of the repaired envelopes, one folder per topic.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(output, "replayed", batch_id)
        batch.write.mode("overwrite").parquet(path)
        repaired = batch.sparkSession.read.schema(batch.schema).parquet(path).where(F.col("topic") != DEAD_LETTER_TOPIC)
        repaired.select("topic", ingest.encode_envelope().alias("value")).write.mode("overwrite") \
                .partitionBy("topic").text(_batch_path(output, "topics", batch_id))

    return _start(ingest.repair_dead_letters(letters), write, checkpoint, trigger, available_now)


def read_replayed(spark: SparkSession, output: str) -> DataFrame:
    """Every dead letter that was replayed: ``topic``, its fields after repair, and its first error."""
    return spark.read.schema(REPLAYED_SCHEMA).parquet(f"{output}/replayed").drop("batch_id")


# ---------------------------------------------------------------- maintained tables

def _merging(output: str, keys: Sequence[str], merge: dict):
    return lambda batch, batch_id: merge_batch(batch, batch_id, output, keys, merge)


def start_dead_letter_counts(messages: DataFrame, envelopes: DataFrame, output: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Running dead-letter counts per source and error, updated every micro-batch."""
    dead = ingest.ingest_feeds(messages, envelopes).where(F.col("topic") == DEAD_LETTER_TOPIC).select(
        "source", "error", F.lit(1).cast("long").alias("dead_letters"), F.col("received_at").alias("last_received"))
    write = _merging(f"{output}/dead_letter_counts", ["source", "error"], {"dead_letters": F.sum, "last_received": F.max})
    return _start(dead, write, checkpoint, trigger, available_now)


def read_dead_letter_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed_table(spark, f"{output}/dead_letter_counts")


def _decoded_stream(records: DataFrame) -> DataFrame:
    return decode_readings(scan_sensor_topics(records))


def start_latest_readings(records: DataFrame, output: str, checkpoint: str,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keyed current-value table: latest reading per (field, parameter) by record order,
    so a late record with an earlier time never replaces a newer one."""
    readings = _decoded_stream(records).where(F.col("parameter").isNotNull() & F.col("value").isNotNull()).select(
        default_field(F.col("field_id")).alias("field_id"), "parameter",
        F.struct(*RECORD_ORDER, "device_id", "value", "unit").alias("latest"))
    write = _merging(f"{output}/latest_readings", ["field_id", "parameter"], {"latest": F.max})
    return _start(readings, write, checkpoint, trigger, available_now)


def read_latest_readings(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed_table(spark, f"{output}/latest_readings").select(
        "field_id", "parameter", *(f"latest.{c}" for c in ("device_id", "value", "unit", *RECORD_ORDER)))


def start_device_registry(records: DataFrame, output: str, checkpoint: str,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keyed device registry: first and last seen, record count and last reported field."""
    seen = _decoded_stream(records).select(
        default_device(F.col("device_id")).alias("device_id"), F.col("kafka_time").alias("first_seen"), F.col("kafka_time").alias("last_seen"),
        F.lit(1).cast("long").alias("records"), F.struct(*RECORD_ORDER, "field_id").alias("latest"))
    write = _merging(f"{output}/device_registry", ["device_id"], {"first_seen": F.min, "last_seen": F.max, "records": F.sum, "latest": F.max})
    return _start(seen, write, checkpoint, trigger, available_now)


def read_device_registry(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed_table(spark, f"{output}/device_registry").select(
        "device_id", "first_seen", "last_seen", "records", F.col("latest.field_id").alias("last_field_id"))


def start_silence_alerts(records: DataFrame, output: str, checkpoint: str, silence_hours: float = 6.0,
                         trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Raise an alert when a device has sent nothing for ``silence_hours``, and close it when it
    reports again. Each micro-batch appends its events to ``silences``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        events = silence_events(batch, batch_id, f"{output}/last_seen", silence_hours)
        events.write.mode("overwrite").parquet(_batch_path(output, "silences", batch_id))

    return _start(_decoded_stream(records).select("device_id", "kafka_time"), write, checkpoint, trigger, available_now)


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """Every silence so far; ``resumed_at`` is null while it lasts."""
    return (spark.read.schema("device_id string, last_seen timestamp, resumed_at timestamp, batch_id long").parquet(f"{output}/silences")
            .groupBy("device_id", "last_seen").agg(F.max("resumed_at").alias("resumed_at")))


def start_hourly_downsample(records: DataFrame, output: str, checkpoint: str,
                            trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Hourly count, mean, min and max per field and parameter.

    Each micro-batch writes what it adds to its hours, and :func:`read_hourly` merges
    the parts. A late record updates its hour however late it arrives, and no hour
    has to stay in memory for that.
    """
    readings = _decoded_stream(records).where(F.col("parameter").isNotNull() & F.col("value").isNotNull()).select(
        default_field(F.col("field_id")).alias("field_id"), "parameter", utc_hour(F.col("kafka_time")).alias("hour"), "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"),
                                                F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        parts.write.mode("overwrite").parquet(_batch_path(output, "hourly", batch_id))

    return _start(readings, write, checkpoint, trigger, available_now)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """The hourly series as of the latest batch."""
    parts = spark.read.parquet(f"{output}/hourly")
    return parts.groupBy(*HOURLY_KEYS).agg(
        F.sum("readings").alias("readings"), (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))

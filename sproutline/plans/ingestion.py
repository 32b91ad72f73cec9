"""Ingestion jobs over the raw device messages and the ready-made envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.config import DEAD_LETTER_TOPIC, DEVICE_TOPIC_MAP, ENVELOPE_FIELDS
from sproutline.functions.numbers import leading_number
from sproutline.functions.times import utc_date
from sproutline.operators import ingest
from sproutline.session import new_folder, use_utc
from sproutline.sources.sinks import read_topic_records, write_topic_records
from sproutline.sources.tables import read_table, topic_filter
from sproutline.streaming.pipelines import read_replayed, start_dead_letter_replay


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "device_messages"), read_table(spark, root, "envelopes")


def routed_feeds(spark: SparkSession, root: str) -> DataFrame:
    messages, envelopes = _feeds(spark, root)
    return ingest.ingest_feeds(messages, envelopes)


def normalize_device_messages(spark: SparkSession, root: str) -> DataFrame:
    """Reading envelopes built from the raw MQTT device messages."""
    messages, _ = _feeds(spark, root)
    return ingest.normalize_device_messages(messages)


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds' envelopes with the list of missing required fields."""
    messages, envelopes = _feeds(spark, root)
    merged = ingest.merge_feeds(ingest.normalize_device_messages(messages), envelopes)
    return ingest.validate_required(merged).select("source", "seq", *ENVELOPE_FIELDS, "missing", "is_valid")


def publish(records: DataFrame, target: str | None) -> str:
    """Append ``records`` to the topic folders below ``target`` (default: new ones in the shared folder)."""
    path = target or new_folder(records.sparkSession, "sinks/topics")
    write_topic_records(records, path)
    return path


def ingest_device_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every envelope of both feeds with its destination topic (or dead-letter error).

    Each is appended as JSON to its topic's folder below ``target``.
    """
    routed = routed_feeds(spark, root)
    publish(ingest.broker_records(routed), target)
    return routed.select(*ingest.ROUTED_COLUMNS)


def encode_routed_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Broker records (topic, JSON value) of every complete envelope, appended below ``target``."""
    records = ingest.encode_readings(routed_feeds(spark, root).where(F.col("error").isNull()))
    publish(records, target)
    return records


def encode_routed_readings_sink(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append every complete envelope to its topic and return what the topics' files hold."""
    path = publish(ingest.encode_readings(routed_feeds(spark, root).where(F.col("error").isNull())), target)
    body = F.from_json("value", "device_id string, field_id string, timestamp string, parameter string, value double, unit string")
    return read_topic_records(spark, path).select("topic", F.inline(F.array(body)))


def dead_letter_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """JSON messages of the dead-letter topic, appended to its folder below ``target``."""
    messages = ingest.dead_letter_messages(routed_feeds(spark, root))
    publish(messages.withColumn("topic", F.lit(DEAD_LETTER_TOPIC)), target)
    return messages


def replay_dead_letters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the dead letters below ``target``, then replay those of its dead-letter topic that no
    earlier call has replayed; returns every replayed letter after repair, with its new topic."""
    path = target or new_folder(spark, "sinks/topics")
    dead_letter_messages(spark, root, path)
    letters = spark.readStream.schema("value string").text(f"{path}/topic={DEAD_LETTER_TOPIC}")
    output = f"{path}/_replay"  # readers of the topics pass over names with an underscore
    start_dead_letter_replay(letters, output, f"{output}/checkpoint", available_now=True).awaitTermination()
    return read_replayed(spark, output)


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per UTC day, source and error, with their share of that day's envelopes."""
    routed = routed_feeds(spark, root).withColumn("day", utc_date(F.col("received_at")))
    counts = routed.groupBy("day", "source", "error").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("topic") == DEAD_LETTER_TOPIC, 1)).alias("dead_letters"))
    totals = counts.groupBy("day", "source").agg(F.sum("n").alias("envelopes_total"))
    return (counts.where(F.col("dead_letters") > 0)
            .join(totals, ["day", "source"])
            .select("day", "source", "error", "dead_letters", "envelopes_total",
                    (F.col("dead_letters") / F.col("envelopes_total")).alias("share")))


def routing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every input message accounted for: dropped, routed or dead-lettered, per source."""
    messages, envelopes = _feeds(spark, root)
    mapped = F.col("topic").isin(list(DEVICE_TOPIC_MAP)) & topic_filter(F.col("topic"))
    inputs = (messages.agg(F.count(F.lit(1)).alias("messages_in"),
                           F.count(F.when(~mapped, 1)).alias("dropped"))
              .withColumn("source", F.lit("device_messages"))
              .unionByName(envelopes.agg(F.count(F.lit(1)).alias("messages_in"))
                           .withColumn("dropped", F.lit(0).cast("long"))
                           .withColumn("source", F.lit("envelopes"))))
    routed = ingest.ingest_feeds(messages, envelopes)
    dlq = F.col("topic") == DEAD_LETTER_TOPIC
    outcome = routed.groupBy("source").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.when(~dlq, 1)).alias("routed"),
        F.count(F.when(dlq & F.col("error").isNotNull(), 1)).alias("dead_missing"),
        F.count(F.when(dlq & F.col("error").isNull(), 1)).alias("dead_unknown"))
    joined = inputs.join(outcome, "source", "left").fillna(0, ["envelopes", "routed", "dead_missing", "dead_unknown"])
    balanced = ((F.col("messages_in") == F.col("dropped") + F.col("envelopes"))
                & (F.col("envelopes") == F.col("routed") + F.col("dead_missing") + F.col("dead_unknown")))
    return joined.select("source", "messages_in", "dropped", "envelopes", "routed",
                         "dead_missing", "dead_unknown", balanced.alias("balanced"))


def device_topic_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw device topic: volume, whether the bridge selects and maps it, payload failures."""
    messages, _ = _feeds(spark, root)
    value = leading_number(F.col("payload"))
    param = F.when(topic_filter(F.col("topic")), F.try_element_at(ingest.device_parameter_map(), F.col("topic")))
    per_topic = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.count(F.when(param.isNotNull() & F.isnan(value), 1)).alias("payload_nan"),
        F.count(F.when(param.isNotNull() & (F.abs(value) == float("inf")), 1)).alias("payload_infinite"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_topic.select(
        "topic", "messages", "distinct_seq",
        topic_filter(F.col("topic")).alias("selected"),
        param.alias("parameter"),
        "payload_nan", "payload_infinite", "first_received", "last_received",
    )

"""Decoding broker records into typed readings, and the defaults used for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.config import DEFAULT_FIELD, UNKNOWN_DEVICE
from sproutline.functions.numbers import is_finite
from sproutline.schemas import ENVELOPE_JSON

# A JSON string (not a number) given as the envelope value.
_QUOTED_VALUE = r'"value"\s*:\s*"'

def decode_readings(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the UTF-8 JSON envelope of each broker record into typed columns.

    Text fields keep their text (another JSON scalar keeps its JSON spelling);
    ``value`` is a JSON number read as a 32-bit float and widened to double,
    while text, booleans, null or an absent key give null. A record whose value
    is not a JSON object keeps its row with all six fields null. Works the same
    on batch and streaming frames. Columns named in ``keep`` are carried along.
    """
    raw = F.col("value").cast("string")
    env = F.from_json(raw, ENVELOPE_JSON)
    # inline(array(struct)) parses each record once: without the generator Spark's
    # JSON optimisation would give every extracted field its own parser.
    parsed = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_time"), *keep,
        raw.alias("_raw"), F.inline(F.array(env)))
    num = F.col("value").cast("double")
    # Spark reads the texts "NaN" and "Infinity" as numbers; a quoted value is text, so null.
    value = F.when(is_finite(num) | ~F.col("_raw").rlike(_QUOTED_VALUE), num)
    return parsed.select(
        "topic", "partition", "offset", "kafka_time",
        "device_id", "field_id", "timestamp", "parameter",
        value.alias("value"), "unit", *keep,
    )


def default_device(c: Column) -> Column:
    """Null or empty device ids read as 'unknown'."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN_DEVICE))


def default_field(c: Column) -> Column:
    """Null or empty field ids read as the default field."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(DEFAULT_FIELD))


def fill_defaults(readings: DataFrame) -> DataFrame:
    """Add the scoring inputs: ``v`` (null value scored as 0.0) and defaulted ids.

    ``device_key`` and ``field_key`` are the defaulted ids; the decoded
    ``device_id``, ``field_id`` and ``value`` stay untouched for alerts.
    """
    return readings.select(
        *readings.columns,
        F.coalesce(F.col("value"), F.lit(0.0)).alias("v"),
        default_device(F.col("device_id")).alias("device_key"),
        default_field(F.col("field_id")).alias("field_key"),
    )

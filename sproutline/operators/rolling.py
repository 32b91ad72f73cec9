"""Exact count-based rolling statistics per key, without a hot task per key.

A reading is scored against the latest ``size`` readings of its key (itself
included): their count, mean, population standard deviation, the absolute
z-score of the reading and its change from the key's previous reading.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and
the telemetry has few keys (six parameters) with skewed volumes. Instead:

1. Range-partition the rows on ``(key, order)``. Spark samples the range
   bounds, so a hot key is cut across many partitions; each partition is then
   sorted locally, numbered, and written once as a Parquet table under
   ``spark.checkpoint.dir``.
2. Give every row its global position in that order: the row's index inside
   its partition (from ``monotonically_increasing_id``) plus the number of rows
   in earlier partitions. The prefix sums come from a table with one row per
   range partition, so the broadcast is bounded by the partition count we
   chose, not by the data.
3. Cut positions into fixed-size blocks. A row whose position lies in the last
   ``size - 1`` positions of a block is also copied into the next block as
   context. Rows of one key occupy consecutive positions, so inside
   ``(key, block)`` the frame ``rowsBetween(-(size - 1), 0)`` sees exactly the
   key's preceding readings, even across the block edge.
4. Run the window functions per ``(key, block)`` and drop the context copies.

Two shuffles in total (the range exchange and the window exchange) plus one
columnar write of the numbered rows; every window task is bounded by
``block_rows + size - 1`` rows; and the statistics are Spark's own window
aggregates, so a constant window has deviation exactly 0. Building the frame
runs one job (the numbered write); everything after it stays lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutline.config import ANOMALY_TYPE, RECORD_ORDER, WINDOW_SIZE, ZSCORE_THRESHOLD
from sproutline.functions.numbers import round_half_even
from sproutline.session import write_once

# Rows per window block: bounds the rows one window task sorts and scans.
DEFAULT_BLOCK_ROWS = 50_000


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, sort_cols: Sequence[str], ranges: int | None = None,
                     path: str | None = None) -> DataFrame:
    """Add ``_pos``: the row's 0-based position in the total order ``sort_cols``.

    ``sort_cols`` must identify a row. The rows are range-partitioned, sorted
    and numbered within their partition, then written once as a Parquet table
    in the shared checkpoint folder (or at ``path``, which is overwritten: a
    caller that numbers rows repeatedly, such as a stream per micro-batch,
    reuses one folder). From then on the numbering is plain data: the
    per-partition row counts read a single column, a lost executor cannot
    renumber anything, and the lineage back to the source is cut. The prefix
    sums are a broadcast of one row per range partition.
    """
    spark = df.sparkSession
    n = _range_count(df, ranges)
    numbered = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33)))
    if path:
        numbered.write.mode("overwrite").parquet(path)
        ranged = spark.read.parquet(path)
    else:
        ranged = write_once(numbered, "rolling")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    return (
        ranged.join(F.broadcast(starts), "_range")
        .withColumn("_pos", F.col("_start") + F.col("_local"))
        .drop("_range", "_local", "_start")
    )


def rolling_scores(
    readings: DataFrame,
    keys: Sequence[str] = ("parameter",),
    order: Sequence[str] = RECORD_ORDER,
    value: str = "v",
    size: int = WINDOW_SIZE,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ranges: int | None = None,
    positions_path: str | None = None,
) -> DataFrame:
    """Add ``window_count, rolling_mean, rolling_std, zscore, delta_value``.

    The window of a row is the latest ``size`` rows of its ``keys`` up to and
    including it, in ``order`` (which must make rows unique within a key).
    ``zscore`` is ``|value - mean| / std`` when the deviation is a positive
    number, else 0.0; ``delta_value`` is the change from the key's previous
    value, 0.0 for its first. Null keys form their own window.
    ``positions_path`` is where the numbered rows are written (see
    ``global_positions``); by default a fresh folder in the scratch root.
    """
    if block_rows < size:
        raise ValueError("block_rows must be at least the window size")
    keys, order = list(keys), list(order)
    cols = readings.columns
    positioned = global_positions(readings, keys + order, ranges, positions_path)

    home = F.expr(f"_pos div {block_rows}")
    last = F.expr(f"(_pos + {size - 1}) div {block_rows}")
    blocked = positioned.withColumn("_block", F.explode(F.sequence(home, last))) \
                        .withColumn("_own", F.col("_block") == home)

    ordered = Window.partitionBy(*keys, "_block").orderBy("_pos")
    frame = ordered.rowsBetween(-(size - 1), Window.currentRow)
    v = F.col(value)
    sd = F.stddev_pop(v).over(frame)
    mean = F.avg(v).over(frame)
    scored = blocked.select(
        *cols, "_own",
        F.count(F.lit(1)).over(frame).cast("int").alias("window_count"),
        mean.alias("rolling_mean"),
        sd.alias("rolling_std"),
        F.lag(v).over(ordered).alias("_prev"),
    ).where("_own")
    std = F.col("rolling_std")
    return scored.select(
        *cols, "window_count", "rolling_mean", "rolling_std",
        F.when((std > 0) & ~F.isnan(std), F.abs((v - F.col("rolling_mean")) / std))
         .otherwise(F.lit(0.0)).alias("zscore"),
        F.coalesce(v - F.col("_prev"), F.lit(0.0)).alias("delta_value"),
    )


def flag_anomalies(scored: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Add ``is_anomaly``: the unrounded z-score exceeds ``threshold`` in a window
    large enough to reach it (a window of n readings allows at most sqrt(n - 1))."""
    return scored.withColumn("is_anomaly", is_outlier(threshold))


def classify_readings(scored: DataFrame, as_of, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Add ``is_anomaly`` and ``processed_at`` (the given processing time, so replays
    are repeatable rather than stamped from the wall clock)."""
    return flag_anomalies(scored, threshold).withColumn("processed_at", F.lit(as_of).cast("timestamp"))


def is_outlier(threshold: float = ZSCORE_THRESHOLD):
    """The anomaly condition as a column over ``zscore`` and ``window_count``."""
    return (F.col("zscore") > F.lit(threshold)) & ((F.col("window_count") - 1) > F.lit(threshold * threshold))


def timeseries_points(scored: DataFrame) -> DataFrame:
    """Project scored readings to time-series points: the defaulted tags, the
    scored value, and z-score, rolling mean and change at four decimals."""
    return scored.select(
        "topic", "partition", "offset",
        F.col("kafka_time").alias("time"),
        F.col("device_key").alias("device_id"),
        F.col("field_key").alias("field_id"),
        "parameter",
        F.col("v").alias("value"),
        round_half_even(F.col("zscore"), 4).alias("zscore"),
        round_half_even(F.col("rolling_mean"), 4).alias("rolling_mean"),
        round_half_even(F.col("delta_value"), 4).alias("delta_value"),
        "is_anomaly",
    )


def anomaly_candidates(scored: DataFrame) -> DataFrame:
    """Flagged readings with their decoded fields untouched (a null value stays
    null), the z-score at four decimals, the anomaly type and the flag."""
    return scored.where("is_anomaly").select(
        "topic", "partition", "offset", "kafka_time",
        "device_id", "field_id", "timestamp", "parameter", "value", "unit",
        round_half_even(F.col("zscore"), 4).alias("zscore"),
        F.lit(ANOMALY_TYPE).alias("anomaly_type"),
        F.lit(True).alias("is_anomaly"),
    )

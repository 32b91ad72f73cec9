"""Quantiles of any period from stored hourly summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.times import utc_hour

SKETCH_SIZE = 2000  # ranks are off by about a quarter of a percent, however many hours are merged


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """``parameter, hour, readings, summary``: a mergeable quantile sketch (KLL) of each UTC hour's values."""
    usable = readings.where(F.col("parameter").isNotNull() & F.col("value").isNotNull())
    return usable.groupBy("parameter", utc_hour(F.col("kafka_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("summary"))


def period_quantiles(summaries: DataFrame, periods: Sequence[tuple[int, dt.datetime, dt.datetime]]) -> DataFrame:
    """``parameter, period_days, readings, p05, p50, p95`` for each ``(days, start, end)`` of whole
    UTC hours, from :func:`hourly_summaries` alone; a period without readings has no row."""
    spans = F.array(*(F.struct(F.lit(days).alias("period_days"), F.lit(start).cast("timestamp").alias("start"),
                               F.lit(end).cast("timestamp").alias("end")) for days, start, end in periods))
    hours = summaries.withColumn("_p", F.explode(spans)).where((F.col("hour") >= F.col("_p.start")) & (F.col("hour") < F.col("_p.end")))
    merged = hours.groupBy("parameter", F.col("_p.period_days").alias("period_days")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("_s"))
    return merged.select("parameter", "period_days", "readings", *(
        F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))))

"""A fault detector that learns from inspections of field sensors.

A faulty sensor mostly gives values that are plausible on their own; it is the
combination with the other sensors and the time of day that gives it away.
Gradient-boosted trees learn such combinations from inspected hours.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.config import SENSOR_PARAMETERS, ZSCORE_THRESHOLD
from sproutline.functions.times import utc_hour

# What a sensor can measure at all; values outside are fault codes, not measurements.
PLAUSIBLE = {"soil_moisture": (0, 100), "soil_temp": (-40, 80), "ambient_temp": (-50, 60), "humidity": (0, 100),
             "pressure": (800, 1100), "solar_radiation": (0, 1500)}


def fault_features(hours: DataFrame) -> DataFrame:
    """Add the model's inputs: measurements, how many are missing or fault codes, their relations and the hour."""
    measured = {p: F.when(F.col(p).between(*PLAUSIBLE[p]), F.col(p).cast("double")) for p in SENSOR_PARAMETERS}
    codes = sum((F.when(F.col(p).isNotNull() & measured[p].isNull(), 1.0).otherwise(0.0) for p in SENSOR_PARAMETERS), F.lit(0.0))
    hour = F.pmod(F.unix_micros(utc_hour(F.col("hour"))) / F.lit(3.6e9), F.lit(24.0))
    return hours.select("*", *(c.alias(f"x_{p}") for p, c in measured.items()), codes.alias("x_codes"), hour.alias("x_hour"),
                        (measured["soil_temp"] - measured["ambient_temp"]).alias("x_soil_air"),
                        (measured["humidity"] + F.lit(2.0) * measured["ambient_temp"]).alias("x_humid_air"))


def train_fault_model(inspected: DataFrame, trees: int = 40) -> PipelineModel:
    """Learn ``faulty`` from inspected hours; missing measurements count as the median."""
    rows = fault_features(inspected).withColumn("label", F.col("faulty").cast("double"))
    inputs = [c for c in rows.columns if c.startswith("x_")]
    filled = [f"{c}_filled" for c in inputs]
    return Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="inputs"),
        GBTClassifier(featuresCol="inputs", maxIter=trees, maxDepth=5, stepSize=0.2, seed=7)]).fit(rows)


def fault_probabilities(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """``hours`` with ``fault_probability``."""
    return model.transform(fault_features(hours)).select(*hours.columns, vector_to_array("probability")[1].alias("fault_probability"))


def zscore_faults(hours: DataFrame, threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Add ``zscore_fault``: whether any reading lies more than ``threshold`` deviations from its parameter's mean."""
    stats = hours.agg(*(f(p).alias(f"{name}_{p}") for p in SENSOR_PARAMETERS for name, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    far = [F.coalesce(F.abs(F.col(p) - F.lit(stats[f"mean_{p}"])) > F.lit(stats[f"sd_{p}"]) * threshold, F.lit(False))
           for p in SENSOR_PARAMETERS]
    return hours.withColumn("zscore_fault", F.greatest(*far))

"""A yield model trained on past harvests: per-crop lines of yield on season
NDVI, with the fitting method chosen by cross-validated absolute error.

Candidates (all closed-form grouped aggregates):

* ``line``: least squares per crop;
* ``shifted``: the least-squares slope moved to the crop's median residual,
  which targets the conditional median that absolute error rewards when
  unit slips and zero yields pull the mean line down.

Ties go to the plain line.

Every fold is fitted at once: training rows are copied to the folds they train
(a fixed fan-out of ``folds - 1``), fitted by ``groupBy(fold, crop)``, and
scored against the held-back fold. Crops with fewer than three points, or one
NDVI value, predict the training mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.functions.agronomy import normalise_crop

METHODS = ("line", "shifted")


def yield_examples(harvests: DataFrame) -> DataFrame:
    """Harvests usable for training: normalised crop, NDVI ``x`` and yield ``y``."""
    return harvests.where(F.col("season_ndvi").isNotNull() & F.col("yield_kg_per_ha").isNotNull()).select(
        "harvest_id", normalise_crop(F.col("crop_type")).alias("crop_type"),
        F.col("season_ndvi").alias("x"), F.col("yield_kg_per_ha").alias("y"))


def _ols(points: DataFrame, keys: list[str]) -> DataFrame:
    a = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"),
                                  F.var_pop("x").alias("vx"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = (F.col("n") >= 3) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return a.where(ok).select(*keys, (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"))


def fit_lines(points: DataFrame, method: str, keys: list[str]) -> DataFrame:
    """Per-``keys`` (crop, and fold when cross-validating) intercept and slope."""
    base = _ols(points, keys)
    if method == "line":
        return base
    resid = (points.join(base, keys)
             .withColumn("_r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))))
    if method == "shifted":
        med = resid.groupBy(*keys).agg(F.percentile_approx("_r", 0.5, 10_000).alias("_m"))
        return base.join(med, keys).select(*keys, (F.col("intercept") + F.col("_m")).alias("intercept"), "slope")
    raise ValueError(f"unknown method {method}")


def cross_validated_errors(examples: DataFrame, folds: int = 5) -> DataFrame:
    """Mean absolute error of each method over ``folds`` folds of the training rows."""
    fold = F.pmod(F.xxhash64("harvest_id"), F.lit(folds))
    ex = examples.withColumn("_fold", fold)
    train = ex.withColumn("fold", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("_fold")))) \
              .drop("_fold")
    valid = ex.withColumnRenamed("_fold", "fold")
    means = train.groupBy("fold").agg(F.avg("y").alias("_mean"))
    errors = []
    for method in METHODS:
        lines = fit_lines(train, method, ["fold", "crop_type"])
        pred = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("_mean"))
        scored = valid.join(lines, ["fold", "crop_type"], "left").join(means, "fold", "left")
        errors.append(scored.agg(F.avg(F.abs(pred - F.col("y"))).alias("mae")).withColumn("method", F.lit(method)))
    out = errors[0]
    for e in errors[1:]:
        out = out.unionByName(e)
    return out


def train_yield_model(examples: DataFrame, folds: int = 5) -> DataFrame:
    """Per-crop lines by the method with the lowest cross-validated error, plus a
    fallback row (``crop_type`` null) holding the training mean."""
    cv = cross_validated_errors(examples, folds)
    best = cv.orderBy("mae", "method").first()["method"]
    lines = fit_lines(examples, best, ["crop_type"]).withColumn("method", F.lit(best))
    mean = examples.agg(F.avg("y").alias("intercept")).select(
        F.lit(None).cast("string").alias("crop_type"), "intercept", F.lit(0.0).alias("slope"),
        F.lit("mean").alias("method"))
    return lines.unionByName(mean)


def predict_yield(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``: the crop's line at ``x``, else the training mean."""
    lines = model.where(F.col("crop_type").isNotNull()).select("crop_type", "intercept", "slope")
    # The model holds exactly one fallback row, read once as a scalar subquery.
    mean = model.where(F.col("crop_type").isNull()).select("intercept").scalar()
    return (points.join(lines, "crop_type", "left")
            .withColumn("predicted", F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), mean))
            .drop("intercept", "slope"))

"""Engagement-profile clusters of media with k-means (iterative refinement).

Features per media: log plays, engagement, log hours watched and log duration. Missing
values are imputed with the feature mean and every feature is standardised, so no single
scale dominates the distance. MLlib's k-means runs distributed: each iteration assigns
points on the executors and aggregates new centres with a tree aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["f_plays", "f_engagement", "f_hours", "f_duration"]


def engagement_features(dim: DataFrame, fact: DataFrame) -> DataFrame:
    j = dim.select("media_id", "execution_date", "title", "duration_seconds").join(
        fact.select("media_id", "execution_date", "plays", "engagement_pct", "hours_watched"),
        ["media_id", "execution_date"], "inner")

    def log1p_nonneg(c):
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))

    return j.select(
        "media_id", "execution_date", "title", "plays", "engagement_pct", "hours_watched",
        "duration_seconds",
        log1p_nonneg("plays").alias("f_plays"),
        F.col("engagement_pct").cast("double").alias("f_engagement"),
        log1p_nonneg("hours_watched").alias("f_hours"),
        log1p_nonneg("duration_seconds").alias("f_duration"))


def media_engagement_clusters(dim: DataFrame, fact: DataFrame, k: int = 4,
                              seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster id per media with its distance-relevant measures; every media keeps a row."""
    feats = engagement_features(dim, fact)
    imputed = [f + "_i" for f in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed,
               maxIter=max_iter),
    ])
    model = pipeline.fit(feats)
    out = model.transform(feats)
    return out.select("media_id", "execution_date", F.col("cluster").cast("int").alias("cluster"),
                      "title", "plays", "engagement_pct", "hours_watched", "duration_seconds")

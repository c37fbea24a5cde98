"""Segment patients by age and care utilisation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.sources.scratch import checkpoint_df

FEATURE_COLUMNS = (
    "age_years",
    "total_encounters",
    "total_observations",
    "active_conditions",
)


def segment_patients(
    summary: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a zero-based ``segment`` to every patient with a known age.

    The features are age and the three log-transformed counts, each standardised. Most patients share
    their feature vector with many others, so training runs on distinct vectors weighted by frequency.
    """
    patients = checkpoint_df(
        summary.filter("age_years IS NOT NULL").select("patient_id", *FEATURE_COLUMNS)
    )
    weighted_points = checkpoint_df(patients.groupBy(*FEATURE_COLUMNS).count())
    features = [F.col("age_years").cast("double"), *map(F.log1p, FEATURE_COLUMNS[1:])]
    feature_stats = patients.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return patients.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.array(
            *[_standardise(col, *stats) for col, stats in zip(features, feature_stats)]
        )
    )
    # The default solver fails when there are fewer distinct points than segments.
    estimator = KMeans(k=num_segments, solver="row", tol=0.02, maxIter=60, seed=seed)
    estimator.setWeightCol("count").setPredictionCol("segment")
    model = estimator.fit(weighted_points.withColumn("features", feature_vector))
    return model.transform(patients.withColumn("features", feature_vector)).drop(
        "features"
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the patient count and feature means for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("patients"), *means)


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)

"""Predict encounter duration with a robust regression on log hours."""

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caretables.functions.text import normalized
from caretables.models.features import build_age_features, with_feature_vector

# Huber threshold: rows whose log-scale residual in the first fit exceeds this are down-weighted in the second.
_TYPICAL_RESIDUAL = 0.5

# Predictions are clamped between the shortest duration that is recorded and 100 years.
_LOG_HOURS_RANGE = (math.log(0.01), math.log(100 * 365 * 24))


@dataclass(frozen=True)
class DurationModel:
    """A constant baseline and a fitted regression, which is None if the training labels were empty or constant."""

    mean_log_hours: float
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, encounters: DataFrame) -> "DurationModel":
        """Train on the output of ``build_encounter_features``.

        Each of the two fits accumulates the normal equations in a single pass. The second uses Huber weights,
        so that placeholder end dates decades away do not inflate every prediction.
        """
        labelled = encounters.select("features", F.log("duration_hours").alias("label"))
        mean, label_range = labelled.agg(
            F.avg("label"), F.max("label") - F.min("label")
        ).first()
        if not label_range:
            return cls(mean or 0.0, None)
        estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
        initial_model = estimator.fit(labelled.withColumn("weight", F.lit(1.0)))
        residual = F.greatest(
            F.abs(F.col("label") - F.col("prediction")), F.lit(_TYPICAL_RESIDUAL)
        )
        weighted = initial_model.transform(labelled).select(
            "features", "label", (_TYPICAL_RESIDUAL / residual).alias("weight")
        )
        return cls(mean, estimator.fit(weighted))

    def predict(self, encounters: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to the output of ``build_encounter_features``."""
        if self.regression is None:
            return encounters.withColumn(
                "predicted_hours", F.exp(F.lit(self.mean_log_hours))
            )
        min_log_hours, max_log_hours = map(F.lit, _LOG_HOURS_RANGE)
        hours = F.exp(F.least(F.greatest("prediction", min_log_hours), max_log_hours))
        return self.regression.transform(encounters).select(
            *encounters.columns, hours.alias("predicted_hours")
        )

    def errors(self, encounters: DataFrame) -> Row:
        """Return the mean absolute error in log hours for the ``model`` and the ``constant`` baseline."""
        actual = F.log("duration_hours")
        residuals = {
            "model": F.log("predicted_hours") - actual,
            "constant": self.mean_log_hours - actual,
        }
        return (
            self.predict(encounters)
            .agg(
                *[
                    F.avg(F.abs(residual)).alias(name)
                    for name, residual in residuals.items()
                ]
            )
            .first()
        )


def filter_measurable_encounters(encounters: DataFrame) -> DataFrame:
    """Keep the encounters usable for training and evaluation: finished, with a positive duration."""
    return encounters.filter("encounter_status = 'finished' AND duration_hours > 0")


def build_encounter_features(encounters: DataFrame) -> DataFrame:
    """Add ``features`` to encounter facts, using only information available at the start of the encounter."""
    numeric = build_age_features()
    categorical = {
        "setting": normalized("encounter_class"),
        "kind": normalized("encounter_type"),
    }
    categorical["kind_in_setting"] = F.concat_ws("|", *categorical.values())
    with_features = with_feature_vector(
        encounters.withColumns(numeric | categorical), list(categorical), list(numeric)
    )
    return with_features.drop(*numeric, *categorical)

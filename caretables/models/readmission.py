"""Predict readmission risk at discharge with logistic regression."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.analytics.encounters import flag_readmissions
from caretables.functions.text import is_non_empty
from caretables.layers.gold import INPATIENT_CLASS
from caretables.models.features import build_age_features, with_feature_vector
from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import SlicedWindow, sum_before
from caretables.operators.stack import union_by_name
from caretables.sources.scratch import checkpoint_df, create_scratch_folder

# Care events are counted over a fixed lookback window. All-time counts would grow with time alone,
# making later stays look riskier than those in the training data.
LOOKBACK = timedelta(days=180)

# Stays longer than this have a placeholder end date.
_MAX_STAY_HOURS = 90 * 24

_RECENT_CARE_COLUMNS = ("encounters", "stays", "conditions")


@dataclass(frozen=True)
class ReadmissionModel:
    """A fitted logistic regression, or only the base rate if the training data did not include both classes."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, stays: DataFrame) -> "ReadmissionModel":
        """Train on the output of ``build_stay_features``."""
        num_stays, num_readmitted = stays.agg(
            F.count("*"), F.count_if("readmitted")
        ).first()
        base_rate = (num_readmitted + 1) / (num_stays + 2)
        if num_readmitted in (0, num_stays):
            return cls(base_rate, None)
        labelled = stays.select(
            "features", F.col("readmitted").cast("double").alias("label")
        )
        # Save and reload to drop the training summary, which references the SparkSession and cannot be sent to tasks.
        path = f"{create_scratch_folder(stays.sparkSession, 'model')}/readmission"
        LogisticRegression(regParam=0.01, tol=1e-4, maxIter=50).fit(labelled).save(path)
        return cls(base_rate, LogisticRegressionModel.load(path))

    def score(self, stays: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of readmission, to the output of ``build_stay_features``."""
        if self.regression is None:
            return stays.withColumn("risk", F.lit(self.base_rate))
        return self.regression.transform(stays).select(
            *stays.columns, vector_to_array("probability")[1].alias("risk")
        )


def build_stay_features(
    encounters: DataFrame, patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return each inpatient stay with its readmission label and its ``features`` as of discharge."""
    valid_encounters = checkpoint_df(encounters.filter(is_non_empty("patient_id")))
    stays = with_running_event_aggregates(
        flag_readmissions(valid_encounters),
        _compute_care_deltas(valid_encounters, conditions),
        ["patient_id"],
        "encounter_end",
        "changed_at",
        ties_before=False,
        **{f"recent_{name}": sum_before(name) for name in _RECENT_CARE_COLUMNS},
    )
    numeric = build_age_features() | {
        f"recent_{name}": F.log1p(f"recent_{name}") for name in _RECENT_CARE_COLUMNS
    }
    numeric["length"] = F.log1p(F.least("duration_hours", F.lit(_MAX_STAY_HOURS)))
    enriched_stays = join_dimension(stays, patients, ["patient_id"]).withColumns(
        numeric
    )
    return with_feature_vector(
        enriched_stays, ["encounter_type", "gender"], list(numeric)
    ).selectExpr(
        "encounter_id",
        "patient_id",
        "encounter_end AS discharged_at",
        "readmitted",
        "features",
    )


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Return the probability that a readmitted stay outranks a non-readmitted one, or None if either class is absent."""
    counts_by_risk = predictions.groupBy("risk").agg(
        F.count_if("readmitted").alias("positives"),
        F.count_if(~F.col("readmitted")).alias("negatives"),
    )
    ranked = SlicedWindow([], ["risk"]).scan(
        counts_by_risk, lower=sum_before("negatives")
    )
    u_statistic = F.sum(F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    return ranked.agg(
        F.try_divide(F.try_divide(u_statistic, F.sum("positives")), F.sum("negatives"))
    ).first()[0]


def _compute_care_deltas(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Emit deltas for each patient's counts: +1 when an encounter or condition starts, and -1 after ``LOOKBACK``."""
    is_inpatient = F.col("encounter_class").eqNullSafe(INPATIENT_CLASS).cast("int")
    events = union_by_name(
        [
            encounters.withColumns(
                {
                    "began": F.col("encounter_start"),
                    "encounters": F.lit(1),
                    "stays": is_inpatient,
                }
            ),
            conditions.withColumns(
                {"began": F.col("onset_datetime"), "conditions": F.lit(1)}
            ),
        ]
    )
    deltas = events.dropna(subset=["patient_id", "began"]).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    expiry = F.timestamp_micros(
        F.unix_micros("began") + LOOKBACK // timedelta(microseconds=1)
    )
    return deltas.select(
        "patient_id",
        F.when(F.col("sign") > 0, F.col("began")).otherwise(expiry).alias("changed_at"),
        *[(F.col(name) * F.col("sign")).alias(name) for name in _RECENT_CARE_COLUMNS],
    )

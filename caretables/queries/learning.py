"""Machine learning queries. Supervised models use a time-based or holdout split and log evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.analytics.encounters import READMISSION_WINDOW
from caretables.functions.times import get_start_of_day
from caretables.layers import gold
from caretables.models import coding, duration, readmission, segments
from caretables.queries.dataset import RUN_DAY, Dataset
from caretables.resources import CONDITION, ENCOUNTER, PATIENT
from caretables.sources.scratch import checkpoint_df

# Start of the scoring period, and the discharge cutoff for stays with complete follow-up.
SCORING_START = get_start_of_day(date(2023, 12, 1))
FOLLOW_UP_END = get_start_of_day(date(2024, 4, 19))

logger = logging.getLogger(__name__)


def readmission_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict readmission risk in the scoring period, training on stays whose outcome was known before it began."""
    dataset = Dataset(spark, sf_dir)
    discharged_at = F.col("discharged_at")
    stays = checkpoint_df(
        readmission.build_stay_features(
            dataset.encounters(), dataset.demographics(), dataset.conditions()
        )
    )
    model = readmission.ReadmissionModel.fit(
        stays.filter(discharged_at < SCORING_START - READMISSION_WINDOW)
    )
    predictions = model.score(
        stays.filter((discharged_at >= SCORING_START) & (discharged_at < FOLLOW_UP_END))
    )
    logger.info(
        "readmission risk: area under the ROC curve %s",
        readmission.compute_roc_auc(predictions),
    )
    return predictions.select("encounter_id", "patient_id", "readmitted", "risk")


def encounter_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual durations for encounters in the scoring period."""
    dataset = Dataset(spark, sf_dir)
    facts = duration.filter_measurable_encounters(
        gold.build_encounter_fact(
            dataset.content(ENCOUNTER), dataset.content(PATIENT), RUN_DAY
        )
    )
    features_df = duration.build_encounter_features(facts).select(
        "encounter_id", "encounter_start", "duration_hours", "features"
    )
    encounters = checkpoint_df(features_df)
    is_train = F.col("encounter_start") < SCORING_START
    model = duration.DurationModel.fit(encounters.filter(is_train))
    test_df = encounters.filter(~is_train)
    logger.info(
        "encounter duration: error %s, against %s for a constant prediction",
        *model.errors(test_df)
    )
    return model.predict(test_df).select(
        "encounter_id", "duration_hours", "predicted_hours"
    )


def patient_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster patients into six segments by age and healthcare utilization."""
    dataset = Dataset(spark, sf_dir)
    summary = gold.build_patient_summary(
        dataset.demographics(),
        dataset.encounters(),
        dataset.observations(),
        dataset.conditions(),
    )
    segmented_patients = segments.segment_patients(summary)
    for profile in sorted(segments.summarize_segments(segmented_patients).collect()):
        logger.info("patient segment, size and means: %s", profile.asDict())
    return segmented_patients


def condition_code_suggestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest codes for conditions that have only free text and for coded conditions in the holdout set."""
    texts = checkpoint_df(
        coding.get_condition_texts(Dataset(spark, sf_dir).content(CONDITION))
    )
    model = coding.CodingModel.fit(texts.filter("NOT held_out"))
    suggestions = checkpoint_df(
        model.suggest(texts.filter("held_out OR known_code IS NULL").drop("held_out"))
    )
    logger.info(
        "code suggestion: accuracy %s on the held-out conditions",
        coding.compute_accuracy(suggestions),
    )
    return suggestions

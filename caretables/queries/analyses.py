"""Analytical queries over history and fact tables. Each derives only the required columns from the raw records."""

from pyspark.sql import DataFrame, SparkSession

from caretables.analytics import (
    conditions,
    encounters,
    identity,
    observations,
    sketches,
    versions,
)
from caretables.functions.times import get_run_time
from caretables.queries.dataset import EARLIER_DAY, RUN_DAY, Dataset
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    FACT_RESOURCES,
    OBSERVATION,
    PATIENT,
)


def patients_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the patient dimension as of ``EARLIER_DAY``."""
    return versions.get_patients_as_of(
        Dataset(spark, sf_dir).history(PATIENT), EARLIER_DAY
    )


def prevalence_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare condition prevalence as of ``EARLIER_DAY`` with current prevalence and break down the changes."""
    return versions.compute_prevalence_restatement(
        Dataset(spark, sf_dir).history(CONDITION), get_run_time(EARLIER_DAY)
    )


def observation_patient_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each observation version to the patient version that was valid at its load time."""
    dataset = Dataset(spark, sf_dir)
    return versions.join_observations_to_patients_as_of(
        dataset.history(OBSERVATION), dataset.history(PATIENT)
    )


def patient_field_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fields that changed in each patient version, with their old and new values."""
    changes = versions.field_changes(Dataset(spark, sf_dir).history(PATIENT), PATIENT)
    return changes.withColumnRenamed("fhir_id", "patient_id")


def condition_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize clinical status transitions of conditions and the time spent in the previous status."""
    return versions.summarize_status_transitions(
        Dataset(spark, sf_dir).history(CONDITION)
    )


def patient_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine each patient's encounters, conditions and observations into a timeline with sequence numbers."""
    dataset = Dataset(spark, sf_dir)
    return encounters.build_patient_timeline(
        dataset.encounters(), dataset.conditions(), dataset.observations()
    )


def encounter_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the observations and conditions recorded in each encounter."""
    dataset = Dataset(spark, sf_dir)
    return encounters.summarize_encounter_activity(
        dataset.encounters(), dataset.observations(), dataset.conditions()
    )


def readmissions_30_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return inpatient stays, flagging those followed by a readmission within 30 days of discharge."""
    return encounters.flag_readmissions(Dataset(spark, sf_dir).encounters()).selectExpr(
        "encounter_id",
        "patient_id",
        "encounter_end AS discharged_at",
        "next_encounter_id",
        "next_start",
        "readmitted",
    )


def daily_encounter_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active encounters and their patients by day and encounter class."""
    return encounters.compute_daily_census(Dataset(spark, sf_dir).encounters(), RUN_DAY)


def care_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each patient's overlapping or closely spaced encounters into care episodes."""
    return encounters.build_care_episodes(Dataset(spark, sf_dir).encounters())


def latest_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest value, previous value and trailing one-year mean per patient and measure."""
    return observations.get_latest_values(Dataset(spark, sf_dir).observations())


def observation_encounter_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match unlinked observations to the patient's encounter that was in progress at the time."""
    dataset = Dataset(spark, sf_dir)
    return observations.match_encounters(dataset.observations(), dataset.encounters())


def observation_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the component values of panel observations, which the fact table omits."""
    return observations.explode_components(Dataset(spark, sf_dir).content(OBSERVATION))


def observation_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find observation values that are outliers for their measure and unit."""
    return observations.find_outliers(Dataset(spark, sf_dir).observations())


def comorbidity_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of active conditions that co-occur in patients and compute their lift."""
    return conditions.find_comorbidity_pairs(Dataset(spark, sf_dir).conditions())


def prevalence_by_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute active condition prevalence per 1,000 patients by gender and age band, with subtotals."""
    dataset = Dataset(spark, sf_dir)
    return conditions.compute_prevalence_by_demographics(
        dataset.conditions(), dataset.demographics()
    )


def monthly_condition_incidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count patients with a first occurrence of each condition by month."""
    return conditions.compute_monthly_incidence(Dataset(spark, sf_dir).conditions())


def duplicate_patient_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of patient IDs that are likely duplicate registrations of the same person."""
    return identity.find_duplicate_candidates(Dataset(spark, sf_dir).content(PATIENT))


def patient_merge_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each patient to the surviving record by following replaced-by links transitively."""
    return identity.resolve_merge_survivors(Dataset(spark, sf_dir).content(PATIENT))


def patient_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign one person ID to each cluster of patient records connected by links or shared identifiers."""
    return identity.assign_person_ids(Dataset(spark, sf_dir).content(PATIENT))


def encounter_hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each encounter's root encounter and roll up descendant encounters and observations."""
    dataset = Dataset(spark, sf_dir)
    return identity.build_encounter_hierarchy(
        dataset.content(ENCOUNTER), dataset.observations()
    )


def approx_active_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct patient counts per measure, by month and over the trailing year."""
    return sketches.estimate_active_patients(Dataset(spark, sf_dir).observations())


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate value quantiles for each measure."""
    return sketches.estimate_value_quantiles(Dataset(spark, sf_dir).observations())


def approx_heavy_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter patients in each feed, such as those caused by monitoring devices or test records."""
    return sketches.find_heavy_hitter_patients(
        Dataset(spark, sf_dir).labelled_raw(FACT_RESOURCES)
    )

"""Gold layer: a patient dimension, three fact tables and two aggregates over current silver rows.

An empty ``patient_id`` marks a reference that could not be parsed, so it matches no patient.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.functions.text import is_non_empty
from caretables.functions.times import age_in_years, to_rounded_hours, seconds_between
from caretables.operators.lookup import join_dimension
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)

CONDITION_GROUP_KEYS = ("condition_code", "condition_name", "condition_code_system")
MEASURE_KEYS = ("obs_code_system", "obs_code", "unit")
INPATIENT_CLASS = "IMP"


def is_active() -> Column:
    """Check whether a condition is clinically active."""
    return F.col("clinical_status") == "active"


def build_patient_profile(
    patients_df: DataFrame, as_of: date, *extra_columns: Column
) -> DataFrame:
    """Build the patient dimension, with ages calculated on the ``as_of`` date."""
    return patients_df.select(
        F.col("fhir_id").alias("patient_id"),
        "family_name",
        "given_names",
        "gender",
        F.col("birth_date").alias("date_of_birth"),
        age_in_years("birth_date", as_of).alias("age_years"),
        "active",
        "language",
        "extraction_timestamp",
        "load_date",
        "scd_version",
        *extra_columns,
    )


def build_encounter_events(encounters_df: DataFrame) -> DataFrame:
    """Build the encounter fact table without patient demographics."""
    return encounters_df.select(
        "patient_id",
        F.col("fhir_id").alias("encounter_id"),
        F.col("status").alias("encounter_status"),
        F.col("class_code").alias("encounter_class"),
        F.col("type_display").alias("encounter_type"),
        F.col("period_start").alias("encounter_start"),
        F.col("period_end").alias("encounter_end"),
        to_rounded_hours(seconds_between("period_start", "period_end")).alias(
            "duration_hours"
        ),
        "load_date",
    )


def demographics(patients_df: DataFrame, as_of: date) -> DataFrame:
    """Select the patient dimension attributes used to break down facts."""
    age = age_in_years("birth_date", as_of).alias("age_years")
    return patients_df.select(
        F.col("fhir_id").alias("patient_id"), "gender", age, "family_name"
    )


def build_encounter_fact(
    encounters_df: DataFrame, patients_df: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per encounter with its duration and, if the patient is known, their demographics."""
    demographics_df = demographics(patients_df, as_of).filter(
        is_non_empty("patient_id")
    )
    return join_dimension(
        build_encounter_events(encounters_df), demographics_df, ["patient_id"]
    )


def build_observation_fact(observations_df: DataFrame) -> DataFrame:
    """Build one row per observation, whether or not its patient and encounter exist."""
    return observations_df.selectExpr(
        "fhir_id AS observation_id",
        "patient_id",
        "encounter_id",
        "status AS obs_status",
        "code_system AS obs_code_system",
        "code_value AS obs_code",
        "code_display AS obs_name",
        "effective_dt AS obs_datetime",
        "value_quantity AS numeric_value",
        "value_unit AS unit",
        "value_string AS string_value",
        "load_date",
    )


def build_condition_fact(conditions_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one row per condition, whether or not its patient and encounter exist."""
    return conditions_df.selectExpr(
        "fhir_id AS condition_id",
        "patient_id",
        "encounter_id",
        "clinical_status",
        "verification_status",
        "code_system AS condition_code_system",
        "code_value AS condition_code",
        "code_display AS condition_name",
        "onset_datetime",
        "recorded_date",
        "load_date",
        *extra_columns,
    )


def build_patient_summary(
    profile_df: DataFrame,
    encounters_df: DataFrame,
    observations_df: DataFrame,
    conditions_df: DataFrame,
) -> DataFrame:
    """Join the patient dimension with per-patient metrics from the three fact tables.

    Each fact table is aggregated to one row per patient before the join, so patients with a large
    share of the facts do not cause skew.
    """
    encounter_metrics_df = encounters_df.groupBy("patient_id").agg(
        F.count("*").alias("total_encounters"),
        F.min("encounter_start").alias("first_encounter_date"),
        F.max("encounter_start").alias("latest_encounter_date"),
    )
    observation_metrics_df = observations_df.groupBy("patient_id").agg(
        F.count("*").alias("total_observations")
    )
    summary_df = profile_df
    for metrics_df in (
        encounter_metrics_df,
        observation_metrics_df,
        _aggregate_active_conditions(conditions_df),
    ):
        summary_df = summary_df.join(
            metrics_df.filter(is_non_empty("patient_id")), "patient_id", "left"
        )
    return summary_df.fillna(
        0, ["total_encounters", "total_observations", "active_conditions"]
    )


def _aggregate_active_conditions(conditions_df: DataFrame) -> DataFrame:
    """Count and list active conditions per patient. Duplicate names are shuffled as counts and expanded afterwards."""
    name_counts_df = (
        conditions_df.filter(is_active())
        .groupBy("patient_id", "condition_name")
        .count()
    )
    name_and_count = F.when(
        F.col("condition_name").isNotNull(), F.struct("condition_name", "count")
    )
    repeated_names = F.transform(
        F.sort_array(F.collect_list(name_and_count)),
        lambda entry: F.array_repeat(
            entry["condition_name"], entry["count"].cast("int")
        ),
    )
    return name_counts_df.groupBy("patient_id").agg(
        F.sum("count").alias("active_conditions"),
        F.flatten(repeated_names).alias("condition_list"),
    )


def build_condition_prevalence(conditions_df: DataFrame) -> DataFrame:
    """Aggregate case counts, patient counts and the onset range by code, name and code system."""
    return conditions_df.groupBy(*CONDITION_GROUP_KEYS).agg(
        F.count("*").alias("total_cases"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(is_active()).alias("active_cases"),
        F.min("onset_datetime").alias("earliest_onset"),
        F.max("onset_datetime").alias("latest_onset"),
    )


@dataclass(frozen=True)
class GoldTable:
    """Definition of a published table: its name, silver source tables and build function."""

    name: str
    sources: tuple[Resource, ...]
    build: Callable[[Mapping[Resource, DataFrame], date], DataFrame]


def _build_summary_from_silver(
    rows: Mapping[Resource, DataFrame], as_of: date
) -> DataFrame:
    return build_patient_summary(
        build_patient_profile(rows[PATIENT], as_of),
        build_encounter_events(rows[ENCOUNTER]),
        build_observation_fact(rows[OBSERVATION]),
        build_condition_fact(rows[CONDITION]),
    )


PATIENT_PROFILE = GoldTable(
    "gold_patient_profile",
    (PATIENT,),
    lambda rows, as_of: build_patient_profile(rows[PATIENT], as_of),
)
ENCOUNTER_FACT = GoldTable(
    "gold_encounter_fact",
    (PATIENT, ENCOUNTER),
    lambda rows, as_of: build_encounter_fact(rows[ENCOUNTER], rows[PATIENT], as_of),
)
OBSERVATION_FACT = GoldTable(
    "gold_observation_fact",
    (OBSERVATION,),
    lambda rows, _: build_observation_fact(rows[OBSERVATION]),
)
CONDITION_FACT = GoldTable(
    "gold_condition_fact",
    (CONDITION,),
    lambda rows, _: build_condition_fact(rows[CONDITION]),
)
PATIENT_SUMMARY = GoldTable(
    "gold_patient_summary", RESOURCES, _build_summary_from_silver
)
CONDITION_PREVALENCE = GoldTable(
    "gold_condition_prevalence",
    (CONDITION,),
    lambda rows, _: build_condition_prevalence(build_condition_fact(rows[CONDITION])),
)

GOLD_TABLES = (
    PATIENT_PROFILE,
    ENCOUNTER_FACT,
    OBSERVATION_FACT,
    CONDITION_FACT,
    PATIENT_SUMMARY,
    CONDITION_PREVALENCE,
)

"""Observation analytics: latest values, panel components, encounter matching and outlier detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.functions.documents import extract_json_array, with_json_fields
from caretables.functions.text import is_non_empty, parse_number
from caretables.functions.times import elapsed_seconds
from caretables.layers.gold import MEASURE_KEYS
from caretables.operators.intervals import find_best_covering_interval
from caretables.operators.lookup import join_dimension
from caretables.operators.quantiles import exact_percentiles
from caretables.sources.scratch import checkpoint_df

# Maps output columns to JSON paths within a panel component.
_COMPONENT_PATHS = {
    "component_code": "code.coding[0].code",
    "component_name": "code.coding[0].display",
    "numeric_value": "valueQuantity.value",
    "unit": "valueQuantity.unit",
}


def filter_numeric_readings(observations: DataFrame) -> DataFrame:
    """Return observations with a non-null code and numeric value."""
    return observations.filter("obs_code IS NOT NULL AND numeric_value IS NOT NULL")


def get_latest_values(
    observations: DataFrame, lookback: timedelta = timedelta(days=365)
) -> DataFrame:
    """Return the latest value, previous value and trailing ``lookback`` mean per patient and measure.

    Uses two aggregations instead of a sort, so a long series from a monitor is never processed by a single task.
    """
    series_keys = ["patient_id", *MEASURE_KEYS]
    valid_observations = filter_numeric_readings(observations).filter(
        is_non_empty("patient_id") & F.col("obs_datetime").isNotNull()
    )
    readings = valid_observations.select(
        *series_keys,
        F.struct("obs_datetime", "observation_id", "numeric_value").alias("reading"),
    )
    latest_readings = readings.groupBy(*series_keys).agg(
        F.max("reading").alias("latest")
    )
    is_within_lookback = (
        elapsed_seconds("reading.obs_datetime", "latest.obs_datetime")
        <= lookback.total_seconds()
    )
    earlier_reading = F.when(F.col("reading") < F.col("latest"), F.col("reading"))
    return (
        join_dimension(readings, latest_readings, series_keys)
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("readings"),
            F.max("latest.obs_datetime").alias("latest_at"),
            F.max("latest.numeric_value").alias("latest_value"),
            F.max(earlier_reading)["numeric_value"].alias("previous_value"),
            F.avg(F.when(is_within_lookback, F.col("reading.numeric_value"))).alias(
                "year_mean"
            ),
        )
    )


def match_encounters(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match observations without a valid encounter link to the patient's latest encounter covering their timestamp."""
    encounter_periods = checkpoint_df(
        encounters.select(
            "encounter_id",
            "patient_id",
            "encounter_class",
            "encounter_start",
            "encounter_end",
        )
    )
    valid_observations = observations.filter(
        is_non_empty("patient_id") & F.col("obs_datetime").isNotNull()
    )
    unlinked = join_dimension(
        valid_observations,
        encounter_periods.filter(is_non_empty("encounter_id")),
        ["encounter_id"],
        "left_anti",
    )
    points = unlinked.select("observation_id", "patient_id", "obs_datetime")
    latest_first = F.struct(
        -F.unix_micros("encounter_start"), "encounter_id", "encounter_class"
    )
    matched = find_best_covering_interval(
        points,
        encounter_periods,
        "patient_id",
        "obs_datetime",
        "encounter_start",
        "encounter_end",
        latest_first,
    )
    return matched.selectExpr(
        *points.columns,
        "best.encounter_id AS matched_encounter_id",
        "best.encounter_class AS matched_class",
    )


def explode_components(silver_observations: DataFrame) -> DataFrame:
    """Explode panel observations into one row per component, such as systolic and diastolic blood pressure."""
    components = silver_observations.select(
        "fhir_id",
        "patient_id",
        "effective_dt",
        F.posexplode(extract_json_array("raw_json", "component")).alias(
            "position", "component"
        ),
    )
    return (
        with_json_fields(components, "component", _COMPONENT_PATHS)
        .withColumn("numeric_value", parse_number("numeric_value"))
        .selectExpr(
            "fhir_id AS observation_id",
            "position + 1 AS component_number",
            "patient_id",
            "effective_dt AS obs_datetime",
            *_COMPONENT_PATHS,
        )
    )


def find_outliers(
    observations: DataFrame, iqr_multiplier: float = 3.0, min_readings: int = 20
) -> DataFrame:
    """Return readings more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3 for their measure."""
    readings = checkpoint_df(
        filter_numeric_readings(observations).select(
            "observation_id", "patient_id", *MEASURE_KEYS, "numeric_value"
        )
    )
    histogram = readings.groupBy(*MEASURE_KEYS, "numeric_value").count()
    sample_size = F.sum("count").alias("size")
    quartiles = exact_percentiles(
        histogram, MEASURE_KEYS, "numeric_value", {"q1": 25, "q3": 75}, sample_size
    )
    value = F.col("numeric_value")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    side = F.when(value < F.col("q1") - margin, "low").when(
        value > F.col("q3") + margin, "high"
    )
    return (
        join_dimension(
            readings,
            quartiles.filter(F.col("size") >= min_readings),
            MEASURE_KEYS,
            "inner",
        )
        .select(
            "observation_id",
            "patient_id",
            "obs_code",
            "unit",
            "numeric_value",
            "q1",
            "q3",
            side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )

"""Approximate dashboard metrics using fixed-size sketches, built map-side before the shuffle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.analytics.observations import filter_numeric_readings
from caretables.functions.text import is_non_empty, extract_reference_id
from caretables.functions.times import to_month_index, to_utc_month
from caretables.layers import bronze
from caretables.layers.gold import MEASURE_KEYS
from caretables.resources import PATIENT

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"low_value": 0.025, "median_value": 0.5, "high_value": 0.975}

# This many counters keep the frequency error below 0.03% of the total record count.
_FREQUENCY_COUNTERS = 10_000


def estimate_active_patients(observations: DataFrame) -> DataFrame:
    """Estimate distinct patients per code for each month and its trailing 12-month window."""
    valid_observations = observations.filter(is_non_empty("patient_id")).filter(
        "obs_code IS NOT NULL AND obs_datetime IS NOT NULL"
    )
    monthly_sketches = valid_observations.groupBy(
        "obs_code", to_utc_month("obs_datetime").alias("obs_month")
    ).agg(
        F.count("*").alias("observations"),
        F.hll_sketch_agg("patient_id", _REGISTER_BITS).alias("patients"),
    )
    trailing_year_window = (
        Window.partitionBy("obs_code")
        .orderBy(to_month_index("obs_month"))
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.withColumns(
        {
            "month_patients": F.hll_sketch_estimate("patients"),
            "year_patients": F.hll_sketch_estimate(
                F.hll_union_agg("patients").over(trailing_year_window)
            ),
        }
    ).drop("patients")


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Return each measure's exact minimum and maximum, with its approximate median and central 95% range."""
    measure_stats = (
        filter_numeric_readings(observations)
        .groupBy(*MEASURE_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min("numeric_value").alias("min_value"),
            F.percentile_approx(
                "numeric_value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("numeric_value").alias("max_value"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return measure_stats.select(
        *MEASURE_KEYS, "readings", "min_value", *quantiles, "max_value"
    )


def find_heavy_hitter_patients(raw: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find patients who are the subject of at least ``min_share`` of a feed, from raw rows labelled by ``resource``.

    The default leaves enough margin for sketch error that no patient with a 0.5% share is missed.
    """
    subjects = bronze.get_valid_records(raw, {"subject": "subject.reference"}).select(
        "resource", extract_reference_id("subject", PATIENT.name).alias("patient_id")
    )
    top_k = math.ceil(1.1 / min_share)
    feed_stats = (
        subjects.filter(is_non_empty("patient_id"))
        .groupBy("resource")
        .agg(
            F.count("*").alias("total_records"),
            F.expr(f"approx_top_k(patient_id, {top_k}, {_FREQUENCY_COUNTERS})").alias(
                "leaders"
            ),
        )
    )
    top_patients = feed_stats.select(
        "resource",
        F.inline("leaders").alias("patient_id", "estimated_records"),
        "total_records",
    )
    return top_patients.filter(
        F.col("estimated_records") >= min_share * F.col("total_records")
    )

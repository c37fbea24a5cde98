"""Epidemiological metrics over the condition fact table: comorbidity, prevalence and incidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.text import is_non_empty
from caretables.functions.times import to_month_index, to_utc_month
from caretables.layers.gold import is_active
from caretables.operators.cooccurrence import find_cooccurring_pairs
from caretables.operators.lookup import join_dimension

CODE_COLUMNS = ("condition_code_system", "condition_code")

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-17", 18: "18-44", 45: "45-64", 65: "65+"}


def find_comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Return pairs of active conditions that co-occur in patients, with patient counts and lift."""
    active_conditions = conditions.filter(
        is_active() & is_non_empty("patient_id") & F.col("condition_code").isNotNull()
    )
    disease_key = F.concat(
        F.coalesce("condition_code_system", F.lit("")), F.lit("|"), "condition_code"
    )
    return find_cooccurring_pairs(
        active_conditions.select(
            F.col("patient_id").alias("basket"), disease_key.alias("item")
        )
    ).selectExpr(
        "item_a AS disease_a",
        "item_b AS disease_b",
        "both AS patients_both",
        "baskets_a AS patients_a",
        "baskets_b AS patients_b",
        "double(both) * baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def compute_prevalence_by_demographics(
    conditions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute the prevalence of each active code per 1,000 patients by gender and age band, with all subtotals."""
    demographics = patients.select(
        "patient_id", "gender", _age_band(F.col("age_years")).alias("age_band")
    )
    patient_codes = (
        conditions.filter(is_active() & F.isnotnull("condition_code"))
        .select("patient_id", *CODE_COLUMNS)
        .distinct()
    )
    patient_counts = _count_by_stratum(
        join_dimension(patient_codes, demographics, ["patient_id"], "inner"),
        CODE_COLUMNS,
        "patients",
    )
    rates = join_dimension(
        patient_counts,
        _count_by_stratum(demographics, (), "population"),
        ["breakdown", "gender", "age_band"],
    )
    return rates.withColumn(
        "per_thousand", 1000 * F.col("patients") / F.col("population")
    )


def compute_monthly_incidence(conditions: DataFrame) -> DataFrame:
    """Count patients by code and month of first onset, with cumulative and rolling 12-month totals."""
    valid_conditions = conditions.filter(is_non_empty("patient_id")).filter(
        "condition_code IS NOT NULL AND onset_datetime IS NOT NULL"
    )
    first_onsets = valid_conditions.groupBy(*CODE_COLUMNS, "patient_id").agg(
        to_utc_month(F.min("onset_datetime")).alias("onset_month")
    )
    month_window = Window.partitionBy(*CODE_COLUMNS).orderBy("onset_month")
    gap_months = (
        to_month_index(F.lead("onset_month").over(month_window))
        - to_month_index("onset_month")
        - 1
    )
    monthly_counts = (
        first_onsets.groupBy(*CODE_COLUMNS, "onset_month")
        .count()
        .withColumn("quiet_months", F.coalesce(gap_months, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .selectExpr(
            *CODE_COLUMNS,
            "add_months(onset_month, offset) AS onset_month",
            "IF(offset = 0, count, 0) AS new_patients",
        )
    )
    return monthly_counts.withColumns(
        {
            "cumulative_patients": F.sum("new_patients").over(month_window),
            "last_12_months": F.sum("new_patients").over(
                month_window.rowsBetween(-11, 0)
            ),
        }
    )


def _age_band(age: Column) -> Column:
    bands = [
        F.when(age >= min_age, band) for min_age, band in reversed(AGE_BANDS.items())
    ]
    return F.coalesce(*bands, F.lit("unknown"))


def _count_by_stratum(
    patients: DataFrame, keys: tuple[str, ...], count_column: str
) -> DataFrame:
    """Count patients by gender and age band. These strata are disjoint, so subtotals are rolled up from their counts."""
    base_counts = patients.groupBy(*keys, "gender", "age_band").count()
    strata = base_counts.selectExpr(
        *keys,
        "count",
        """stack(4, 'gender_age', gender, age_band,
                    'gender', gender, NULL,
                    'age', NULL, age_band,
                    'all', NULL, NULL) AS (breakdown, gender, age_band)""",
    )
    return strata.groupBy(*keys, "breakdown", "gender", "age_band").agg(
        F.sum("count").alias(count_column)
    )

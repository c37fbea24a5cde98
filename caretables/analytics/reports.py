"""Standard SQL reports over the views registered by the gold job."""

from pyspark.sql import DataFrame, SparkSession

_TOP_CONDITIONS_ORDER = "total_cases DESC, condition_code NULLS LAST, condition_name NULLS LAST, condition_code_system NULLS LAST"

_TOP_CONDITIONS_SQL = f"""
    WITH leading AS (SELECT * FROM gold_condition_prevalence ORDER BY {_TOP_CONDITIONS_ORDER} LIMIT :places)
    SELECT row_number() OVER (ORDER BY {_TOP_CONDITIONS_ORDER}) AS place,
           condition_name, total_cases, unique_patients, active_cases
    FROM leading
    ORDER BY place
"""

_GENDER_DISTRIBUTION_SQL = """
    SELECT gender, count(*) AS patient_count, avg(age_years) AS avg_age, sum(total_encounters) AS total_encounters
    FROM gold_patient_summary
    GROUP BY ALL
    ORDER BY patient_count DESC, gender NULLS LAST
"""

# Compute the mean in integer hundredths of an hour, because floating-point sums are
# order-dependent and can round an exact half in the wrong direction.
_ENCOUNTER_DURATION_SQL = """
    WITH classes AS (
        SELECT encounter_class, count(duration_hours) AS total, max(duration_hours) AS max_hours,
               sum(CAST(duration_hours * 100 AS DECIMAL(18, 0))) AS hundredths
        FROM gold_encounter_fact
        GROUP BY ALL
        HAVING total > 0
    )
    SELECT encounter_class, total,
           CAST((2 * hundredths + IF(hundredths < 0, -total, total)) DIV (2 * total) AS DOUBLE) / 100 AS avg_hours,
           max_hours
    FROM classes
    ORDER BY total DESC, encounter_class NULLS LAST
"""


def top_conditions(spark: SparkSession, places: int = 10) -> DataFrame:
    """Return the top ``places`` conditions by case count."""
    return spark.sql(_TOP_CONDITIONS_SQL, args={"places": places})


def gender_distribution(spark: SparkSession) -> DataFrame:
    """Return the patient count, mean age and total encounters by gender."""
    return spark.sql(_GENDER_DISTRIBUTION_SQL)


def encounter_duration(spark: SparkSession) -> DataFrame:
    """Return the count, mean and maximum of encounter durations by class."""
    return spark.sql(_ENCOUNTER_DURATION_SQL)

"""Queries that publish gold tables from stored silver tables and run reports against the gold views."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from caretables.analytics import reports
from caretables.functions.times import get_run_time
from caretables.layers import gold
from caretables.plans import gold_job, refresh_job
from caretables.plans.runlog import events_to_df
from caretables.queries.dataset import RUN_DAY, Dataset
from caretables.sources.lake import Lake


def gold_patient_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the patient dimension, including demographics and age."""
    return _publish(spark, sf_dir, gold.PATIENT_PROFILE)


def gold_encounter_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the encounter fact table, including duration and patient demographics."""
    return _publish(spark, sf_dir, gold.ENCOUNTER_FACT)


def gold_observation_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the observation fact table, with patient and encounter foreign keys."""
    return _publish(spark, sf_dir, gold.OBSERVATION_FACT)


def gold_condition_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the condition fact table, with patient and encounter foreign keys."""
    return _publish(spark, sf_dir, gold.CONDITION_FACT)


def gold_patient_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one dashboard row per patient, with encounter, observation and active condition metrics."""
    return _publish(spark, sf_dir, gold.PATIENT_SUMMARY)


def gold_condition_prevalence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the case count, patient count and onset date range for each condition."""
    return _publish(spark, sf_dir, gold.CONDITION_PREVALENCE)


def gold_layer_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all six gold tables and their views, and report each table's row count and status."""
    events = events_to_df(
        spark, gold_job.run(Dataset(spark, sf_dir).silver_lake(), RUN_DAY).events
    )
    return events.selectExpr(
        "resource AS table_name", "records_count AS row_count", "status"
    )


def patient_summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the previous day's patient summary, refresh it and return the changed rows."""
    lake = Dataset(spark, sf_dir).silver_lake()
    previous_run_time = get_run_time(RUN_DAY - timedelta(days=1))
    refresh_job.restore_patient_summary(lake, previous_run_time, RUN_DAY)
    return refresh_job.refresh_patient_summary(lake, previous_run_time, RUN_DAY)


def report_top_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top 10 conditions by case count."""
    _register_view(spark, sf_dir, gold.CONDITION_PREVALENCE)
    return reports.top_conditions(spark)


def report_gender_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report patient counts, mean age and encounters by gender."""
    _register_view(spark, sf_dir, gold.PATIENT_SUMMARY)
    return reports.gender_distribution(spark)


def report_encounter_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the encounter count and the mean and maximum duration by encounter class."""
    _register_view(spark, sf_dir, gold.ENCOUNTER_FACT)
    return reports.encounter_duration(spark)


def _publish(spark: SparkSession, sf_dir: str, table: gold.GoldTable) -> DataFrame:
    lake = Dataset(spark, sf_dir).silver_lake(table.sources)
    gold_job.run(lake, RUN_DAY, [table]).require_success()
    return lake.gold(table.name).read()


def _register_view(spark: SparkSession, sf_dir: str, table: gold.GoldTable) -> None:
    """Write the gold table a report reads and register its view. The silver tables do not need to be persisted."""
    histories = Dataset(spark, sf_dir).histories(table.sources)
    gold_job.publish(
        Lake.temporary(spark), histories, RUN_DAY, [table]
    ).require_success()

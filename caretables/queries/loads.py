"""Queries that run the bronze and silver load jobs.

The two full-layer runs load one day at a time. Single-table queries follow the initial setup of a lake: a
backfill of every day except the last creates the table, then the last day is merged incrementally.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.analytics import versions
from caretables.functions.times import get_run_time
from caretables.layers import bronze, silver
from caretables.plans import bronze_job, silver_job
from caretables.plans.merging import (
    read_history_with_actions,
    merge_rows,
    merge_versions,
)
from caretables.queries.dataset import RUN_DAY, Dataset, get_raw_days
from caretables.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, Resource
from caretables.sources.lake import Lake
from caretables.sources.scratch import checkpoint_df

logger = logging.getLogger(__name__)


def bronze_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the bronze patient table, with one flattened row per ID."""
    return _load_bronze(spark, sf_dir, [PATIENT]).bronze(PATIENT).read()


def bronze_encounter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the bronze encounter table, with one flattened row per ID."""
    return _load_bronze(spark, sf_dir, [ENCOUNTER]).bronze(ENCOUNTER).read()


def bronze_observation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the bronze observation table, with one flattened row per ID."""
    return _load_bronze(spark, sf_dir, [OBSERVATION]).bronze(OBSERVATION).read()


def bronze_condition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the bronze condition table, with one flattened row per ID."""
    return _load_bronze(spark, sf_dir, [CONDITION]).bronze(CONDITION).read()


def bronze_layer_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all four resources into bronze one day at a time and report daily merge metrics."""
    lake = Dataset(spark, sf_dir).raw_lake()
    for day in get_raw_days(lake):
        bronze_job.run(lake, day).require_success()
    return bronze_job.build_load_report(lake)


def silver_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the cleansed patient history."""
    return _load_silver(spark, sf_dir, [PATIENT]).silver(PATIENT).read()


def silver_encounter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the cleansed encounter history, including patient IDs."""
    return _load_silver(spark, sf_dir, [ENCOUNTER]).silver(ENCOUNTER).read()


def silver_observation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the cleansed observation history, including patient and encounter IDs."""
    return _load_silver(spark, sf_dir, [OBSERVATION]).silver(OBSERVATION).read()


def silver_condition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the cleansed condition history, including patient and encounter IDs."""
    return _load_silver(spark, sf_dir, [CONDITION]).silver(CONDITION).read()


def silver_layer_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all four resources into silver one day at a time and report the daily growth of the history tables."""
    lake = Dataset(spark, sf_dir).raw_lake()
    for day in get_raw_days(lake):
        bronze_job.run(lake, day).require_success()
        silver_job.run(lake, day).require_success()
    return silver_job.load_report(lake)


def bronze_merge_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest encounter records into an existing bronze table and return each row with its merge action."""
    dataset = Dataset(spark, sf_dir)
    target = Lake.temporary(spark).bronze(ENCOUNTER)
    target.overwrite(target.clustered(dataset.table("prior_bronze_encounter")))
    source = checkpoint_df(
        bronze.get_latest_records(bronze.flatten(dataset.raw(ENCOUNTER), ENCOUNTER))
    )
    return merge_rows(target, source, bronze.KEY_COLUMN, bronze.HASH_COLUMN)


def scd2_step_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest patient records into an existing SCD Type 2 table and return each row with its merge action."""
    dataset = Dataset(spark, sf_dir)
    target = Lake.temporary(spark).silver(PATIENT)
    target.overwrite(target.clustered(dataset.table("prior_silver_patient")))
    latest_records = silver.cleanse(
        bronze.get_latest_records(bronze.flatten(dataset.raw(PATIENT), PATIENT)),
        PATIENT,
    )
    source = latest_records.withColumn("scd_start_date", F.lit(get_run_time(RUN_DAY)))
    logger.info(
        "patient history: %s",
        merge_versions(target, source, bronze.KEY_COLUMN, bronze.HASH_COLUMN),
    )
    return read_history_with_actions(target)


def scd2_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and write all resource histories by extraction time, so late-arriving records are ordered correctly."""
    table = Lake.temporary(spark).table("silver/by_extraction_time")
    table.overwrite(
        versions.build_history_by_extraction_time(Dataset(spark, sf_dir).labelled_raw())
    )
    return table.read()


def _load_bronze(
    spark: SparkSession, sf_dir: str, resources: Sequence[Resource]
) -> Lake:
    lake = Dataset(spark, sf_dir).raw_lake(resources)
    for day in get_raw_days(lake)[-2:]:
        bronze_job.run(lake, day, resources).require_success()
    return lake


def _load_silver(
    spark: SparkSession, sf_dir: str, resources: Sequence[Resource]
) -> Lake:
    lake = Dataset(spark, sf_dir).raw_lake(resources)
    *backfill_days, last_day = get_raw_days(lake)
    if backfill_days:
        bronze_job.run(lake, backfill_days[-1], resources).require_success()
        silver_job.catch_up(lake, resources).require_success()
    bronze_job.run(lake, last_day, resources).require_success()
    silver_job.run(lake, last_day, resources).require_success()
    return lake

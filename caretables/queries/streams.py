"""Queries that run the streaming jobs over the source tables.

Rows land unmodified in two batches: those before the latest day, then the rest. The job stops after
each batch and the second run resumes from the checkpoint, as a scheduled job would.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caretables.functions.times import parse_day, to_utc_date
from caretables.operators.stack import union_by_name
from caretables.queries.dataset import Dataset
from caretables.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, RESOURCES
from caretables.sources.bundles import ENTRY_COLUMNS
from caretables.sources.lake import Lake
from caretables.sources.scratch import create_scratch_folder
from caretables.streaming import feeds, layers, monitors
from caretables.streaming.runner import run_available_now, read_file_stream


def stream_raw_ingestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append raw records as pages land and return all ingested records."""
    lake = _deliver_and_run(layers.ingest_pages, Dataset(spark, sf_dir).pages())
    return union_by_name(lake.raw(resource).read() for resource in RESOURCES).select(
        *ENTRY_COLUMNS
    )


def stream_bronze_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest record for each observation from a file stream."""
    job = partial(layers.upsert_bronze, resource=OBSERVATION)
    return layers.live_bronze_table(
        _deliver_and_run(job, Dataset(spark, sf_dir).raw(OBSERVATION)), OBSERVATION
    ).read()


def stream_patient_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 patient history from a file stream."""
    job = partial(layers.maintain_history, resource=PATIENT)
    return layers.live_silver_table(
        _deliver_and_run(job, Dataset(spark, sf_dir).raw(PATIENT)), PATIENT
    ).read()


def stream_condition_prevalence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain condition prevalence from a stream, retracting the previous contribution of corrected records."""
    lake = _deliver_and_run(
        layers.maintain_prevalence, Dataset(spark, sf_dir).raw(CONDITION)
    )
    return layers.live_prevalence_table(lake).read()


def stream_distinct_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a deduplicated change feed that emits each distinct encounter payload exactly once."""
    lake = _deliver_and_run(
        partial(feeds.feed_contents, resource=ENCOUNTER),
        Dataset(spark, sf_dir).raw(ENCOUNTER),
    )
    change_feed = feeds.content_feed_table(lake, ENCOUNTER).read()
    return change_feed.select(
        "fhir_id", "row_hash", "version_id", "status", "patient_ref"
    )


def stream_observation_encounter_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join streaming observations to their encounter records, regardless of arrival order."""
    dataset = Dataset(spark, sf_dir)
    lake = _deliver_and_run(
        feeds.feed_pairs, dataset.raw(OBSERVATION), dataset.raw(ENCOUNTER)
    )
    return feeds.pair_feed_table(lake).read().drop("batch_number")


def stream_observation_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate observation updates in six-hour windows, excluding late records and counting them separately."""
    lake = _deliver_and_run(
        monitors.monitor_observations, Dataset(spark, sf_dir).raw(OBSERVATION)
    )
    return monitors.window_figures(lake)


def stream_error_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group errors from the streaming run log into incidents, so each burst produces a single alert."""
    run_log = Dataset(spark, sf_dir).run_log()
    day = to_utc_date("log_ts")
    return monitors.incidents_table(
        _deliver_and_run(
            monitors.monitor_errors, run_log, day=day, file_format="parquet"
        )
    ).read()


def _deliver_and_run(
    job: Callable[..., DataStreamWriter],
    *source_dfs: DataFrame,
    day: Column | None = None,
    file_format: str = "json",
) -> Lake:
    spark = source_dfs[0].sparkSession
    lake = Lake.temporary(spark)
    landing_dirs = [create_scratch_folder(spark, "landing") for _ in source_dfs]
    if day is None:
        day = parse_day("load_date")
    is_first_batch = day < F.lit(source_dfs[0].agg(F.max(day)).first()[0])
    for batch_index, batch_filter in enumerate(
        (is_first_batch, ~is_first_batch | is_first_batch.isNull())
    ):
        streams = []
        for source_df, landing_dir in zip(source_dfs, landing_dirs):
            source_df.filter(batch_filter).write.save(
                f"{landing_dir}/{batch_index}", file_format
            )
            streams.append(
                read_file_stream(spark, landing_dir, source_df.schema, file_format)
            )
        run_available_now(job(*streams, lake))
    return lake

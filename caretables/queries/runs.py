"""End-to-end pipeline runs from landed pages to gold, including failure and recovery scenarios."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caretables.functions.documents import extract_json_text
from caretables.layers import gold
from caretables.operators.history import VERSION_COLUMNS
from caretables.operators.stack import union_with_label
from caretables.plans import bronze_job, daily, gold_job, raw_job, silver_job
from caretables.plans.runlog import LayerFailedError, events_to_df
from caretables.queries.dataset import RUN_DAY, Dataset
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    VERSION_ID_PATH,
    Resource,
)
from caretables.schemas import RAW_SCHEMA
from caretables.sources.lake import Lake
from caretables.sources.local import create_local_df
from caretables.sources.table import Table

# Range of resource update dates for the run with a date override.
RANGE_START = date(2024, 5, 30)
RANGE_END = date(2024, 5, 31)


def full_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four layers for each load day and return the stored patient summary.

    A failed day does not block the next one. If the last day fails, this raises ``LayerFailedError``
    instead of returning stale results. The result is empty if there are no pages.
    """
    return (
        _run_days(Dataset(spark, sf_dir).pages()).gold(gold.PATIENT_SUMMARY.name).read()
    )


def full_run_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily pipeline for resources updated within a date range and return the encounter fact table."""
    return (
        _run_days(Dataset(spark, sf_dir).pages(), RANGE_START, RANGE_END)
        .gold(gold.ENCOUNTER_FACT.name)
        .read()
    )


def full_run_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test recovery by interrupting the last day's run in the silver layer and restarting it.

    Returns the versions in all four history tables, which match those of an uninterrupted run. Raises if the
    interrupted run continues past the failure or if the restart fails.
    """
    lake = _run_days(Dataset(spark, sf_dir).pages(), stop_at=ENCOUNTER)
    histories = union_with_label(gold_job.read_histories(lake), "resource")
    version_id = extract_json_text("raw_json", VERSION_ID_PATH).alias("version_id")
    return histories.select("resource", "fhir_id", version_id, *VERSION_COLUMNS)


def run_with_missing_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run bronze, silver and gold once with no encounter data and report each layer's outcome."""
    lake = Dataset(spark, sf_dir).raw_lake([PATIENT, OBSERVATION, CONDITION])
    results = [bronze_job.run(lake), silver_job.run(lake, RUN_DAY)]
    try:
        results.append(gold_job.run(lake, RUN_DAY))
    except LayerFailedError as error:
        results.append(error.result)
    events = events_to_df(
        spark, [event for result in results for event in result.events]
    )
    return events.select("layer", "resource", "status", "records_count")


class _InterruptedTable(Table):
    def _publish(self, *_) -> None:
        raise InterruptedError(f"stopped before the write to {self.path} was complete")


@dataclass(frozen=True, kw_only=True)
class InterruptedLake(Lake):
    """A fault-injecting lake for recovery tests, in which writes to one silver table fail just before commit."""

    stop_at: Resource

    def silver(self, resource: Resource) -> Table:
        """Return the resource's history table. For ``stop_at``, the table writes files but never commits."""
        table = super().silver(resource)
        return (
            _InterruptedTable(self.spark, table.path, table.day_column)
            if resource == self.stop_at
            else table
        )


def _run_days(
    pages: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    stop_at: Resource | None = None,
) -> Lake:
    lake = Lake.temporary(pages.sparkSession)
    days = daily.get_load_days(pages)
    run_day = partial(
        daily.run_day,
        pages=pages,
        start_date=start_date,
        end_date=end_date,
        as_of=RUN_DAY,
    )
    if not days:
        for resource in RESOURCES:
            raw_job.write_raw_records(
                lake, resource, create_local_df(lake.spark, [], RAW_SCHEMA)
            )
    *earlier_days, last_day = days or [RUN_DAY]
    for day in earlier_days:
        run_day(lake, day)
    if stop_at:
        _require_interruption(
            run_day(InterruptedLake(lake.spark, lake.root, stop_at=stop_at), last_day),
            lake,
            stop_at,
        )
    run_day(lake, last_day).require_success()
    return lake


def _require_interruption(
    result: daily.RunResult, lake: Lake, stop_at: Resource
) -> None:
    """Verify that the run stopped in silver. With no pending writes it cannot be interrupted and must succeed."""
    has_pending_writes = lake.silver(stop_at).progress.get("journal") != lake.bronze(
        stop_at
    ).progress.get("journal")
    if not has_pending_writes:
        result.require_success()
    elif result.layers[-1].layer != silver_job.LAYER:
        raise RuntimeError(f"the drill did not stop in the silver layer: {result}")

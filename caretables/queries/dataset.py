"""Access to a directory of source tables and the layers derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretables.layers import gold, silver
from caretables.operators.stack import union_with_label
from caretables.plans import raw_job, silver_job
from caretables.plans.runlog import run_concurrently
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from caretables.schemas import LOG_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from caretables.session import apply_tuning_defaults
from caretables.sources.lake import Lake

# The date that queries treat as today, and the as-of date for point-in-time queries.
RUN_DAY = date(2024, 6, 1)
EARLIER_DAY = date(2024, 5, 26)


@dataclass(frozen=True)
class Dataset:
    """Source tables stored as ``<folder>/<name>.parquet``.

    The tables are ``raw_<resource>`` (raw records), ``bundle_pages`` (landed API responses), ``bare_lines``
    (export file lines), ``run_log``, ``deletion_notices``, ``raw_redeliveries`` (redelivered daily
    partitions), ``api_searches`` with their recorded ``api_responses``, and two existing tables from prior
    loads: ``prior_bronze_encounter`` and ``prior_silver_patient``.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_tuning_defaults(self.spark)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a source table by name."""
        return self.spark.read.load(f"{self.folder}/{name}.parquet", "parquet", schema)

    def pages(self) -> DataFrame:
        """Read the landed API response pages."""
        return self.table("bundle_pages", PAGE_SCHEMA)

    def run_log(self) -> DataFrame:
        """Read the log events from previous runs."""
        return self.table("run_log", LOG_SCHEMA)

    def raw(self, resource: Resource) -> DataFrame:
        """Read the raw records for a resource."""
        return self.table(f"raw_{resource.folder}", RAW_SCHEMA)

    def raw_tables(
        self, resources: Sequence[Resource] = RESOURCES
    ) -> dict[Resource, DataFrame]:
        """Return the raw records, keyed by resource."""
        return {resource: self.raw(resource) for resource in resources}

    def labelled_raw(self, resources: Sequence[Resource] = RESOURCES) -> DataFrame:
        """Union the raw records of the given resources, adding a ``resource`` column."""
        return union_with_label(self.raw_tables(resources), "resource")

    def history(self, resource: Resource) -> DataFrame:
        """Build the silver history for a resource."""
        return silver.build_history_from_raw(self.raw(resource), resource)

    def histories(
        self, resources: Sequence[Resource] = RESOURCES
    ) -> dict[Resource, DataFrame]:
        """Return the silver histories, keyed by resource."""
        return {resource: self.history(resource) for resource in resources}

    def content(self, resource: Resource) -> DataFrame:
        """Build a snapshot containing the current cleansed record for each ID."""
        return silver.build_snapshot_from_raw(self.raw(resource), resource)

    def contents(
        self, resources: Sequence[Resource] = RESOURCES
    ) -> dict[Resource, DataFrame]:
        """Return the current cleansed snapshots, keyed by resource."""
        return {resource: self.content(resource) for resource in resources}

    def demographics(self) -> DataFrame:
        """Return each patient's gender, age and family name."""
        return gold.demographics(self.content(PATIENT), RUN_DAY)

    def encounters(self) -> DataFrame:
        """Return the encounter facts without demographics or ``load_date``."""
        return gold.build_encounter_events(self.content(ENCOUNTER)).drop("load_date")

    def observations(self) -> DataFrame:
        """Return the observation facts without ``load_date``."""
        return gold.build_observation_fact(self.content(OBSERVATION)).drop("load_date")

    def conditions(self) -> DataFrame:
        """Return the condition facts without ``load_date``."""
        return gold.build_condition_fact(self.content(CONDITION)).drop("load_date")

    def raw_lake(self, resources: Sequence[Resource] = RESOURCES) -> Lake:
        """Create a temporary lake containing the raw records, partitioned by day."""
        lake = Lake.temporary(self.spark)
        run_concurrently(
            lake,
            lambda resource: raw_job.write_raw_records(
                lake, resource, self.raw(resource)
            ),
            resources,
        )
        return lake

    def silver_lake(self, resources: Sequence[Resource] = RESOURCES) -> Lake:
        """Create a temporary lake containing the silver history tables."""
        lake = Lake.temporary(self.spark)
        silver_job.rebuild(lake, self.raw_tables(resources)).require_success()
        return lake


def get_raw_days(lake: Lake) -> list[date]:
    """Return raw partition dates in ascending order, or ``[RUN_DAY]`` if there are none so jobs still run once."""
    return sorted(
        {
            day
            for resource in RESOURCES
            for day in lake.raw(resource).day_versions()
            if day
        }
    ) or [RUN_DAY]

"""Raw layer job: ingest landed pages and export files as raw records, partitioned by resource and load day."""

import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from caretables.functions.times import parse_day
from caretables.operators.stack import union_by_name
from caretables.plans.runlog import (
    ERROR,
    SKIPPED,
    SUCCESS,
    WARNING,
    Event,
    LayerResult,
    log_events,
    run_layer,
)
from caretables.resources import RESOURCES, Resource
from caretables.schemas import RAW_SCHEMA
from caretables.sources import bundles
from caretables.sources.exports import read_export
from caretables.sources.extraction import (
    LAST_PAGE,
    UNREADABLE_PAGE,
    Paging,
    Transport,
    fetch_pages,
)
from caretables.sources.lake import Lake
from caretables.sources.scratch import stage_df
from caretables.sources.table import Table

LAYER = "raw"
EXTRACTION_LAYER = "extraction"


def run(
    lake: Lake,
    pages: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    resources: Sequence[Resource] = RESOURCES,
) -> LayerResult:
    """Ingest landed pages, overwriting only the daily partitions that they have entries for.

    With a start or end date, only resources last updated in that range are kept. If a resource has no
    entries, its partitions are left unchanged and a warning is logged.
    """
    date_filter = partial(
        bundles.updated_between, start_date=start_date, end_date=end_date
    )
    loaders = {
        resource.name: partial(_ingest, lake, resource, pages, date_filter)
        for resource in resources
    }
    return run_layer(lake, LAYER, loaders)


def run_and_list(lake: Lake, pages: DataFrame) -> DataFrame:
    """Ingest pages like ``run``, but raise on failure and return the records with their source page and entry.

    The raw schema does not include this lineage, so the entries are staged first and written from the staged copy.
    """
    staged_dfs = []

    def stage_entries(entries: DataFrame) -> DataFrame:
        staged_df, _ = stage_df(entries)
        staged_dfs.append(staged_df)
        return staged_df

    loaders = {
        resource.name: partial(_ingest, lake, resource, pages, stage_entries)
        for resource in RESOURCES
    }
    run_layer(lake, LAYER, loaders).require_success()
    return union_by_name(staged_dfs)


def extract(
    lake: Lake, requests: DataFrame, transport: Transport, paging: Paging = Paging()
) -> LayerResult:
    """Paginate through each search request and append every response to the lake's landed pages.

    Each resource's event counts its searches by stop reason. The status is an error if a page remained
    unreadable, and a warning if a next link was not followed. All fetched pages are stored regardless.
    """
    start_time = time.monotonic()
    table = lake.pages()
    table.append(with_load_day(fetch_pages(requests, transport, paging)))
    responses = bundles.filter_supported_pages(table.read(versions=[table.version]))
    outcomes = responses.groupBy("resource_type", "ending", "failure").count().collect()
    events = [
        _build_extraction_event(name, outcomes)
        for name in sorted({outcome.resource_type for outcome in outcomes})
    ]
    log_events(lake, events)
    return LayerResult(EXTRACTION_LAYER, events, time.monotonic() - start_time)


def import_exports(
    lake: Lake, export_dir: str, day: date, source_url: str
) -> LayerResult:
    """Append the records in export files to the raw tables. Bare resources use ``day`` as their extraction date."""

    def import_resource(resource: Resource) -> Event:
        records = read_export(lake.spark, export_dir, resource, day, source_url)
        if records is None:
            return Event(resource.name, LAYER, None, SKIPPED, "no export folder")
        return Event(
            resource.name,
            LAYER,
            _import_records(lake.raw(resource), records),
            message=export_dir,
        )

    return run_layer(
        lake,
        LAYER,
        {resource.name: partial(import_resource, resource) for resource in RESOURCES},
    )


def import_bronze(lake: Lake, resource: Resource, bronze_df: DataFrame) -> int:
    """Append records from another system's bronze table to the raw table, for the next load to process."""
    extraction_columns = {
        "bundle_id": F.lit(""),
        "page_number": F.lit(1),
        "extraction_timestamp": F.date_format(
            "extraction_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ),
        "load_date": F.col("load_date").cast("string"),
    }
    return _import_records(
        lake.raw(resource), bronze_df.withColumns(extraction_columns)
    )


def write_raw_records(lake: Lake, resource: Resource, records: DataFrame) -> int:
    """Write raw records as JSON Lines, overwriting the daily partitions that they belong to."""
    return lake.raw(resource).replace_days(_to_storage_schema(records))


def with_load_day(records: DataFrame) -> DataFrame:
    """Add the ``load_day`` partition column, keeping the ``load_date`` string. Unparseable dates share one partition."""
    return records.withColumn("load_day", parse_day("load_date"))


def _to_storage_schema(records: DataFrame) -> DataFrame:
    return with_load_day(records.selectExpr(*RAW_SCHEMA.names))


def _import_records(table: Table, records: DataFrame) -> int:
    """Append records and mark the write as an import, so ingesting pages for the same day does not overwrite it."""
    return table.append(
        _to_storage_schema(records),
        {"imports": [*table.progress.get("imports", []), table.version + 1]},
    )


def _build_extraction_event(resource: str, outcomes: Sequence[Row]) -> Event:
    resource_outcomes = [
        outcome for outcome in outcomes if outcome.resource_type == resource
    ]
    stop_reasons = {outcome.ending for outcome in resource_outcomes} - {None, LAST_PAGE}
    status = (
        ERROR
        if UNREADABLE_PAGE in stop_reasons
        else WARNING if stop_reasons else SUCCESS
    )
    counts = [
        f"{row.ending}{f' ({row.failure})' if row.failure else ''}: {row['count']}"
        for row in resource_outcomes
        if row.ending
    ]
    page_count = sum(
        outcome["count"] for outcome in resource_outcomes if outcome.failure is None
    )
    return Event(
        resource, EXTRACTION_LAYER, page_count, status, ", ".join(sorted(counts))
    )


def _ingest(
    lake: Lake,
    resource: Resource,
    pages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Event:
    table = lake.raw(resource)
    page_metrics = Observation()
    effective_pages = bundles.get_effective_pages(
        pages.filter(F.col("resource_type") == resource.name)
    )
    entries = bundles.explode_entries(
        effective_pages.observe(page_metrics, F.expr("count(*) AS pages"))
    )
    draft = table.draft(_to_storage_schema(transform(entries)))
    if not draft.rows:
        return Event(resource.name, LAYER, 0, WARNING, "no entries")
    import_versions = table.progress.get("imports", [])
    table.commit(
        draft,
        replacing=[
            part
            for part in table.parts(draft.days)
            if part.version not in import_versions
        ],
    )
    return Event(
        resource.name, LAYER, draft.rows, message=f"pages={page_metrics.get['pages']}"
    )

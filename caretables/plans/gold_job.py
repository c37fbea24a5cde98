"""Gold job: publish reporting tables and SQL views from the current silver rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from caretables.layers import silver
from caretables.layers.gold import GOLD_TABLES, GoldTable
from caretables.plans.runlog import (
    BLOCKED,
    Event,
    LayerFailedError,
    LayerResult,
    log_events,
    run_layer,
)
from caretables.resources import RESOURCES, Resource
from caretables.sources.lake import Lake

LAYER = "gold"


def run(
    lake: Lake, as_of: date, tables: Sequence[GoldTable] = GOLD_TABLES
) -> LayerResult:
    """Rebuild the gold tables and views from a single silver snapshot, computing ages at ``as_of``.

    Raises ``LayerFailedError`` before any table is written if a silver table is missing.
    """
    required_resources = [
        resource
        for resource in RESOURCES
        if any(resource in table.sources for table in tables)
    ]
    return publish(lake, read_histories(lake, required_resources), as_of, tables)


def publish(
    lake: Lake,
    history_dfs: Mapping[Resource, DataFrame],
    as_of: date,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> LayerResult:
    """Publish gold like ``run``, using the given history DataFrames instead of the lake's silver tables."""
    current_dfs = {
        resource: silver.get_current_versions(df)
        for resource, df in history_dfs.items()
    }
    return run_layer(
        lake,
        LAYER,
        {
            table.name: partial(_overwrite_table, lake, table, current_dfs, as_of)
            for table in tables
        },
    )


def read_histories(
    lake: Lake, resources: Sequence[Resource] = RESOURCES
) -> dict[Resource, DataFrame]:
    """Read the silver history tables. Missing tables are logged and reported in a ``LayerFailedError``."""
    silver_tables = {resource: lake.silver(resource) for resource in resources}
    blocked_events = [
        Event(
            resource.name,
            LAYER,
            None,
            BLOCKED,
            f"the silver table {table.path} is missing",
        )
        for resource, table in silver_tables.items()
        if not table.exists
    ]
    if blocked_events:
        log_events(lake, blocked_events)
        raise LayerFailedError(LayerResult(LAYER, blocked_events, 0.0))
    return {resource: table.read() for resource, table in silver_tables.items()}


def register_views(lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES) -> None:
    """Register each stored gold table as a temporary view of the same name in this session."""
    for table in tables:
        lake.gold(table.name).read().createOrReplaceTempView(table.name)


def _overwrite_table(
    lake: Lake, table: GoldTable, rows: Mapping[Resource, DataFrame], as_of: date
) -> Event:
    row_count = lake.gold(table.name).overwrite(table.build(rows, as_of))
    register_views(lake, [table])
    return Event(table.name, LAYER, row_count)

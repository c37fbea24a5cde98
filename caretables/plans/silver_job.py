"""Silver layer job: cleanse changed bronze rows and merge them into the stored SCD Type 2 histories."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.times import (
    parse_day,
    get_run_time,
    get_run_time_column,
    to_utc_date,
)
from caretables.layers import bronze, silver
from caretables.operators.stack import union_by_name, union_with_label
from caretables.plans.bronze_job import (
    get_changed_days,
    read_journal_entries,
    get_last_run_day,
    get_loaded_days,
    filter_by_ids,
)
from caretables.plans.merging import (
    HistoryMergeStats,
    get_partition_days,
    count_history_rows,
    merge_versions,
)
from caretables.plans.runlog import Event, LayerResult, log_events, run_layer
from caretables.resources import RESOURCES, Resource
from caretables.sources.lake import Lake
from caretables.sources.table import Table

LAYER = "silver"


def run(
    lake: Lake, run_day: date, resources: Sequence[Resource] = RESOURCES
) -> LayerResult:
    """Merge the current bronze state into silver, with new versions effective at the scheduled time of ``run_day``.

    Only the daily partitions that bronze has loaded since the last silver run are read.
    """
    return run_layer(
        lake,
        LAYER,
        {
            resource.name: partial(_load, lake, resource, run_day)
            for resource in resources
        },
    )


def catch_up(lake: Lake, resources: Sequence[Resource] = RESOURCES) -> LayerResult:
    """Backfill, in a single write, the versions that running silver after each bronze load day would have added.

    Records that have since been overwritten in bronze are read from its journal. Each day is logged.
    """
    return run_layer(
        lake,
        LAYER,
        {resource.name: partial(_load, lake, resource, None) for resource in resources},
    )


def rebuild(lake: Lake, raw_dfs: Mapping[Resource, DataFrame]) -> LayerResult:
    """Rebuild and overwrite histories from raw records, for example after a change to the cleansing rules.

    If the lake has bronze tables, pass the output of ``read_merged_raw`` so later runs resume from the right checkpoint.
    """

    def rebuild_history(resource: Resource) -> Event:
        table = lake.silver(resource)
        # Collect the dates as strings, because Spark supports year 0 and Python does not.
        days = get_partition_days(
            raw_dfs[resource].select(
                parse_day("load_date").cast("string").alias("load_date")
            ),
            table,
        ) - {None}
        history = table.clustered(
            silver.build_history_from_raw(raw_dfs[resource], resource, days), days
        )
        return Event(
            resource.name,
            LAYER,
            table.overwrite(history, lake.bronze(resource).progress),
            message="rebuilt",
        )

    return run_layer(
        lake,
        LAYER,
        {resource.name: partial(rebuild_history, resource) for resource in raw_dfs},
    )


def read_merged_raw(
    lake: Lake, resources: Sequence[Resource] = RESOURCES
) -> dict[Resource, DataFrame]:
    """Read the raw records for the days already loaded into bronze."""
    return {
        resource: lake.raw(resource).read(
            get_loaded_days(lake.bronze_journal(resource))
        )
        for resource in resources
    }


def load_report(lake: Lake, resources: Sequence[Resource] = RESOURCES) -> DataFrame:
    """Report daily and cumulative version counts per resource. Days without changes come from the bronze journals."""

    def read_load_activity(resource: Resource) -> DataFrame:
        versions = (
            lake.silver(resource)
            .read()
            .select(to_utc_date("scd_start_date").alias("load_date"), "scd_version")
        )
        return union_by_name(
            [
                versions,
                lake.bronze_journal(resource).read().selectExpr("run_day AS load_date"),
            ]
        )

    activity_df = union_with_label(
        {resource: read_load_activity(resource) for resource in resources}, "resource"
    )
    daily_counts = activity_df.groupBy("resource", "load_date").agg(
        F.count_if(F.col("scd_version") == 1).alias("new_ids"),
        F.count_if(F.col("scd_version") > 1).alias("changed_ids"),
        F.count("scd_version").alias("new_versions"),
    )
    cumulative_window = Window.partitionBy("resource").orderBy("load_date")
    return daily_counts.withColumns(
        {
            "current_rows": F.sum("new_ids").over(cumulative_window),
            "total_rows": F.sum("new_versions").over(cumulative_window),
        }
    )


def _load(lake: Lake, resource: Resource, run_day: date | None) -> Event:
    source = lake.bronze(resource).require()
    journal = lake.bronze_journal(resource)
    target = lake.silver(resource)
    silver_checkpoint = target.progress.get("journal", 0)
    bronze_checkpoint = source.progress["journal"]
    if silver_checkpoint == bronze_checkpoint:
        return Event(
            resource.name, LAYER, count_history_rows(target), message="nothing new"
        )

    # Effective dates must never decrease, even when an earlier day is rerun.
    previous_run_day = get_last_run_day(target)
    merged_days = get_loaded_days(journal) - get_loaded_days(
        journal, after_load=bronze_checkpoint
    )
    effective_day = max(
        run_day or previous_run_day, previous_run_day, get_last_run_day(journal)
    )
    if run_day is None:
        changed_df = read_journal_entries(
            journal, silver_checkpoint + 1, bronze_checkpoint
        ).filter(bronze.IS_CHANGE)
        scd_start = get_run_time_column(F.greatest("run_day", F.lit(previous_run_day)))
    else:
        changed_df = _get_changed_rows(
            source, journal, silver_checkpoint, previous_run_day
        )
        scd_start = F.lit(get_run_time(effective_day))

    cleansed_df = silver.cleanse(
        changed_df.withColumn("scd_start_date", scd_start), resource
    )
    incoming_df = cleansed_df.selectExpr(*silver.columns(resource), "scd_start_date")
    progress = {"journal": bronze_checkpoint, "run_day": effective_day.isoformat()}
    order_columns = ("scd_start_date", *bronze.RECENCY_COLUMNS)
    prefilter = not source.is_tiny()
    stats = merge_versions(
        target,
        incoming_df,
        bronze.KEY_COLUMN,
        bronze.HASH_COLUMN,
        order_columns,
        progress,
        revive=True,
        screen=prefilter,
    )
    events = [
        Event(
            resource.name,
            LAYER,
            stats.total_rows,
            message=f"day={effective_day} {stats}",
        )
    ]
    if (
        run_day is None
        and len(backfill_days := {day for day in merged_days if day > previous_run_day})
        > 1
    ):
        events = _build_daily_events(target, resource, backfill_days)
        log_events(lake, events[:-1])
    return events[-1]


def _get_changed_rows(
    source: Table, journal: Table, silver_checkpoint: int, previous_run_day: date
) -> DataFrame:
    """Return all bronze rows from new partitions, plus rows that later loads changed in already processed partitions."""
    changed_days = get_changed_days(journal, after_load=silver_checkpoint)
    processed_days = {
        day for day in changed_days if silver_checkpoint and day <= previous_run_day
    }
    if not processed_days:
        return source.read(changed_days)
    changes = read_journal_entries(
        journal, silver_checkpoint + 1, source.progress["journal"]
    ).filter(bronze.IS_CHANGE)
    return union_by_name(
        [
            source.read(changed_days - processed_days),
            filter_by_ids(source.read(processed_days), changes),
        ]
    )


def _build_daily_events(
    history: Table, resource: Resource, backfill_days: set[date]
) -> list[Event]:
    """Build one event per backfilled day, reading only versions that start at or after the first day's run time."""
    new_versions = history.read().filter(
        F.col("scd_start_date") >= get_run_time(min(backfill_days))
    )
    count_exprs = F.count_if(F.col("scd_version") == 1), F.count_if(
        F.col("scd_version") > 1
    )
    daily_counts = {
        day: counts
        for day, *counts in new_versions.groupBy(to_utc_date("scd_start_date"))
        .agg(*count_exprs)
        .collect()
    }

    def build_event(day: date) -> Event:
        total_rows = count_history_rows(history) - sum(
            sum(counts) for start_day, counts in daily_counts.items() if start_day > day
        )
        stats = HistoryMergeStats(*daily_counts.get(day, (0, 0)), total_rows)
        return Event(resource.name, LAYER, total_rows, message=f"day={day} {stats}")

    return [build_event(day) for day in sorted(backfill_days | daily_counts.keys())]

"""Streaming jobs for the raw, bronze, silver and gold layers.

Raw records are written to the lake's regular raw tables. All other tables are stored under ``live/``,
separate from the daily batch tables, because each table supports only a single writer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caretables.functions.times import get_run_time_column
from caretables.layers import bronze, gold, prevalence, silver
from caretables.operators.history import VERSION_COLUMNS
from caretables.operators.lookup import join_dimension
from caretables.operators.newest import keep_latest
from caretables.operators.stack import union_by_name
from caretables.plans.raw_job import with_load_day
from caretables.plans.runlog import run_concurrently
from caretables.resources import CONDITION, RESOURCES, Resource
from caretables.sources import bundles
from caretables.sources.lake import Lake
from caretables.sources.scratch import cached, stage_df
from caretables.sources.table import Table
from caretables.streaming.live import LiveTable
from caretables.streaming.runner import MicroBatch, for_each_batch

_VERSION_KEYS = (bronze.KEY_COLUMN, "scd_version")


def live_bronze_table(lake: Lake, resource: Resource) -> LiveTable:
    """Return the target table of ``upsert_bronze``."""
    return LiveTable(
        lake.table(f"live/bronze/{resource.folder}", "load_date"),
        [bronze.KEY_COLUMN],
        bronze.DEDUP_ORDER,
    )


def live_silver_table(lake: Lake, resource: Resource) -> LiveTable:
    """Return the target table of ``maintain_history``."""
    return LiveTable(
        lake.table(f"live/silver/{resource.folder}", "load_date"), _VERSION_KEYS
    )


def live_prevalence_table(lake: Lake) -> Table:
    """Return the target table of ``maintain_prevalence``."""
    return lake.table("live/gold/condition_prevalence")


def ingest_pages(pages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append the entries of every landed page to the raw tables, including retries and reruns."""

    def process_batch(batch: MicroBatch) -> None:
        def append_resource(resource: Resource) -> None:
            batch.append(
                lake.raw(resource),
                with_load_day(
                    entries_df.filter(F.col("resource_type") == resource.name)
                ),
            )

        with cached(
            bundles.explode_entries(bundles.filter_supported_pages(batch.rows))
        ) as entries_df:
            run_concurrently(lake, append_resource, RESOURCES)

    return for_each_batch(pages, lake, "raw", process_batch)


def upsert_bronze(raw: DataFrame, lake: Lake, resource: Resource) -> DataStreamWriter:
    """Upsert the latest record per id, regardless of arrival order and without looking up existing rows."""

    def process_batch(batch: MicroBatch) -> None:
        live_bronze_table(lake, resource).put(
            batch, bronze.get_latest_records(batch.rows)
        )

    return for_each_batch(
        bronze.flatten(raw, resource), lake, f"bronze_{resource.folder}", process_batch
    )


def maintain_history(
    raw: DataFrame, lake: Lake, resource: Resource
) -> DataStreamWriter:
    """Maintain the same SCD Type 2 history as the daily runs. Load dates must arrive in ascending order.

    A load date may span several batches, so its version can still be replaced or deleted. When an id
    is updated, its latest versions are therefore recomputed from those versions and the new records.
    """

    def process_batch(batch: MicroBatch) -> None:
        last_seen_table = LiveTable(
            lake.table(f"live/state/{resource.folder}_sightings"),
            [bronze.KEY_COLUMN],
            bronze.DEDUP_ORDER,
        )
        updates_df = _filter_newer_than_stored(
            keep_latest(
                batch.rows, [bronze.KEY_COLUMN, "load_date"], bronze.DEDUP_ORDER
            ),
            last_seen_table,
        )
        _extend_history(
            live_silver_table(lake, resource),
            silver.cleanse(_drop_unchanged_ids(updates_df), resource),
            batch,
        )
        last_seen_table.put(
            batch,
            bronze.get_latest_records(
                updates_df.select(bronze.KEY_COLUMN, *bronze.DEDUP_ORDER)
            ),
        )

    return for_each_batch(
        bronze.flatten(raw, resource), lake, f"silver_{resource.folder}", process_batch
    )


def maintain_prevalence(raw_conditions: DataFrame, lake: Lake) -> DataStreamWriter:
    """Incrementally update condition prevalence using the latest record of each condition.

    The aggregates are committed before the case state. A replayed batch therefore computes the same
    changes and applies them only to the tables that have not committed them yet.
    """

    def process_batch(batch: MicroBatch) -> None:
        prevalence_table = live_prevalence_table(lake)
        cases_table = LiveTable(
            lake.table("live/state/condition_cases"),
            [bronze.KEY_COLUMN],
            bronze.RECENCY_COLUMNS,
        )
        updates_df = _filter_newer_than_stored(
            keep_latest(batch.rows, [bronze.KEY_COLUMN], bronze.RECENCY_COLUMNS),
            cases_table,
        )
        added_df = updates_df.drop("stored")
        replaced_df = updates_df.filter("stored IS NOT NULL").select("stored.*")
        if not prevalence_table.exists:
            prevalence_table.overwrite(
                gold.build_condition_prevalence(added_df), batch.mark
            )
        elif batch.is_new_to(prevalence_table):
            prevalence_table.overwrite(
                prevalence.apply_case_changes(
                    prevalence_table.read(), cases_table.read(), added_df, replaced_df
                ),
                batch.mark,
            )
        cases_table.put(batch, added_df)

    conditions_df = silver.cleanse(bronze.flatten(raw_conditions, CONDITION), CONDITION)
    facts_df = gold.build_condition_fact(
        conditions_df, bronze.KEY_COLUMN, "extraction_timestamp", bronze.HASH_COLUMN
    )
    cases_df = facts_df.select(
        bronze.KEY_COLUMN, *bronze.RECENCY_COLUMNS, *prevalence.CASE_COLUMNS
    )
    return for_each_batch(cases_df, lake, "condition_prevalence", process_batch)


def _filter_newer_than_stored(
    records_df: DataFrame, state_table: LiveTable
) -> DataFrame:
    """Return records that are new or newer by the state table's ordering, with any existing row as ``stored``."""
    incoming_df, _ = stage_df(records_df)
    if not state_table.table.exists:
        return incoming_df.withColumn("stored", F.lit(None).cast(incoming_df.schema))
    stored_df = (
        state_table.read()
        .join(incoming_df, bronze.KEY_COLUMN, "left_semi")
        .select(bronze.KEY_COLUMN, F.struct("*").alias("stored"))
    )
    stored_sort_key = F.struct(
        *[F.col("stored")[name].alias(name) for name in state_table.order]
    )
    joined_df = incoming_df.join(stored_df, bronze.KEY_COLUMN, "left")
    return stage_df(
        joined_df.filter(
            F.isnull("stored") | (F.struct(*state_table.order) > stored_sort_key)
        )
    )[0]


def _drop_unchanged_ids(updates_df: DataFrame) -> DataFrame:
    """Drop ids whose incoming records all repeat the stored row hash on a later load date."""
    is_unchanged = F.expr(
        "coalesce(row_hash = stored.row_hash AND load_date > stored.load_date, false)"
    )
    all_unchanged = F.bool_and(is_unchanged).over(Window.partitionBy(bronze.KEY_COLUMN))
    return (
        updates_df.withColumn("idle", all_unchanged)
        .filter("NOT idle")
        .drop("stored", "idle")
    )


def _extend_history(
    history_table: LiveTable, records_df: DataFrame, batch: MicroBatch
) -> None:
    """Recompute each id's SCD versions, starting from the one valid just before its earliest incoming load date."""
    if not history_table.table.exists:
        history_table.put(batch, silver.build_versions(records_df))
        return
    first_runs_df, _ = stage_df(
        records_df.groupBy(bronze.KEY_COLUMN).agg(
            get_run_time_column(F.min("load_date")).alias("first_run")
        )
    )
    stored_df = join_dimension(
        history_table.read(), first_runs_df, [bronze.KEY_COLUMN], "inner"
    )
    affected_df = stored_df.filter(
        "scd_is_current OR scd_end_date >= first_run"
    ).select(*records_df.columns, "scd_version")
    with cached(affected_df) as old_versions_df:
        version_offset = F.coalesce(
            F.min("scd_version").over(Window.partitionBy(bronze.KEY_COLUMN)) - 1,
            F.lit(0),
        )
        versions_df = silver.build_versions(
            union_by_name([old_versions_df, records_df]).withColumn(
                "settled", version_offset
            ),
            after=F.col("settled"),
        )
        with cached(
            versions_df.select(*records_df.columns, *VERSION_COLUMNS)
        ) as new_versions_df:
            history_table.put(
                batch,
                new_versions_df,
                withdrawn=old_versions_df.join(
                    new_versions_df, list(_VERSION_KEYS), "left_anti"
                ),
            )

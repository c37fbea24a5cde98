"""Streaming monitors for incoming observations and the run log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caretables.functions.documents import evaluate_once
from caretables.functions.text import parse_number
from caretables.functions.times import (
    elapsed_seconds,
    parse_time,
    time_bucket,
    to_utc_date,
)
from caretables.layers import bronze
from caretables.operators.stack import union_by_name
from caretables.plans.merging import get_partition_days
from caretables.plans.runlog import ERROR
from caretables.resources import LAST_UPDATED_PATH, OBSERVATION
from caretables.sources.lake import Lake
from caretables.sources.scratch import cached
from caretables.sources.table import Table
from caretables.streaming.runner import MicroBatch, for_each_batch

_WINDOW_KEYS = ("window_start", "code_value", "value_unit")


def window_figures(lake: Lake) -> DataFrame:
    """Return the current window metrics of ``monitor_observations``: counts, and the mean and max of on-time values."""
    avg_value = F.try_divide("value_sum", "value_count").alias("avg_value")
    return (
        _observation_windows_table(lake)
        .read()
        .select(
            *_WINDOW_KEYS, "on_time_records", "late_records", avg_value, "max_value"
        )
    )


def late_observations_table(lake: Lake) -> Table:
    """Return the side output table for late records from ``monitor_observations``."""
    return lake.table("live/monitors/late_observations")


def incidents_table(lake: Lake) -> Table:
    """Return the target table of ``monitor_errors``."""
    return lake.table("live/monitors/error_incidents")


def monitor_observations(
    raw_observations: DataFrame,
    lake: Lake,
    length: timedelta = timedelta(hours=6),
    allowed_lateness_days: int = 2,
) -> DataStreamWriter:
    """Aggregate observations in tumbling windows on their update time, and write late records to a side output.

    A record is late if it landed more than ``allowed_lateness_days`` after its update date. Lateness depends
    only on the record itself, so the aggregates are independent of arrival order. Each batch updates the
    stored aggregates only in the date partitions for which it has records.
    """
    field_paths = {
        field.name: field.path
        for field in OBSERVATION.fields
        if field.name in (*_WINDOW_KEYS, "value_quantity")
    }
    records_df = bronze.get_valid_records(
        raw_observations, field_paths | {"updated": LAST_UPDATED_PATH}
    )
    events_df = records_df.withColumn(
        "event_time", evaluate_once(parse_time("updated"))
    ).filter("event_time IS NOT NULL")
    is_late = F.datediff("load_date", to_utc_date("event_time")) > allowed_lateness_days
    on_time_value = F.when(~is_late, parse_number("value_quantity"))
    window_start = F.window("event_time", f"{length.total_seconds()} seconds")["start"]
    sum_columns = {
        "on_time_records": (~is_late).cast("long"),
        "late_records": is_late.cast("long"),
        "value_count": on_time_value.isNotNull().cast("long"),
        "value_sum": on_time_value,
    }
    derived_columns = sum_columns | {
        "window_start": window_start,
        "window_day": to_utc_date(window_start),
        "max_value": on_time_value,
        "late_record": F.when(
            is_late, F.struct(bronze.KEY_COLUMN, "event_time", *bronze.METADATA_COLUMNS)
        ),
    }
    metrics_df = events_df.withColumns(derived_columns).select(
        "code_value", "value_unit", *derived_columns
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in sum_columns],
        F.max("max_value").alias("max_value"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        windows_table = _observation_windows_table(lake)
        with cached(batch.rows) as batch_df:
            batch.append(
                late_observations_table(lake),
                batch_df.filter("late_records > 0").select("late_record.*"),
            )
            if batch.is_new_to(windows_table):
                stored_dfs = (
                    [windows_table.read(get_partition_days(batch_df, windows_table))]
                    if windows_table.exists
                    else []
                )
                totals_df = (
                    union_by_name([batch_df, *stored_dfs])
                    .groupBy(*_WINDOW_KEYS, "window_day")
                    .agg(*agg_exprs)
                )
                windows_table.replace_days(
                    windows_table.clustered(totals_df), progress=batch.mark
                )

    return for_each_batch(metrics_df, lake, "observation_windows", process_batch)


def monitor_errors(
    log: DataFrame, lake: Lake, max_gap: timedelta = timedelta(minutes=10)
) -> DataStreamWriter:
    """Sessionize each layer's distinct errors into incidents, which end after ``max_gap`` without an error.

    Errors are deduplicated across batches by a digest, which is stored and looked up in their date partition.
    A late-arriving error can merge two incidents.
    """
    digest = F.sha2(
        F.to_json(F.struct(*log.columns, F.unix_micros("log_ts"))), 256
    ).alias("digest")
    errors_df = log.filter(F.col("status") == ERROR).select(
        "layer", "resource", "log_ts", digest
    )

    def process_batch(batch: MicroBatch) -> None:
        target_table = incidents_table(lake)
        state_table = lake.table("live/state/errors", "log_day")
        new_errors_df = batch.rows.distinct()
        if state_table.exists:
            new_errors_df = new_errors_df.join(
                state_table.read(get_partition_days(batch.rows, state_table)),
                "digest",
                "left_anti",
            )
        with cached(new_errors_df):
            if batch.is_new_to(target_table):
                target_table.overwrite(
                    _merge_incidents(
                        target_table, new_errors_df, int(max_gap.total_seconds())
                    ),
                    batch.mark,
                )
            batch.append(state_table, state_table.clustered(new_errors_df))

    return for_each_batch(
        errors_df.withColumn("log_day", to_utc_date("log_ts")),
        lake,
        "error_incidents",
        process_batch,
    )


def _merge_incidents(table: Table, errors_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the stored incidents merged with the new errors.

    Errors in the same ``gap_seconds`` time bucket always share an incident, so they are pre-aggregated per bucket.
    The number of rows sorted per layer is then bounded by the time range, regardless of the error count.
    """
    agg_exprs = (
        F.min("first_error_at").alias("first_error_at"),
        F.max("last_error_at").alias("last_error_at"),
        F.sum("errors").alias("errors"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("resources")))).alias(
            "resources"
        ),
    )
    error_intervals_df = errors_df.selectExpr(
        "layer",
        "log_ts AS first_error_at",
        "log_ts AS last_error_at",
        "1 AS errors",
        "array(resource) AS resources",
    )
    bucket = time_bucket("first_error_at", gap_seconds).alias("slot")
    intervals_df = (
        error_intervals_df.groupBy("layer", bucket).agg(*agg_exprs).drop("slot")
    )
    if table.exists:
        intervals_df = union_by_name([intervals_df, table.read()])
    layer_window = Window.partitionBy("layer").orderBy("first_error_at")
    max_previous_end = F.max("last_error_at").over(
        layer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens", elapsed_seconds(max_previous_end, "first_error_at") > gap_seconds
    )
    sessionized_df = flagged_df.withColumn(
        "incident", F.count_if("opens").over(layer_window)
    )
    return sessionized_df.groupBy("layer", "incident").agg(*agg_exprs).drop("incident")


def _observation_windows_table(lake: Lake) -> Table:
    return lake.table("live/monitors/observation_windows", "window_day")

"""Pipeline health reports based on the run log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.times import (
    elapsed_seconds,
    parse_day,
    get_run_time_column,
    to_utc_date,
)
from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.ordered import min_after
from caretables.operators.stack import union_with_label
from caretables.plans.runlog import ERROR, SUCCESS, WARNING
from caretables.resources import Resource


def recent_events(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` events, ranked from newest to oldest."""
    tiebreakers = ("resource", "layer", "status", "records_count", "message")
    sort_order = [F.desc("log_ts"), *map(F.asc_nulls_last, tiebreakers)]
    return (
        log.orderBy(*sort_order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def ingestion_events(raw_dfs: Mapping[Resource, DataFrame]) -> DataFrame:
    """Derive log events for raw load days that were ingested without logging, with an extra ``load_date`` column."""
    records = union_with_label(raw_dfs, "resource").withColumn(
        "load_date", parse_day("load_date")
    )
    daily_counts = (
        records.filter("load_date IS NOT NULL")
        .groupBy("resource", "load_date")
        .agg(
            F.count("*").alias("records_count"),
            F.count_distinct("api_url_or_params").alias("pages"),
        )
    )
    return daily_counts.select(
        get_run_time_column("load_date").alias("log_ts"),
        "resource",
        F.lit("raw").alias("layer"),
        "records_count",
        F.lit(SUCCESS).alias("status"),
        F.format_string("pages=%d", "pages").alias("message"),
        "load_date",
    )


def daily_health(
    log: DataFrame, baseline_days: int = 7, alert_factor: float = 2.0
) -> DataFrame:
    """Count distinct events per day, layer and resource, and flag record volume anomalies against a trailing average."""
    status = F.col("status")
    daily_stats = (
        log.distinct()
        .groupBy(to_utc_date("log_ts").alias("log_date"), "layer", "resource")
        .agg(
            F.count("*").alias("events"),
            F.count_if(status == ERROR).alias("errors"),
            F.count_if(status == WARNING).alias("warnings"),
            F.avg(F.when(status == SUCCESS, F.col("records_count"))).alias(
                "avg_records"
            ),
        )
    )
    date_window = Window.partitionBy("layer", "resource").orderBy(
        F.unix_date("log_date")
    )
    volume = F.col("avg_records")
    baseline = F.avg("avg_records").over(date_window.rangeBetween(-baseline_days, -1))
    is_anomaly = (volume > baseline * alert_factor) | (volume < baseline / alert_factor)
    return daily_stats.withColumns(
        {"baseline": baseline, "volume_alert": F.coalesce(is_anomaly, F.lit(False))}
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Return each period of consecutive failures per layer and resource, with its recovery time, if any."""
    load_keys = ("layer", "resource")
    errors = (
        log.filter(F.col("status") == ERROR)
        .distinct()
        .groupBy(*load_keys, "log_ts")
        .count()
    )
    successes = (
        log.filter(F.col("status") == SUCCESS)
        .select(*load_keys, F.col("log_ts").alias("succeeded_at"))
        .distinct()
    )
    recovery_df = with_running_event_aggregates(
        errors,
        successes,
        load_keys,
        "log_ts",
        "succeeded_at",
        recovered_at=min_after("succeeded_at"),
    )
    outages = recovery_df.groupBy(*load_keys, "recovered_at").agg(
        F.min("log_ts").alias("started_at"),
        F.max("log_ts").alias("last_error_at"),
        F.sum("count").alias("errors"),
    )
    recovery_minutes = (elapsed_seconds("started_at", "recovered_at") / 60).alias(
        "recovery_minutes"
    )
    return outages.select(
        *load_keys,
        "started_at",
        "last_error_at",
        "errors",
        "recovered_at",
        recovery_minutes
    )

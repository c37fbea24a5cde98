"""Silver layer: cleanse bronze rows, derive foreign keys and build SCD Type 2 history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame

from caretables.functions.text import extract_reference_id
from caretables.functions.times import get_run_time_column
from caretables.layers import bronze
from caretables.operators.history import VERSION_COLUMNS, number_versions
from caretables.operators.newest import keep_latest
from caretables.resources import Resource


def cleanse(df: DataFrame, resource: Resource) -> DataFrame:
    """Apply the silver field transformations to bronze rows and extract foreign keys from their references."""
    cleansed_columns = {
        field.name: field.silver(field.name)
        for field in resource.fields
        if field.silver
    }
    foreign_keys = {
        link.name: extract_reference_id(link.field, link.target)
        for link in resource.links
    }
    return df.withColumns(cleansed_columns | foreign_keys)


def build_versions(
    df: DataFrame, after: Column | int = 0, days: Collection[date | str] | None = None
) -> DataFrame:
    """Build SCD Type 2 versions, with each change effective from the scheduled run on its load date."""
    changes_df = bronze.get_daily_changes(df, days).withColumn(
        "scd_start_date", get_run_time_column("load_date")
    )
    return number_versions(changes_df, bronze.KEY_COLUMN, ["load_date"], after)


def build_history_from_raw(
    raw_df: DataFrame, resource: Resource, days: Collection[date | str] | None = None
) -> DataFrame:
    """Build in one pass the history that daily runs would produce. For ``days``, see ``bronze.get_daily_changes``."""
    history_df = build_versions(bronze.flatten(raw_df, resource), days=days)
    return cleanse(history_df, resource).selectExpr(
        *columns(resource), *VERSION_COLUMNS
    )


def build_snapshot_from_raw(raw_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest cleansed record for each id, using a single shuffle.

    Field values match the history's current rows. The extraction timestamp and load date come from the
    payload's latest extraction rather than its first, and request and version columns are omitted.
    """
    bronze_df = bronze.flatten(raw_df, resource).drop(*bronze.SOURCE_COLUMNS)
    return cleanse(
        keep_latest(bronze_df, [bronze.KEY_COLUMN], bronze.RECENCY_COLUMNS), resource
    )


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the current version of each id."""
    return history_df.filter("scd_is_current")


def columns(resource: Resource) -> list[str]:
    """Return the column names of a resource's silver table, excluding the four trailing version columns."""
    return [*bronze.columns(resource), *[link.name for link in resource.links]]

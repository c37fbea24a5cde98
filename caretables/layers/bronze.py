"""Bronze layer: flatten raw records into columns, hash them and detect changes."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.documents import with_json_fields
from caretables.functions.times import parse_day, parse_time
from caretables.operators.newest import keep_latest, keep_latest_per_day
from caretables.operators.upsert import INSERTED, UNCHANGED, UPDATED
from caretables.resources import Resource

KEY_COLUMN = "fhir_id"
HASH_COLUMN = "row_hash"
METADATA_COLUMNS = (
    "raw_json",
    "extraction_timestamp",
    "api_url_or_params",
    "load_date",
    "resource_type",
    HASH_COLUMN,
)

# Ordering used to pick the latest record per id. RECENCY_COLUMNS ranks different payloads; SOURCE_COLUMNS
# is only a deterministic tiebreaker between duplicates of the same payload.
RECENCY_COLUMNS = ("extraction_timestamp", "load_date", HASH_COLUMN)
SOURCE_COLUMNS = ("api_url_or_params", "resource_type")
DEDUP_ORDER = (*RECENCY_COLUMNS, *SOURCE_COLUMNS)

# Predicate for the rows of ``with_merge_actions`` that a merge inserts or updates.
IS_CHANGE = f"action <> '{UNCHANGED}'"


def validate_raw_records(
    raw_df: DataFrame, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Return all raw rows with ``fhir_id``, a string column per path, and a rejection ``reason`` if invalid."""
    payload_error = F.expr(
        f"CASE WHEN NOT is_object THEN 'bad_json' WHEN {KEY_COLUMN} IS NULL THEN 'no_id' END"
    )
    load_date_error = F.when(F.isnull(parse_day("load_date")), "bad_load_date")
    return (
        _with_raw_json_fields(raw_df, paths)
        .withColumn("reason", F.coalesce(payload_error, load_date_error))
        .drop("is_object")
    )


def build_metadata_columns() -> dict[str, Column]:
    """Build expressions for a raw record's content hash and its parsed extraction timestamp and load date.

    The hash covers the raw JSON as ingested, so server metadata and key order affect it.
    """
    return {
        "extraction_timestamp": parse_time("extraction_timestamp"),
        "load_date": parse_day("load_date"),
        HASH_COLUMN: F.expr("sha2(raw_json, 256)"),
    }


def get_valid_records(
    raw_df: DataFrame, paths: Mapping[str, str] | None = None, **derived_columns: Column
) -> DataFrame:
    """Return rows that pass ``validate_raw_records``, with typed metadata, a column per path and any derived columns."""
    is_valid = F.isnotnull(KEY_COLUMN) & F.isnotnull(parse_day("load_date"))
    return (
        _with_raw_json_fields(raw_df, paths)
        .filter(is_valid)
        .withColumns(build_metadata_columns() | derived_columns)
        .drop("is_object")
    )


def flatten(raw_df: DataFrame, resource: Resource, **extra_paths: str) -> DataFrame:
    """Flatten each valid raw row into a bronze row. Extra paths add columns without additional parsing."""
    paths = {field.name: field.path for field in resource.fields} | extra_paths
    derived_columns = {
        field.name: field.bronze(field.name)
        for field in resource.fields
        if field.bronze
    }
    resource_type = F.expr(f"coalesce(resource_type, '{resource.name}')")
    return get_valid_records(
        raw_df, paths, resource_type=resource_type, **derived_columns
    ).selectExpr(*columns(resource), *extra_paths)


def columns(resource: Resource) -> list[str]:
    """Return the column names of a resource's bronze table."""
    return [KEY_COLUMN, *resource.field_names, *METADATA_COLUMNS]


def build_recency_key() -> Column:
    """Build a sort key that is greater for more recent records of an id."""
    return F.expr(f"struct({', '.join(RECENCY_COLUMNS)})")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each id."""
    return keep_latest(df, [KEY_COLUMN], DEDUP_ORDER)


def with_merge_actions(
    daily_df: DataFrame,
    key_columns: Sequence[str] = (KEY_COLUMN,),
    resumed: bool = False,
) -> DataFrame:
    """Add the ``action`` a daily merge would take on each record. Expects one row per id and load date.

    The table always holds the payload of the latest record so far, so a record is an update if and only
    if it is newer than that record and has a different hash. A running maximum therefore resolves any
    number of days in one pass.

    With ``resumed``, records carry the state from earlier loads: the id's ``stored_hash`` and, in ``newest``,
    the ``build_recency_key`` value of its latest record that still applies. They are merged on their
    ``run_day``, and only the latest record per id and run day can take effect.
    """
    order = (
        [F.col("run_day"), build_recency_key().desc()]
        if resumed
        else [F.col("load_date")]
    )
    previous_max = F.max(build_recency_key()).over(
        Window.partitionBy(*key_columns)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_hash = F.expr(f"_leader.{HASH_COLUMN}")
    if resumed:
        previous_max = F.greatest(previous_max, "newest")
        previous_hash = F.coalesce(previous_hash, "stored_hash")
    is_update = (F.isnull("_leader") | (build_recency_key() > F.expr("_leader"))) & (
        F.col(HASH_COLUMN) != previous_hash
    )
    action = (
        F.when(previous_hash.isNull(), INSERTED)
        .when(is_update, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        daily_df.withColumn("_leader", previous_max)
        .withColumn("action", action)
        .drop("_leader")
    )


def get_daily_changes(
    df: DataFrame, load_dates: Collection[date | str] | None = None
) -> DataFrame:
    """Return the rows that one merge per load date would insert or update, starting from an empty table.

    Passing all of the records' ``load_dates`` avoids a shuffle.
    """
    if load_dates is None:
        daily_df = keep_latest(df, [KEY_COLUMN, "load_date"], DEDUP_ORDER)
    else:
        daily_df = keep_latest_per_day(
            df, KEY_COLUMN, "load_date", load_dates, DEDUP_ORDER, "_copies"
        ).drop("_copies")
    return with_merge_actions(daily_df).filter(IS_CHANGE).drop("action")


def _with_raw_json_fields(
    raw_df: DataFrame, paths: Mapping[str, str] | None
) -> DataFrame:
    return with_json_fields(raw_df, "raw_json", {KEY_COLUMN: "id", **(paths or {})})

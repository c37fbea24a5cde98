"""Deduplicated, append-only feeds of record versions and observation-encounter pairs for downstream consumers.

Each row includes the ``batch_number`` that added it, so consumers can resume from their last processed batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caretables.functions.times import elapsed_seconds, time_bucket, to_utc_date
from caretables.layers import bronze, silver
from caretables.operators.stack import union_by_name
from caretables.operators.tiled import tiled_join
from caretables.plans.merging import get_partition_days
from caretables.resources import ENCOUNTER, OBSERVATION, VERSION_ID_PATH, Resource
from caretables.sources.lake import Lake
from caretables.sources.scratch import cached, stage_df
from caretables.sources.table import Table
from caretables.streaming.runner import MicroBatch, for_each_batch

_OBSERVATION_COLUMNS = (
    "observation_hash",
    "observation_id",
    "obs_code",
    "numeric_value",
)
_ENCOUNTER_COLUMNS = ("encounter_hash", "encounter_class")
_PAIR_KEYS = ("observation_hash", "encounter_hash")


def content_feed_table(lake: Lake, resource: Resource) -> Table:
    """Open the sink table for ``feed_contents``."""
    return lake.table(f"live/feeds/{resource.folder}_contents")


def pair_feed_table(lake: Lake) -> Table:
    """Open the sink table for ``feed_pairs``."""
    return lake.table("live/feeds/observation_encounter_pairs")


def feed_contents(raw: DataFrame, lake: Lake, resource: Resource) -> DataStreamWriter:
    """Append a resource's records to its feed on first arrival, deduplicated by content hash.

    Duplicates can arrive arbitrarily late, so the feed's own hash column serves as the deduplication state.
    """
    flattened_df = bronze.flatten(raw, resource, version_id=VERSION_ID_PATH)
    contents_df = flattened_df.select(
        bronze.KEY_COLUMN, bronze.HASH_COLUMN, "version_id", *resource.field_names
    )

    def process_batch(batch: MicroBatch) -> None:
        _append_new_rows(
            content_feed_table(lake, resource),
            batch.rows.distinct(),
            [bronze.HASH_COLUMN],
            batch,
        )

    return for_each_batch(
        contents_df, lake, f"{resource.folder}_contents", process_batch
    )


def feed_pairs(
    raw_observations_df: DataFrame,
    raw_encounters_df: DataFrame,
    lake: Lake,
    tolerance: timedelta = timedelta(hours=72),
) -> DataStreamWriter:
    """Join observation versions to versions of their encounter extracted within ``tolerance``, and append new pairs.

    Time is split into buckets as wide as the tolerance, and state holds the first and last extraction timestamp
    per content hash and bucket. Two versions match if and only if they share a bucket or are within tolerance across
    a boundary, so repeated extractions never fan out the join, and a batch only reads its own and adjacent buckets.
    """
    seconds = int(tolerance.total_seconds())
    observations_df = silver.cleanse(
        bronze.flatten(raw_observations_df, OBSERVATION), OBSERVATION
    ).selectExpr(
        "encounter_id",
        "extraction_timestamp",
        "row_hash AS observation_hash",
        "fhir_id AS observation_id",
        "code_value AS obs_code",
        "value_quantity AS numeric_value",
    )
    encounters_df = bronze.flatten(raw_encounters_df, ENCOUNTER).selectExpr(
        "fhir_id AS encounter_id",
        "extraction_timestamp",
        "row_hash AS encounter_hash",
        "class_code AS encounter_class",
    )
    events_df = union_by_name([observations_df, encounters_df]).dropna(
        subset=["encounter_id", "extraction_timestamp"]
    )

    def process_batch(batch: MicroBatch) -> None:
        state_table = lake.table("live/state/pairing_sightings", "slot_day")
        if not batch.is_new_to(state_table):
            return
        with cached(_aggregate_by_time_bucket(batch.rows, seconds)) as batch_df:
            if state_table.exists:
                day_offsets = range(-tolerance.days - 1, tolerance.days + 2)
                state_df = state_table.read(
                    {
                        day + timedelta(offset)
                        for day in get_partition_days(batch_df, state_table)
                        for offset in day_offsets
                    }
                )
                pairs_df = union_by_name(
                    [
                        join_within_interval(
                            batch_df, union_by_name([batch_df, state_df]), seconds
                        ),
                        join_within_interval(state_df, batch_df, seconds),
                    ]
                )
            else:
                pairs_df = join_within_interval(batch_df, batch_df, seconds)
            _append_new_rows(
                pair_feed_table(lake), pairs_df.distinct(), _PAIR_KEYS, batch
            )
            batch.append(state_table, state_table.clustered(batch_df))

    return for_each_batch(events_df, lake, "observation_encounter_pairs", process_batch)


def _append_new_rows(
    table: Table, df: DataFrame, dedup_keys: Sequence[str], batch: MicroBatch
) -> None:
    if table.exists:
        df, _ = stage_df(df)
        existing_keys_df = (
            table.read().select(*dedup_keys).join(df, list(dedup_keys), "left_semi")
        )
        df = df.join(existing_keys_df, list(dedup_keys), "left_anti")
    batch.append(table, df.withColumn("batch_number", F.lit(batch.number).cast("long")))


def _aggregate_by_time_bucket(events_df: DataFrame, seconds: int) -> DataFrame:
    bucket = time_bucket("extraction_timestamp", seconds).alias("slot")
    buckets_df = events_df.groupBy(
        "encounter_id", bucket, *_OBSERVATION_COLUMNS, *_ENCOUNTER_COLUMNS
    ).agg(
        F.min("extraction_timestamp").alias("first"),
        F.max("extraction_timestamp").alias("last"),
    )
    return buckets_df.withColumn(
        "slot_day", to_utc_date(F.timestamp_seconds(F.col("slot") * seconds))
    )


def join_within_interval(
    left_df: DataFrame, right_df: DataFrame, seconds: int
) -> DataFrame:
    """Join time-bucketed observations (left) to their encounters (right) extracted at most ``seconds`` apart."""
    observations_df = left_df.filter("observation_hash IS NOT NULL").drop(
        *_ENCOUNTER_COLUMNS
    )
    encounters_df = right_df.filter("encounter_hash IS NOT NULL").selectExpr(
        "encounter_id",
        "explode(sequence(slot - 1, slot + 1)) AS slot",
        "first AS encounter_first",
        "last AS encounter_last",
        *_ENCOUNTER_COLUMNS,
    )
    gap_seconds = F.greatest(
        elapsed_seconds("last", "encounter_first"),
        elapsed_seconds("encounter_last", "first"),
    )
    return (
        tiled_join(observations_df, encounters_df, ["encounter_id", "slot"])
        .filter(gap_seconds <= seconds)
        .select(
            *_PAIR_KEYS,
            "observation_id",
            "encounter_id",
            "obs_code",
            "numeric_value",
            "encounter_class",
        )
    )

"""Tests that streaming results are unaffected by micro-batch boundaries or mid-batch interruptions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from caretables.layers import gold, prevalence
from caretables.operators.stack import union_by_name
from caretables.resources import ENCOUNTER, OBSERVATION, PATIENT, RESOURCES
from caretables.sources.lake import Lake
from caretables.streaming import feeds, layers, monitors
from caretables.streaming.runner import (
    MicroBatch,
    run_available_now,
    for_each_batch,
    read_file_stream,
)
from tests.builders import record
from tests.comparing import assert_tables_equal

NUM_BATCHES = 3


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job under test, with its source tables, result reader and the last table written in each batch."""

    sources: tuple[str, ...]
    job: Callable
    result: Callable[[Lake], DataFrame]
    last_table: str
    days_ascending: bool = False


STREAMING_CASES = {
    "stream_raw_ingestion": StreamingCase(
        ("bundle_pages",),
        layers.ingest_pages,
        lambda lake: union_by_name(lake.raw(resource).read() for resource in RESOURCES),
        "raw/condition",
    ),
    "stream_bronze_upsert": StreamingCase(
        ("raw_observation",),
        partial(layers.upsert_bronze, resource=OBSERVATION),
        lambda lake: layers.live_bronze_table(lake, OBSERVATION).read(),
        "bronze/observation",
    ),
    "stream_patient_history": StreamingCase(
        ("raw_patient",),
        partial(layers.maintain_history, resource=PATIENT),
        lambda lake: layers.live_silver_table(lake, PATIENT).read(),
        "patient_sightings",
        days_ascending=True,
    ),
    "stream_condition_prevalence": StreamingCase(
        ("raw_condition",),
        layers.maintain_prevalence,
        lambda lake: layers.live_prevalence_table(lake).read(),
        "condition_cases",
    ),
    "stream_distinct_contents": StreamingCase(
        ("raw_encounter",),
        partial(feeds.feed_contents, resource=ENCOUNTER),
        lambda lake: feeds.content_feed_table(lake, ENCOUNTER).read(),
        "encounter_contents",
    ),
    "stream_observation_encounter_join": StreamingCase(
        ("raw_observation", "raw_encounter"),
        feeds.feed_pairs,
        lambda lake: feeds.pair_feed_table(lake).read(),
        "pairing_sightings",
    ),
    "stream_observation_windows": StreamingCase(
        ("raw_observation",),
        monitors.monitor_observations,
        monitors.window_figures,
        "observation_windows",
    ),
    "stream_error_bursts": StreamingCase(
        ("run_log",),
        monitors.monitor_errors,
        lambda lake: monitors.incidents_table(lake).read(),
        "state/errors",
    ),
}


def write_source_batch(
    source_path: Path, landing_dir: Path, batch_index: int, days_ascending: bool
) -> None:
    """Shuffle the source table, optionally sort by load date, and write one of NUM_BATCHES roughly equal slices."""
    table = pq.read_table(source_path)
    table = table.take(Random(1).sample(range(len(table)), len(table)))
    table = table.sort_by("load_date") if days_ascending else table
    batch_size = len(table) // NUM_BATCHES + 1
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.slice(batch_index * batch_size, batch_size),
        landing_dir / f"{batch_index}.parquet",
    )


def test_side_output_row_count_matches_late_record_count(
    spark, lake, odd_folder, tmp_path
):
    source_path = odd_folder / "raw_observation.parquet"
    for batch_index in range(NUM_BATCHES):
        write_source_batch(
            source_path, tmp_path / "landing", batch_index, days_ascending=False
        )
    schema = spark.read.parquet(str(source_path)).schema
    stream_df = read_file_stream(
        spark, str(tmp_path / "landing"), schema, "parquet", files_per_batch=2
    )
    run_available_now(monitors.monitor_observations(stream_df, lake))

    side_output = monitors.late_observations_table(lake)
    assert side_output.version == 2
    assert (
        side_output.read().count()
        == monitors.window_figures(lake).selectExpr("sum(late_records)").first()[0]
        > 0
    )


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, lake, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "landing"))
    stream_df = read_file_stream(
        spark, str(tmp_path / "landing"), spark.range(0).schema, "parquet"
    )

    def append_batch(batch: MicroBatch) -> None:
        batch.append(lake.table("numbers"), batch.rows)

    for checkpoint_dir in ("first", "first", "second"):
        run_available_now(
            for_each_batch(
                stream_df,
                Lake(spark, str(tmp_path / checkpoint_dir)),
                "copy",
                append_batch,
            )
        )
    assert lake.table("numbers").read().count() == 6


def test_prevalence_rescans_stored_cases_only_when_min_or_max_is_retracted(spark):
    cases_df = spark.range(1000).selectExpr(
        *[
            "string(id) AS fhir_id",
            "string(id % 2) AS condition_code",
            "string(id DIV 4) AS patient_id",
        ],
        *[
            "string(NULL) AS condition_name",
            "'s' AS condition_code_system",
            "'active' AS clinical_status",
        ],
        "timestamp(id) AS onset_datetime",
    )
    replaced_df = cases_df.filter("fhir_id IN (0, 2, 501)")
    added_df = replaced_df.withColumn(
        "condition_code", replaced_df.fhir_id.substr(0, 0)
    )
    expected_df = gold.build_condition_prevalence(
        cases_df.subtract(replaced_df).union(added_df)
    )

    # Omit cases the incremental update should not need, so a full recomputation would give the wrong result.
    required_df = cases_df.filter(
        "condition_code = '0' AND fhir_id IN (0, 2, 4, 998) OR patient_id = '125'"
    )
    assert_tables_equal(
        prevalence.apply_case_changes(
            gold.build_condition_prevalence(cases_df),
            required_df,
            added_df,
            replaced_df,
        ),
        expected_df,
    )

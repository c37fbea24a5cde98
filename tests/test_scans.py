"""Tests for the number of table scans each job performs. All records are synthetic."""

import json
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from caretables.plans import bronze_job, erasure_job, silver_job
from caretables.plans.merging import (
    HistoryMergeStats,
    read_history_with_actions,
    merge_versions,
)
from caretables.resources import ENCOUNTER, PATIENT
from caretables.sources.local import create_local_df
from tests.builders import (
    day,
    land_raw_records,
    load_timestamp,
    raw_row,
    record,
    subject,
)
from tests.comparing import sort_rows, to_sorted_tuples
from tests.test_corrections import find_files_containing
from tests.test_loads import load
from tests.test_merging import ROW_SCHEMA, SCD2_SCHEMA


@pytest.fixture
def scans(spark, monkeypatch, configure) -> Counter:
    """Count file scans per table across write, collect and count actions, excluding scans of delete files."""

    def patch_action(cls: type, method_name: str) -> None:
        def wrapper(source, *args, original_method=getattr(cls, method_name), **kwargs):
            df = source if isinstance(source, DataFrame) else source._df
            plan = df._jdf.queryExecution().sparkPlan().toString()
            scan_counts.update(
                re.findall(r"FileScan \w+ \[(?!_of_file).*?/lake/(\w+/\w+)", plan)
            )
            return original_method(source, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    scan_counts = Counter()
    df_class = type(spark.range(0))
    configure("spark.sql.maxMetadataStringLength", "1000")
    for cls, method_name in (
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
        (df_class, "collect"),
        (df_class, "count"),
    ):
        patch_action(cls, method_name)
    return scan_counts


def test_daily_load_scans_history_once_to_compare_and_once_to_expire_rows(lake, scans):
    land_raw_records(
        lake,
        [
            *(record(fhir_id) for fhir_id in "abc"),
            record("a", 2, gender="male"),
            record("b", 2),
            record("d", 2),
        ],
    )
    load(lake, 1)
    bronze_job.run(lake, day(2), [PATIENT]).require_success()
    scans.clear()
    [event] = silver_job.run(lake, day(2), [PATIENT]).events
    assert event.message == "day=2024-03-02 new=1 changed=1 total_rows=5"
    assert scans["silver/patient"] == 2 and scans["bronze/patient"] <= 5


@pytest.mark.parametrize("screen", [False, True])
def test_scd2_merge_handles_null_keys_duplicate_keys_and_edge_case_dates(
    spark, lake, screen
):
    gregorian_gap_date = date(1582, 10, 10)
    existing_rows = [
        (None, "x", day(1), load_timestamp(1), None, True, 1),
        ("early", "x", gregorian_gap_date, load_timestamp(1), None, True, 1),
        ("twice", "x", day(1), load_timestamp(1), None, True, 1),
        ("twice", "x", day(1), load_timestamp(1), None, True, 1),
        ("undated", "x", None, load_timestamp(1), None, True, 1),
        ("versioned", "x", day(1), load_timestamp(3), None, True, 2),
        ("versioned", "w", day(2), load_timestamp(2), load_timestamp(3), False, 1),
    ]
    table = lake.table("history", "day")
    table.overwrite(create_local_df(spark, existing_rows, SCD2_SCHEMA))
    expected_versions = {
        None: 1,
        "": 1,
        "early": 2,
        "twice": 2,
        "undated": 2,
        "versioned": 3,
    }
    incoming_rows = [
        (key, "y", day(9), load_timestamp(9)) for key in [*expected_versions, "twice"]
    ]
    incoming_df = create_local_df(
        spark, incoming_rows, f"{ROW_SCHEMA}, scd_start_date timestamp"
    )

    assert merge_versions(
        table, incoming_df, "id", "hash", screen=screen
    ) == HistoryMergeStats(new=2, changed=4, total_rows=13)
    unchanged = [(*existing_rows[0], "kept"), (*existing_rows[-1], "kept")]
    expired = [
        (*row[:4], load_timestamp(9), False, row[6], "expired")
        for row in existing_rows[1:-1]
    ]
    inserted = [
        (*row, None, True, version, "new" if version == 1 else "changed")
        for row, version in zip(incoming_rows, expected_versions.values())
    ]
    assert to_sorted_tuples(read_history_with_actions(table)) == sort_rows(
        unchanged + expired + inserted
    )

    assert merge_versions(
        table, incoming_df.limit(0), "id", "hash", screen=screen
    ) == HistoryMergeStats(0, 0, total_rows=13)
    assert to_sorted_tuples(table.read()) == sort_rows(
        row[:-1] for row in unchanged + expired + inserted
    )


def prepare_eraser(lake, patient_id: str) -> erasure_job._Eraser:
    """Load the raw encounters into bronze and silver, and return an eraser for the given patient's encounters."""
    bronze_job.run(lake, resources=[ENCOUNTER]).require_success()
    silver_job.catch_up(lake, [ENCOUNTER]).require_success()
    return erasure_job._Eraser(
        lake,
        create_local_df(lake.spark, [[patient_id]], "erased_patient string"),
        ENCOUNTER,
    )


def test_erasure_scans_partitions_of_erased_current_versions_once(lake, scans):
    land_raw_records(
        lake,
        [record(fhir_id, subject=subject(fhir_id)) for fhir_id in ("gone", "stays")],
        ENCOUNTER,
    )
    eraser = prepare_eraser(lake, "gone")
    scans.clear()
    assert [
        (result.rows_before, result.rows_removed) for result in eraser.erase_layers()
    ] == [(2, 1)] * 3
    assert list(scans.values()) == [1] * 5


def test_erasure_finds_malformed_rows_on_other_days_and_preserves_unaffected_partitions(
    lake,
):
    null_id_json = json.dumps({"id": None, "subject": subject("gone")})
    # The truncated JSON record and the invalid load date are synthetic edge cases.
    malformed_rows = [
        raw_row(null_id_json, 2),
        raw_row(null_id_json, "soon", None),
        raw_row('{"id": "a'),
        raw_row(None),
        raw_row("", 4),
    ]
    duplicates = [record("a", subject=subject("gone"))] * 2
    land_raw_records(
        lake,
        [
            *duplicates,
            record("b", 3, subject=subject("gone")),
            record("unlinked", 2),
            *malformed_rows,
        ],
        ENCOUNTER,
    )
    eraser = prepare_eraser(lake, "gone")
    land_raw_records(lake, [record("redelivered", 3)], ENCOUNTER)
    unaffected_parts = lake.raw(ENCOUNTER).parts([day(3), day(4)])

    assert eraser.erase_layers()[0] == erasure_job.ErasureResult(
        "raw", "Encounter", 9, 4, unreadable=3
    )
    raw_table = lake.raw(ENCOUNTER)
    assert (
        raw_table.read().count() == 5
        and raw_table.parts([day(3), day(4)]) == unaffected_parts
    )
    assert not any(
        [table.remove_own_unused_folders() for table in lake.stored_tables()]
    )
    assert find_files_containing(lake, "gone") == []

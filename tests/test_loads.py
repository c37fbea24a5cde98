"""Tests for the bronze and silver load jobs."""

import pytest

from caretables.plans import bronze_job, silver_job
from caretables.plans.runlog import LayerFailedError
from caretables.resources import ENCOUNTER, PATIENT
from tests.builders import (
    day,
    land_raw_records,
    load_timestamp,
    make_raw_df,
    raw_row,
    record,
)
from tests.comparing import to_sorted_tuples
from tests.merge_model import HISTORY_COLUMNS, generate_change_log, expected_history


def load(lake, day_number: int) -> list:
    """Run the bronze and silver jobs for patients and return the first event from each."""
    results = [
        bronze_job.run(lake, day(day_number), [PATIENT]),
        silver_job.run(lake, day(day_number), [PATIENT]),
    ]
    return [result.require_success().events[0] for result in results]


def assert_matches_model(lake, records: list[tuple], num_days: int) -> None:
    history_df = lake.silver(PATIENT).read()
    columns = ("fhir_id", "row_hash", "extraction_timestamp", "load_date")
    assert to_sorted_tuples(history_df, *HISTORY_COLUMNS) == expected_history(
        records, num_days
    )
    assert to_sorted_tuples(lake.bronze(PATIENT).read(), *columns) == to_sorted_tuples(
        history_df.filter("scd_is_current"), *columns
    )


def test_daily_loads_and_rebuild_match_reference_model(lake):
    records = generate_change_log(seed=1, days=4)
    land_raw_records(lake, records)
    for day_number in (1, 2, 3):
        load(lake, day_number)
    assert_matches_model(lake, records, 3)

    silver_job.rebuild(
        lake, silver_job.read_merged_raw(lake, [PATIENT])
    ).require_success()
    assert_matches_model(lake, records, 3)
    counts = [event.records_count for event in load(lake, 4)]
    assert_matches_model(lake, records, 4)
    assert counts == [len(records), len(expected_history(records, 4))]


@pytest.mark.usefixtures("large_tables")
def test_catch_up_matches_daily_loads(lake):
    records = generate_change_log(seed=2, days=7)
    land_raw_records(lake, records)
    bronze_job.run(lake, day(2), [PATIENT]).require_success()
    silver_job.catch_up(lake, [PATIENT]).require_success()
    bronze_job.run(lake, day(5), [PATIENT]).require_success()
    bronze_job.run(lake, day(7), [PATIENT]).require_success()
    silver_job.catch_up(lake, [PATIENT]).require_success()
    assert_matches_model(lake, records, 7)


def test_unchanged_record_keeps_metadata_and_supersedes_late_arriving_record(lake):
    land_raw_records(
        lake,
        [
            record("a", 1, gender="male"),
            record("a", 3, gender="male"),
            record("a", 4, load_timestamp(2), gender="x"),
        ],
    )
    load(lake, 3)
    load(lake, 4)
    assert to_sorted_tuples(
        lake.bronze(PATIENT).read(), "gender", "extraction_timestamp"
    ) == [("male", load_timestamp(1))]
    assert lake.silver(PATIENT).read().count() == 1


def test_load_is_idempotent_and_counts_overwritten_partition_once(lake):
    land_raw_records(
        lake, [record("a", 1), record("a", 2, gender="male"), record("b", 2)]
    )
    load(lake, 2)
    versions = lake.bronze(PATIENT).version, lake.silver(PATIENT).version
    assert [(event.records_count, event.message) for event in load(lake, 2)] == [
        (3, "nothing new"),
        (2, "nothing new"),
    ]
    assert (lake.bronze(PATIENT).version, lake.silver(PATIENT).version) == versions

    land_raw_records(
        lake,
        [
            record("a", 2, load_timestamp(2, 9), gender="male"),
            record("b", 2, load_timestamp(2, 9), gender="other"),
        ],
    )
    assert [event.records_count for event in load(lake, 2)] == [3, 3]
    assert to_sorted_tuples(
        bronze_job.build_load_report(lake, [PATIENT]),
        "source_records",
        "inserted",
        "updated",
    ) == [
        (1, 1, 0),
        (3, 1, 2),
    ]


def test_late_arriving_partition_takes_effect_at_current_load(lake):
    land_raw_records(lake, [record("a", 3, gender="male")])
    load(lake, 3)
    land_raw_records(
        lake, [record("a", 1, load_timestamp(4), gender="other"), record("b", 1)]
    )
    load(lake, 4)
    assert to_sorted_tuples(
        lake.silver(PATIENT).read(),
        "fhir_id",
        "scd_version",
        "load_date",
        "scd_start_date",
    ) == [
        ("a", 1, day(3), load_timestamp(3)),
        ("a", 2, day(1), load_timestamp(4)),
        ("b", 1, day(1), load_timestamp(4)),
    ]


def test_rerun_of_earlier_day_does_not_backdate_versions(lake):
    land_raw_records(lake, [record("a", 1), record("a", 2, gender="male")])
    load(lake, 5)
    land_raw_records(lake, [record("a", 1, load_timestamp(6), gender="other")])
    load(lake, 1)
    periods = to_sorted_tuples(
        lake.silver(PATIENT).read(), "gender", "scd_start_date", "scd_end_date"
    )
    assert periods == [
        ("male", load_timestamp(5), load_timestamp(5)),
        ("other", load_timestamp(5), None),
    ]


def test_partition_overwrite_falls_back_to_older_records_and_retains_missing_ids(lake):
    land_raw_records(
        lake,
        [
            record("a", 1, gender="male"),
            *(record(fhir_id, 2, gender="other") for fhir_id in "abc"),
        ],
    )
    load(lake, 1)
    load(lake, 2)
    land_raw_records(lake, [record("c", 2, load_timestamp(1), gender="female")])
    load(lake, 3)
    land_raw_records(lake, [record("b", 4, load_timestamp(1), gender="male")])
    load(lake, 4)
    assert to_sorted_tuples(
        lake.silver(PATIENT).read(), "fhir_id", "scd_start_date", "load_date", "gender"
    ) == [
        ("a", load_timestamp(1), day(1), "male"),
        ("a", load_timestamp(2), day(2), "other"),
        ("a", load_timestamp(3), day(1), "male"),
        ("b", load_timestamp(2), day(2), "other"),
        ("b", load_timestamp(4), day(4), "male"),
        ("c", load_timestamp(2), day(2), "other"),
        ("c", load_timestamp(3), day(2), "female"),
    ]
    index_rows = to_sorted_tuples(
        lake.bronze_index(PATIENT).read(), "fhir_id", "stored_hash", "stored_day"
    )
    assert index_rows == to_sorted_tuples(
        lake.bronze(PATIENT).read(), "fhir_id", "row_hash", "load_date"
    )


def test_catch_up_logs_each_day(lake):
    land_raw_records(
        lake,
        [record("a", 1), record("a", 1), record("a", 2, gender="male"), record("b", 3)],
    )
    bronze_job.run(lake, resources=[PATIENT]).require_success()
    silver_job.catch_up(lake, [PATIENT]).require_success()
    assert to_sorted_tuples(lake.log().read(), "layer", "records_count", "message") == [
        ("bronze", 2, "day=2024-03-01 inserted=1 updated=0"),
        ("bronze", 3, "day=2024-03-02 inserted=0 updated=1"),
        ("bronze", 4, "day=2024-03-03 inserted=1 updated=0"),
        ("silver", 1, "day=2024-03-01 new=1 changed=0 total_rows=1"),
        ("silver", 2, "day=2024-03-02 new=0 changed=1 total_rows=2"),
        ("silver", 3, "day=2024-03-03 new=1 changed=0 total_rows=3"),
    ]


def test_next_load_recovers_from_interruption_after_journal_write(lake, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError("stopped")

    records = generate_change_log(seed=3, days=2)
    land_raw_records(lake, records)
    with monkeypatch.context() as patch:
        patch.setattr(bronze_job, "replace_keys", raise_interrupted)
        assert bronze_job.run(lake, day(1), [PATIENT]).failures
    assert not lake.bronze(PATIENT).exists
    bronze_job.run(lake, day(2), [PATIENT]).require_success()
    silver_job.catch_up(lake, [PATIENT]).require_success()
    assert_matches_model(lake, records, 2)


def test_failed_resource_is_logged_and_does_not_block_others(lake):
    land_raw_records(lake, [record("a")])
    bronze_job.run(lake, resources=[ENCOUNTER, PATIENT]).require_success()
    with pytest.raises(LayerFailedError, match="bronze/encounter"):
        silver_job.run(lake, day(1), [ENCOUNTER, PATIENT]).require_success()
    assert to_sorted_tuples(
        lake.log().read(), "layer", "resource", "status", "records_count"
    ) == [
        ("bronze", "Encounter", "SKIPPED", None),
        ("bronze", "Patient", "SUCCESS", 1),
        ("silver", "Encounter", "ERROR", 0),
        ("silver", "Patient", "SUCCESS", 1),
    ]


def test_quarantine_records_first_rejection_reason_and_overwrites_by_day(spark, lake):
    # The truncated JSON and the invalid date are synthetic test cases.
    rows = [
        record("a"),
        raw_row('{"id": "a"'),
        raw_row("{}", 2),
        raw_row('{"id": "a"}', "2024-02-30", None),
    ]
    assert bronze_job.quarantine(lake, {PATIENT: make_raw_df(spark, rows)}) == 3
    bronze_job.quarantine(
        lake, {PATIENT: make_raw_df(spark, [record("repaired", 2)])}, [day(2)]
    )
    assert to_sorted_tuples(lake.quarantine().read(), "load_day", "reason") == [
        (None, "bad_load_date"),
        (day(1), "bad_json"),
    ]

"""Boundary condition tests for the analytics and data quality audits."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from caretables.analytics import (
    conditions,
    encounters,
    identity,
    observations,
    versions,
)
from caretables.layers import silver
from caretables.quality import runs, tables
from caretables.resources import CONDITION, PATIENT
from caretables.schemas import LOG_SCHEMA
from caretables.sources.local import create_local_df
from tests.builders import (
    make_coding,
    day,
    load_timestamp,
    make_raw_df,
    raw_row,
    record,
    subject,
)
from tests.comparing import to_sorted_tuples

ONE_MICROSECOND = timedelta(microseconds=1)


def make_inpatient_encounters(
    spark, *periods: tuple[str, str | None, datetime, datetime | None]
) -> DataFrame:
    """Build inpatient encounter facts from (encounter ID, patient ID, start, end) tuples."""
    schema = "encounter_id string, patient_id string, encounter_start timestamp, encounter_end timestamp"
    status_expr = (
        "IF(encounter_end IS NULL, 'in-progress', 'finished') AS encounter_status"
    )
    return create_local_df(spark, periods, schema).selectExpr(
        "*", status_expr, "'IMP' AS encounter_class"
    )


def test_readmission_is_within_720_hours_and_excludes_back_to_back_stays(spark):
    encounters_df = make_inpatient_encounters(
        spark,
        ("a", "ann", load_timestamp(1), load_timestamp(2)),
        ("b", "ann", load_timestamp(2), load_timestamp(2) + ONE_MICROSECOND),
        ("c", "ann", load_timestamp(32) + ONE_MICROSECOND, load_timestamp(33)),
    )
    assert to_sorted_tuples(
        encounters.flag_readmissions(encounters_df),
        "encounter_id",
        "next_encounter_id",
        "readmitted",
    ) == [
        ("a", "c", False),
        ("b", "c", True),
        ("c", None, False),
    ]


def test_new_episode_starts_when_gap_since_latest_end_exceeds_48_hours(spark):
    encounters_df = make_inpatient_encounters(
        spark,
        ("long", "ann", load_timestamp(1), load_timestamp(10)),
        ("inside", "ann", load_timestamp(2), load_timestamp(1)),
        ("just in time", "ann", load_timestamp(12), None),
        ("too late", "ann", load_timestamp(14) + ONE_MICROSECOND, load_timestamp(15)),
    )
    assert to_sorted_tuples(
        encounters.build_care_episodes(encounters_df),
        "episode_number",
        "episode_end",
        "encounters",
    ) == [
        (1, load_timestamp(12), 3),
        (2, load_timestamp(15), 1),
    ]


def test_census_counts_distinct_patients_and_extends_open_stays_to_last_day(spark):
    encounters_df = make_inpatient_encounters(
        spark,
        ("a", "ann", load_timestamp(1), load_timestamp(2, 0)),
        ("b", "ann", load_timestamp(2), load_timestamp(2)),
        ("c", "", load_timestamp(4), None),
        ("backwards", "bo", load_timestamp(3, 9), load_timestamp(3, 8)),
    )
    assert to_sorted_tuples(
        encounters.compute_daily_census(encounters_df, day(5)).drop("encounter_class")
    ) == [
        (day(1), 1, 1, 0, 1),
        (day(2), 2, 1, 2, 1),
        (day(4), 1, 1, 0, 0),
        (day(5), 1, 0, 0, 0),
    ]


def test_latest_value_breaks_ties_by_id_and_trailing_year_includes_lower_bound(spark):
    readings = [
        ("a", load_timestamp(1) - ONE_MICROSECOND, 100.0),
        ("b", load_timestamp(1), 1.0),
        ("d", load_timestamp(366), 3.0),
        ("c", load_timestamp(366), 2.0),
    ]
    observations_df = create_local_df(
        spark,
        readings,
        "observation_id string, obs_datetime timestamp, numeric_value double",
    )
    series_key_exprs = (
        "'ann' AS patient_id",
        "string(NULL) AS obs_code_system",
        "'L' AS obs_code",
        "string(NULL) AS unit",
    )
    assert to_sorted_tuples(
        observations.get_latest_values(
            observations_df.selectExpr("*", *series_key_exprs)
        )
    ) == [("ann", None, "L", None, 4, load_timestamp(366), 3.0, 2.0, 2.0)]


def test_incidence_fills_missing_months_and_uses_rolling_12_month_window(spark):
    onsets = [
        ("ann", datetime(2023, 1, 31, 23)),
        ("ann", datetime(2023, 6, 1)),
        ("bo", datetime(2024, 1, 1)),
    ]
    onsets_df = create_local_df(
        spark, onsets, "patient_id string, onset_datetime timestamp"
    )
    conditions_df = onsets_df.selectExpr(
        "*", "string(NULL) AS condition_code_system", "'D1' AS condition_code"
    )
    monthly_rows = to_sorted_tuples(
        conditions.compute_monthly_incidence(conditions_df).drop(
            *conditions.CODE_COLUMNS
        )
    )
    assert len(monthly_rows) == 13
    assert monthly_rows[-2:] == [
        (date(2023, 12, 1), 0, 1, 1),
        (date(2024, 1, 1), 1, 2, 1),
    ]


def test_status_duration_spans_versions_with_unchanged_status(spark):
    statuses = {1: "active", 2: " Active", 5: "resolved", 6: None}
    raw_df = make_raw_df(
        spark,
        [
            record("c", load_day, clinicalStatus=make_coding(status))
            for load_day, status in statuses.items()
        ],
    )
    assert to_sorted_tuples(
        versions.summarize_status_transitions(
            silver.build_history_from_raw(raw_df, CONDITION)
        )
    ) == [
        ("active", "resolved", 1, 1, 4.0),
        ("resolved", None, 1, 1, 1.0),
    ]


def test_backfill_inserts_late_arriving_record_between_identical_records(spark):
    rows = [record("a", 1, load_timestamp(1, hours)) for hours in (1, 3, 4)] + [
        record("a", 5, load_timestamp(1, 2), gender="male")
    ]
    raw_df = make_raw_df(
        spark, [*rows, record("a", 6, None, gender="other")]
    ).selectExpr("*", "'Patient' AS resource")
    assert to_sorted_tuples(
        versions.build_history_by_extraction_time(raw_df),
        "scd_version",
        "scd_start_date",
        "scd_end_date",
    ) == [
        (1, load_timestamp(1, 1), load_timestamp(1, 2)),
        (2, load_timestamp(1, 2), load_timestamp(1, 3)),
        (3, load_timestamp(1, 3), None),
    ]


def test_merge_follows_first_replaced_by_link_to_another_known_patient(spark):
    def make_replaced_by_links(*patient_ids: str) -> list[dict]:
        return [
            {"type": "replaced-by", "other": subject(patient_id)}
            for patient_id in patient_ids
        ]

    rows = [
        record(
            "a",
            link=[
                {"type": "seealso", "other": subject("x")},
                *make_replaced_by_links("a", "unknown", "b", "x"),
            ],
        ),
        record("b"),
        record("x", link=make_replaced_by_links("y")),
        record("y", link=make_replaced_by_links("x")),
    ]
    assert to_sorted_tuples(
        identity.resolve_merge_survivors(
            silver.build_snapshot_from_raw(make_raw_df(spark, rows), PATIENT)
        )
    ) == [
        ("a", "b", 1, "merged"),
        ("b", "b", 0, "kept"),
        ("x", None, None, "cycle"),
        ("y", None, None, "cycle"),
    ]


def test_revisions_are_classified_as_metadata_only_field_change_or_other(spark):
    payloads = [
        {"id": "a", "gender": "male", "weight": 70},
        {"meta": {"versionId": "2"}, "weight": 70.0, "gender": "male", "id": "a"},
        {"id": "a", "gender": " MALE", "weight": 70},
        {"id": "a", "gender": "other", "weight": 70},
    ]
    raw_df = make_raw_df(
        spark,
        [
            raw_row(json.dumps(payload), load_day)
            for load_day, payload in enumerate(payloads, start=1)
        ],
    )
    causes_df = tables.revision_causes(
        {PATIENT: silver.build_history_from_raw(raw_df, PATIENT)}
    )
    assert to_sorted_tuples(
        causes_df, "load_date", "metadata_only", "field_changes", "other_changes"
    ) == [
        (day(2), 1, 0, 0),
        (day(3), 0, 0, 1),
        (day(4), 0, 1, 0),
    ]


def test_outage_ends_only_on_strictly_later_success(spark):
    statuses = [
        (1, "ERROR"),
        (1, "ERROR"),
        (2, "WARNING"),
        (3, "ERROR"),
        (3, "SUCCESS"),
        (4, "ERROR"),
    ]
    log_df = create_local_df(
        spark,
        [
            (load_timestamp(1, hour), "Patient", "raw", 0, status, None)
            for hour, status in statuses
        ],
        LOG_SCHEMA,
    )
    assert to_sorted_tuples(
        runs.find_outages(log_df), "started_at", "errors", "recovery_minutes"
    ) == [
        (load_timestamp(1, 1), 1, 120.0),
        (load_timestamp(1, 3), 2, None),
    ]

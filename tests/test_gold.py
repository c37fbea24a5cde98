"""Tests for the gold job, patient summary refresh and reports, using a lake small enough to verify by hand."""

from datetime import date, datetime

import pytest

from caretables.analytics import reports
from caretables.functions.times import get_run_time
from caretables.layers import gold
from caretables.plans import gold_job, refresh_job, silver_job
from caretables.plans.runlog import LayerFailedError
from caretables.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from caretables.sources.lake import Lake
from tests.builders import make_coding, day, make_raw_df, record, subject
from tests.comparing import assert_tables_equal, to_sorted_tuples

AS_OF = date(2024, 6, 1)


def make_encounter_record(
    fhir_id: str, patient_ref: dict, start: str, end: str | None, loaded: int = 1
) -> tuple:
    return record(
        fhir_id,
        loaded,
        subject=patient_ref,
        period={"start": start, "end": end},
        **{"class": {"code": "AMB"}}
    )


def make_condition_record(
    fhir_id: str,
    patient_ref: dict | None,
    name: str | None,
    status: str = "active",
    loaded: int = 1,
) -> tuple:
    return record(
        fhir_id,
        loaded,
        subject=patient_ref,
        code=make_coding("D1", name),
        clinicalStatus=make_coding(status),
    )


RECORDS = {
    PATIENT: [
        record("ann", gender=" Female", birthDate="2000-01-01"),
        record("bo", gender="female"),
        record("di", gender="other"),
        record("cy", 2),
        record(""),
    ],
    ENCOUNTER: [
        make_encounter_record(
            "e1", subject("ann"), "2024-01-01T10:00:00.9Z", "2024-01-01T10:00:18Z"
        ),
        make_encounter_record("e2", subject("ann"), "2024-02", None),
        make_encounter_record(
            "e3",
            {"reference": "urn:uuid:1"},
            "2024-01-01T12:00:00+02:00",
            "2024-01-01T11:00:00Z",
        ),
    ],
    OBSERVATION: [
        record("o1", subject=subject("bo")),
        record("o1", 2, subject=subject("ann")),
        record("o2", subject=subject("cy")),
    ],
    CONDITION: [
        make_condition_record("c1", subject("ann"), "asthma"),
        make_condition_record("c2", subject("ann"), "Zoster"),
        make_condition_record("c3", subject("ann"), "asthma"),
        make_condition_record("c4", subject("bo"), None),
        make_condition_record("c5", None, "asthma"),
        make_condition_record("c6", subject("di"), "asthma", "resolved", loaded=2),
    ],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("gold")))
    silver_job.rebuild(
        lake, {resource: make_raw_df(spark, rows) for resource, rows in RECORDS.items()}
    )
    gold_job.run(lake, AS_OF).require_success()
    return lake


def test_summary_counts_current_facts_of_known_patients(published):
    metric_columns = (
        "total_encounters",
        "latest_encounter_date",
        "total_observations",
        "active_conditions",
        "condition_list",
    )
    assert to_sorted_tuples(
        published.gold(gold.PATIENT_SUMMARY.name).read(),
        "patient_id",
        "age_years",
        *metric_columns
    ) == [
        ("", None, 0, None, 0, 0, None),
        ("ann", 24, 2, datetime(2024, 2, 1), 1, 3, ["Zoster", "asthma", "asthma"]),
        ("bo", None, 0, None, 0, 1, []),
        ("cy", None, 0, None, 1, 0, None),
        ("di", None, 0, None, 0, 0, None),
    ]


def test_encounter_fact_keeps_rows_with_missing_patient_or_end_time(published):
    encounters_df = published.gold(gold.ENCOUNTER_FACT.name).read()
    assert to_sorted_tuples(
        encounters_df, "encounter_id", "duration_hours", "gender"
    ) == [
        ("e1", 0.01, "female"),
        ("e2", None, "female"),
        ("e3", 1.0, None),
    ]


def test_reports_query_registered_views(spark, published):
    gold_job.register_views(published)
    assert to_sorted_tuples(reports.top_conditions(spark, 2)) == [
        (1, "asthma", 4, 2, 3),
        (2, "Zoster", 1, 1, 1),
    ]
    assert to_sorted_tuples(reports.gender_distribution(spark)) == [
        (None, 2, None, 0),
        ("female", 2, 24.0, 2),
        ("other", 1, None, 0),
    ]
    assert to_sorted_tuples(reports.encounter_duration(spark)) == [
        ("AMB", 2, 0.51, 1.0)
    ]


@pytest.mark.usefixtures("large_tables")
def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(published):
    rebuilt_df = published.gold(gold.PATIENT_SUMMARY.name).read()
    previous_run_time = get_run_time(day(1))
    refresh_job.restore_patient_summary(published, previous_run_time, AS_OF)
    changes_df = refresh_job.refresh_patient_summary(
        published, previous_run_time, AS_OF
    )
    assert to_sorted_tuples(changes_df, "patient_id", "change") == [
        ("ann", "update"),
        ("bo", "update"),
        ("cy", "insert"),
    ]
    assert refresh_job.refresh_patient_summary(
        published, previous_run_time, AS_OF
    ).isEmpty()
    assert_tables_equal(published.gold(gold.PATIENT_SUMMARY.name).read(), rebuilt_df)


def test_failed_table_does_not_block_other_tables(published):
    failing_table = gold.GoldTable(
        "gold_broken",
        (PATIENT,),
        lambda source_dfs, _: source_dfs[PATIENT].select("no_such_column"),
    )
    result = gold_job.run(published, AS_OF, [failing_table, gold.PATIENT_PROFILE])
    assert [(event.status, event.records_count) for event in result.events] == [
        ("ERROR", 0),
        ("SUCCESS", 5),
    ]


def test_missing_silver_tables_are_reported_before_any_gold_write(spark, lake):
    silver_job.rebuild(lake, {PATIENT: make_raw_df(spark, RECORDS[PATIENT])})
    with pytest.raises(
        LayerFailedError, match="silver/encounter.*silver/observation.*silver/condition"
    ):
        gold_job.run(lake, AS_OF)
    assert not any(lake.gold(table.name).exists for table in gold.GOLD_TABLES)

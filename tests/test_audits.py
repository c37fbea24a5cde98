"""Test audits and analyses against hand-computed results for ties, nulls and boundaries. All data is synthetic."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from caretables.quality.tables import history_integrity
from caretables.queries import analyses, audits, ingestion, loads
from caretables.resources import RESOURCES
from caretables.schemas import LOG_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from caretables.sources.local import to_arrow_table, create_local_df
from tests.builders import (
    make_bundle,
    make_coding,
    day,
    load_timestamp,
    page,
    raw_row,
    record,
    subject,
)
from tests.comparing import to_sorted_tuples

# Load day numbers for 2024-05-26 (the as-of date of the point-in-time queries) and the following day.
THEN, AFTER = 87, 88


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a helper that runs a query on the given source table rows and returns the selected columns."""

    def run_query(
        query: Callable, columns: str = "", **tables: list[tuple]
    ) -> list[tuple]:
        schemas = {f"raw_{resource.folder}": RAW_SCHEMA for resource in RESOURCES}
        for name, schema in (
            schemas | {"bundle_pages": PAGE_SCHEMA, "run_log": LOG_SCHEMA}
        ).items():
            pq.write_table(
                to_arrow_table(tables.get(name.removeprefix("raw_"), []), schema),
                tmp_path / f"{name}.parquet",
            )
        return to_sorted_tuples(query(spark, str(tmp_path)), *columns.split())

    return run_query


def make_updated_record(
    fhir_id: str, last_updated: str | None, loaded: int = 1, **kwargs
) -> tuple:
    return record(fhir_id, loaded, meta={"lastUpdated": last_updated}, **kwargs)


def make_encounter_reference(encounter_id: str) -> dict:
    return {"reference": f"Encounter/{encounter_id}"}


def test_extraction_window_is_inclusive_and_breaks_ties_by_id(run):
    boundary_times = {"early": "2024-05-29T23:59:59Z", "first": "2024-05-30"}
    boundary_times |= {"last": "2024-06-01T23:59:59Z", "late": "2024-06-02"}
    patients = [make_updated_record(*item) for item in boundary_times.items()] + [
        make_updated_record("undated", None)
    ]
    conditions = [
        make_updated_record(f"{index:03d}", "2024-05-31") for index in range(1, 102)
    ]
    columns = "fhir_id place page_number window_total"
    rows = run(
        ingestion.extraction_window, columns, patient=patients, condition=conditions
    )
    assert rows[19:21] == [("020", 20, 1, 101), ("021", 21, 2, 101)]
    assert rows[99:] == [("100", 100, 5, 101), ("first", 2, 1, 2), ("last", 1, 1, 2)]


def test_paging_audit_distinguishes_capped_searches_from_broken_links(run):
    def make_numbered_page(
        fetch_id: int, page_number: int, body: str | None, url: str, hours: int = 6
    ) -> tuple:
        page_row = page(fetch_id, "Patient", body, hours=hours, url=url)
        return (*page_row[:4], page_number, *page_row[5:])

    pages = [
        make_numbered_page(1, 1, None, "a"),
        make_numbered_page(2, 1, make_bundle([{}, {}], "b"), "a"),
        make_numbered_page(3, 4, make_bundle([{}], "torn"), "b"),
        make_numbered_page(4, 5, "{", "torn"),
        make_numbered_page(5, 5, make_bundle([], "never landed"), "c"),
        make_numbered_page(6, 1, make_bundle([{}], "b"), "a", hours=5),
    ]
    assert [
        row[3:] for row in run(ingestion.bundle_paging_audit, bundle_pages=pages)
    ] == [
        (1, 1, 0, 0, 1, 0, 1, True),
        (5, 4, 1, 1, 3, 1, 1, False),
    ]


def test_latest_record_orders_by_extraction_time_then_load_date_with_nulls_last(run):
    rows = [
        record("a", 1, load_timestamp(2)),
        record("a", 2, load_timestamp(2), v=2),
        record("a", 3, None),
        record("A", 1, "n/a"),
    ]
    columns = "fhir_id extraction_timestamp load_date records contents"
    latest_rows = run(ingestion.newest_records, columns, patient=rows)
    assert latest_rows == [
        ("A", None, day(1), 1, 1),
        ("a", load_timestamp(2), day(2), 3, 2),
    ]


def test_json_with_unmatched_closing_bracket_is_rejected_without_failing_audits(run):
    rows = [
        record("frag"),
        raw_row('{"id":"frag"}],"name":[{"family":"x"}', 2),
        record("frag", 3, meta=1),
    ]
    assert run(ingestion.rejected_records, "reason", patient=rows) == [("bad_json",)]
    paths = run(audits.json_schema_drift, "path json_type records", patient=rows)
    assert paths == [("id", "string", 2), ("meta", "number", 1)]
    assert run(audits.metadata_only_versions, patient=rows) == [
        ("Patient", day(3), 1, 1, 0, 0)
    ]


def test_silver_layer_run_reports_day_without_changes(run):
    rows = [
        record("a", 1),
        record("a", 2),
        record("a", 3, gender="male"),
        record("b", 3),
    ]
    assert [row[1:] for row in run(loads.silver_layer_run, patient=rows)] == [
        (day(1), 1, 0, 1, 1, 1),
        (day(2), 0, 0, 0, 1, 1),
        (day(3), 1, 1, 2, 2, 3),
    ]


def test_recent_events_sort_nulls_last_and_keep_duplicates(run):
    tied_events = [
        ("Patient", None, ""),
        ("Patient", 5, None),
        ("Patient", 5, ""),
        ("Encounter", 9, ""),
    ]
    events = [
        (load_timestamp(2), resource, "raw", count, "SUCCESS", message)
        for resource, count, message in tied_events
    ]
    events += [(load_timestamp(1), "Condition", "raw", 1, "SUCCESS", "")] * 30
    rows = run(
        audits.run_log_recent, "place resource records_count message", run_log=events
    )
    assert rows == [
        (rank, *row)
        for rank, row in enumerate(
            [*tied_events[::-1], *[("Condition", 1, "")] * 16], start=1
        )
    ]


def test_volume_alert_uses_exclusive_thresholds_and_7_day_lookback(run):
    counts = {1: 100, 8: 200, 15: 100, 22: 201, 29: 100, 37: 5}
    events = [
        (load_timestamp(load_day), "Patient", "raw", count, "SUCCESS", "")
        for load_day, count in counts.items()
    ]
    events += [(load_timestamp(1), "Patient", "raw", 0, "ERROR", None)] * 2
    daily_rows = run(
        audits.run_log_daily_health,
        "log_date errors baseline volume_alert",
        run_log=events,
    )
    assert [row[1:] for row in daily_rows] == [
        (1, None, False),
        (0, 100, False),
        (0, 200, False),
        (0, 100, True),
        (0, 201, True),
        (0, None, False),
    ]


def test_reconciliation_accounts_for_every_row(run):
    rows = [
        record("a", 1),
        record("a", 1),
        raw_row("{}"),
        record("a", 2, v=2),
        record("a", 3),
    ]
    rows.append(raw_row('{"id": "a"}', "someday", None))
    assert [row[1:] for row in run(audits.layer_reconciliation, patient=rows)] == [
        (None, 1, 1, 0, 0, 0, 0),
        (day(1), 3, 1, 1, 1, 1, 0),
        (day(2), 1, 0, 1, 0, 1, 0),
        (day(3), 1, 0, 0, 1, 1, 1),
    ]


def test_typed_field_losses_distinguish_missing_unparseable_and_padded_values(run):
    values = [None, "", "2024-02", "2024-02-03", "2024-02-03T04:05:06Z"]
    rows = [
        record(str(index), onsetDateTime=value, recordedDate=value)
        for index, value in enumerate(values)
    ]
    assert run(audits.typed_field_losses, condition=rows)[:2] == [
        ("Condition", "onset_datetime", 5, 1, 3, 1, 2),
        ("Condition", "recorded_date", 5, 1, 1, 3, 0),
    ]


def test_contiguous_versions_are_not_flagged_as_gap_or_overlap(spark):
    periods = {
        "sound": [(1, 2, 1), (2, None, 2)],
        "gap": [(1, 2, 0), (3, 4, 3)],
        "twice": [(1, None, 1)] * 2,
    }
    rows = [
        (key, load_timestamp(start), end and load_timestamp(end), not end, version)
        for key in periods
        for start, end, version in periods[key]
    ]
    schema = "fhir_id string, scd_start_date timestamp, scd_end_date timestamp, scd_is_current boolean, scd_version int"
    assert to_sorted_tuples(
        history_integrity(create_local_df(spark, rows, schema))
    ) == [
        ("gap", 0, 0, 2, 1, 1, 0),
        ("twice", 2, 1, 0, 0, 0, 1),
    ]


def test_ingestion_lag_truncates_to_seconds_and_uses_discrete_percentiles(run):
    timestamps = [
        "2024-03-01T06:00:05Z",
        "2024-03-01T05:59:58.9Z",
        "2024-03-01T05:59:00Z",
        "2024-03-01",
        "soon",
    ]
    rows = [
        make_updated_record(str(index), timestamp, 2, extracted=load_timestamp(1))
        for index, timestamp in enumerate(timestamps)
    ]
    assert run(
        audits.ingestion_lag,
        patient=[*rows, make_updated_record("punctual", "2024-03-01T06:00:00Z")],
    ) == [
        ("Patient", day(1), 1, 0, 0, 0, 0),
        ("Patient", day(2), 4, 2, 21600, 21600, 4),
    ]


def test_references_get_first_matching_outcome_and_versioned_references_are_repairable(
    run,
):
    tables = {
        "patient": [record("a"), record("b", resourceType="Patient")],
        "encounter": [record("e", subject=subject("a"), resourceType="Encounter")],
        "condition": [
            record(
                "1",
                subject=subject("b"),
                encounter=make_encounter_reference("e"),
                resourceType="Condition",
            ),
            record(
                "2",
                subject={"reference": "urn:uuid:1"},
                encounter=make_encounter_reference("e"),
                resourceType="Condition",
            ),
            record(
                "3", subject=subject("a/_history/2"), resourceType="OperationOutcome"
            ),
        ],
    }
    assert [
        row[1:]
        for row in run(audits.reference_integrity, **tables)
        if row[0] == "Condition"
    ] == [
        ("Encounter", "missing", 1, 0),
        ("Encounter", "ok", 1, 1),
        ("Encounter", "other_patient", 1, 1),
        ("Patient", "ok", 1, 1),
        ("Patient", "orphan", 1, 1),
        ("Patient", "unparsed", 1, 0),
    ]
    assert run(audits.repairable_links, **tables) == [
        ("Condition", "3", "Patient", "a/_history/2", "a")
    ]
    assert run(audits.misfiled_records, "fhir_id stated_type", **tables) == [
        ("3", "OperationOutcome"),
        ("a", None),
    ]


def test_facts_on_birth_date_or_run_date_are_plausible(run):
    periods = {
        "unborn": ("1999-12-31T23:59:59Z", None),
        "newborn": ("2000-01-01", "2000-01-01"),
        "today": ("2024-06-01T23:00:00Z", "2024-06-01T23:59:59Z"),
        "tomorrow": ("2024-06-02T00:00:01Z", "2024-06-02"),
    }
    common_fields = {"subject": subject("a"), "status": "finished"}
    rows = [
        record(fhir_id, period={"start": start, "end": end}, **common_fields)
        for fhir_id, (start, end) in periods.items()
    ]
    patients = [record("a", birthDate="2000-01-01")]
    assert run(
        audits.implausible_fact_times,
        "fhir_id problem",
        patient=patients,
        encounter=rows,
    ) == [
        *[
            ("tomorrow", problem)
            for problem in ("ends_before_start", "ends_in_future", "in_future")
        ],
        ("unborn", "before_birth"),
    ]


def test_late_arriving_patients_ignore_facts_loaded_on_same_day_as_patient(run):
    facts = [
        ("1", 1, "late"),
        ("1", 2, "late"),
        ("2", 3, "late"),
        ("3", 3, "punctual"),
        ("4", 2, "never"),
    ]
    rows = [
        record(fhir_id, load_day, subject=subject(patient_id), v=load_day)
        for fhir_id, load_day, patient_id in facts
    ]
    assert run(
        audits.late_arriving_patients,
        patient=[record("late", 3), record("punctual", 3)],
        condition=rows,
    ) == [
        ("late", day(3), day(1), 1, 2),
        ("never", None, day(2), 1, None),
    ]


def test_code_name_conflicts_break_ties_by_lowest_code_point(run):
    codes = [("1", "asthma"), ("1", "Zoster"), ("1", None), ("1", None)]
    codes += [("2", "Flu"), ("2", None), (None, "a"), (None, "b")]
    rows = [
        record(str(index), code=make_coding(*code)) for index, code in enumerate(codes)
    ]
    assert [row[2:] for row in run(audits.code_name_conflicts, condition=rows)] == [
        ("1", 2, 4, "Zoster", 1)
    ]


def test_version_validity_includes_start_and_excludes_end(run):
    patients = [
        record("a", 1),
        record("a", THEN, gender="male"),
        record("a", AFTER, gender="x"),
        record("b", AFTER),
    ]
    assert run(
        analyses.patients_as_of, "patient_id gender changed_since", patient=patients
    ) == [("a", "male", True)]
    rows = [
        record(patient_id, THEN, subject=subject(patient_id)) for patient_id in "ab"
    ]
    joined_rows = run(
        analyses.observation_patient_as_of,
        "patient_id patient_version",
        patient=patients,
        observation=rows,
    )
    assert joined_rows == [("a", 2), ("b", None)]


def test_prevalence_restatement_reconciles_case_counts(run):
    rows = [
        record("moved", THEN, code=make_coding("1")),
        record("moved", AFTER),
        record("new", AFTER),
    ]
    columns = "condition_code cases_then cases_now added moved_in moved_out"
    restated_rows = run(analyses.prevalence_restatement, columns, condition=rows)
    assert restated_rows == [(None, 0, 2, 1, 1, 0), ("1", 1, 0, 0, 0, 1)]


def test_field_changes_ignore_differences_removed_by_cleansing(run):
    rows = [
        record("a", 1, gender="male"),
        record("a", 2, gender=" MALE", active=True),
        record("a", 3, active="no"),
    ]
    assert run(analyses.patient_field_changes, patient=rows) == [
        ("a", 3, "active", load_timestamp(3), "true", "false"),
        ("a", 3, "gender", load_timestamp(3), "male", None),
    ]


def test_timeline_breaks_ties_by_event_type_and_encounter_period_is_inclusive(run):
    start = "2024-01-01T23:00:00Z"
    end = "2024-01-02T01:00:00Z"
    references = {"subject": subject("a"), "encounter": make_encounter_reference("e")}
    timestamps = {
        "b": start,
        "B": start,
        "c": end,
        "d": "2024-01-02T01:00:01Z",
        "undated": None,
    }
    tables = {
        "encounter": [
            record("e", subject=subject("a"), period={"start": start, "end": end}),
            record("idle"),
        ],
        "condition": [
            record("z", onsetDateTime=start, code=make_coding("1"), **references)
        ],
        "observation": [
            record(
                fhir_id,
                effectiveDateTime=timestamps[fhir_id],
                code=make_coding("L"),
                **references,
            )
            for fhir_id in timestamps
        ],
    }
    timeline = run(
        analyses.patient_timeline, "event_number event_id days_since_previous", **tables
    )
    assert timeline == [
        (1, "e", None),
        (2, "z", 0),
        (3, "B", 0),
        (4, "b", 0),
        (5, "c", 1),
        (6, "d", 0),
    ]
    assert [row[3:] for row in run(analyses.encounter_activity, **tables)] == [
        (5, 1, 1, datetime(2024, 1, 1, 23), 1, ["1"]),
        (0, 0, 0, None, 0, []),
    ]


def test_prevalence_assigns_boundary_ages_to_correct_bands(run):
    birth_dates = {
        age: date(2024, 5, 1) - timedelta(days=365.25 * age)
        for age in (-1, 0, 17, 18, 44, 45, 64, 65)
    }
    patients = [
        record(str(age), birthDate=str(birth_date))
        for age, birth_date in birth_dates.items()
    ]
    active_condition = {
        "code": make_coding("1"),
        "clinicalStatus": make_coding("active"),
    }
    ages = [-1, 17, 17, 18, 45, 65]
    rows = [
        record(str(index), subject=subject(str(age)), **active_condition)
        for index, age in enumerate(ages)
    ]
    columns = "breakdown age_band per_thousand"
    rates = run(
        analyses.prevalence_by_demographics, columns, patient=patients, condition=rows
    )
    assert rates[:6] == [
        *[("age", band, 500) for band in ("0-17", "18-44", "45-64")],
        *[("age", band, 1000) for band in ("65+", "unknown")],
        ("all", None, 625),
    ]


def test_components_preserve_order_and_null_only_unparseable_values(run):
    components = [
        {"code": make_coding("low"), "valueQuantity": {"value": value, "unit": "mg"}}
        for value in ("<5", 7, 7)
    ]
    rows = [
        record("list", component=components),
        record("object", component=components[1]),
    ]
    columns = "component_number component_code numeric_value unit"
    assert run(analyses.observation_components, columns, observation=rows) == [
        (1, "low", None, "mg"),
        (2, "low", 7, "mg"),
        (3, "low", 7, "mg"),
    ]


def test_outliers_are_strictly_outside_iqr_fences_in_groups_of_at_least_20(run):
    values = {
        "twenty": [-20.5, -20, *[10] * 8, *[20] * 8, 50, 50.5],
        "nineteen": [*[10] * 18, 900],
    }
    rows = [
        record(f"{code}{index}", code=make_coding(code), valueQuantity={"value": value})
        for code in values
        for index, value in enumerate(values[code])
    ]
    assert run(
        analyses.observation_outliers, "numeric_value q1 q3 side", observation=rows
    ) == [
        (-20.5, 10, 20, "low"),
        (50.5, 10, 20, "high"),
    ]

"""Tests for the pass/fail data quality checks on invalid and missing tables."""

from caretables.quality import checks
from caretables.resources import PATIENT
from caretables.sources.local import create_local_df
from tests.builders import day, load_timestamp
from tests.comparing import to_sorted_tuples


def test_bronze_metrics_count_nulls_and_duplicates(spark):
    rows = [("a", day(1), "x", load_timestamp(1))] * 3 + [
        ("a", day(2), None, load_timestamp(2)),
        (None, day(1), "x", None),
    ]
    bronze_df = create_local_df(
        spark,
        rows,
        "fhir_id string, load_date date, row_hash string, extraction_timestamp timestamp",
    )
    expected = {
        "has_rows": 5,
        "null_ids": 1,
        "null_hashes": 1,
        "null_timestamps": 1,
        "dupes_per_day": 2,
    }
    assert checks.bronze_metrics(bronze_df) == expected
    assert checks.bronze_metrics(bronze_df.limit(0)) == dict.fromkeys(expected, 0)


def test_unreadable_tables_fail_without_blocking_other_checks(spark, lake):
    versions = [("a", True, 1), ("a", True, 2), ("b", False, 0)]
    history_df = create_local_df(
        spark, versions, "fhir_id string, scd_is_current boolean, scd_version int"
    )
    lake.silver(PATIENT).overwrite(
        history_df.selectExpr("*", "DATE '2024-03-01' AS load_date")
    )

    report = checks.check_lake(lake)
    results_df = report.to_frame(spark)
    assert to_sorted_tuples(
        results_df.filter("subject = 'Patient'"),
        "layer",
        "check_name",
        "metric",
        "passed",
    ) == [
        ("BRONZE", "readable", None, False),
        ("RAW", "day_folders", 0, False),
        ("SILVER", "bad_versions", 1, False),
        ("SILVER", "current_rows", 2, True),
        ("SILVER", "has_rows", 3, True),
        ("SILVER", "history_rows", 1, True),
        ("SILVER", "multi_current", 1, False),
    ]
    assert str(report).startswith("checks: 3 passed, 20 failed, 23 in all\n")
    assert "SILVER Patient multi_current: 1" in str(report)
    assert to_sorted_tuples(
        checks.summarize(results_df), "layer", "passed", "failed", "total"
    )[0] == (None, 3, 20, 23)

"""End-to-end tests for the daily pipeline and the CLI."""

from contextlib import nullcontext
from datetime import datetime, timedelta, timezone

import pytest

from caretables import cli
from caretables.layers.gold import PATIENT_SUMMARY
from caretables.plans import daily, raw_job
from caretables.plans.runlog import LayerFailedError
from caretables.quality import checks
from caretables.queries import runs
from caretables.queries.runs import InterruptedLake
from caretables.resources import ENCOUNTER, PATIENT, RESOURCES
from caretables.streaming import monitors
from tests.builders import make_bundle, make_coding, day, page, make_pages_df, subject
from tests.comparing import to_sorted_tuples


def make_daily_pages(load_day: int, without: str = "") -> list[tuple]:
    """Build one page per resource except `without`, each with a record that changes daily and one with no ID."""
    entries = [
        {
            "id": "7",
            "subject": subject("7"),
            "code": make_coding("D1", "Asthma"),
            "note": load_day,
        },
        {},
    ]
    resource_names = [
        resource.name for resource in RESOURCES if resource.name != without
    ]
    return [
        page(10 * load_day + index, name, make_bundle(entries), load_day)
        for index, name in enumerate(resource_names)
    ]


@pytest.fixture
def landed(spark, lake):
    pages_df = make_pages_df(
        spark,
        make_daily_pages(1, without="Condition")
        + make_daily_pages(2)
        + make_daily_pages(3),
    )
    lake.pages().append(raw_job.with_load_day(pages_df))
    return lake


def test_interrupted_run_leaves_no_partial_writes_and_restart_adds_no_duplicates(
    landed,
):
    assert not daily.run_day(landed, day(2)).failed

    interrupted_run = daily.run_day(
        InterruptedLake(landed.spark, landed.root, stop_at=ENCOUNTER), day(3)
    )
    assert interrupted_run.failed and [
        result.layer for result in interrupted_run.layers
    ] == ["raw", "bronze", "silver"]
    assert (
        landed.silver(PATIENT).read().count(),
        landed.silver(ENCOUNTER).read().count(),
    ) == (2, 1)
    assert to_sorted_tuples(
        landed.gold(PATIENT_SUMMARY.name).read(), "scd_version"
    ) == [(1,)]

    assert not daily.run_day(landed, day(3)).failed
    for resource in RESOURCES:
        assert to_sorted_tuples(
            landed.silver(resource).read(), "scd_version", "scd_is_current"
        ) == [(1, False), (2, True)]
    assert to_sorted_tuples(
        landed.gold(PATIENT_SUMMARY.name).read(), "scd_version", "total_encounters"
    ) == [(2, 1)]
    attempts_df = (
        landed.log().read().filter("layer = 'silver' AND resource = 'Encounter'")
    )
    assert [
        status for _, status in to_sorted_tuples(attempts_df, "log_ts", "status")
    ] == ["SUCCESS", "ERROR", "SUCCESS"]

    report = checks.check_lake(landed)
    assert (len(report.checks), [check.check_name for check in report.failed]) == (
        52,
        ["error_events"],
    )


def test_cli_recovers_after_failed_day(landed, capsys, tmp_path):
    def run_cli(command: str, *args: str) -> int:
        return cli.main([command, landed.root, *args])

    def get_cli_output(command: str, *args: str) -> str:
        assert run_cli(command, *args) == 0
        return capsys.readouterr().out

    assert run_cli("run", "--day", str(day(1))) == 1
    assert run_cli("report", "top-conditions") == 1
    assert run_cli("run", "--day", str(day(2))) == 0
    assert run_cli("load", "silver-rebuild", "gold", "--day", str(day(2))) == 0
    assert run_cli("quarantine", "--day", str(day(2))) == 0
    assert to_sorted_tuples(landed.quarantine().read(), "reason") == [("no_id",)] * 4
    assert (
        run_cli(
            "check",
            "--errors-since",
            str(datetime.now(timezone.utc).date() + timedelta(days=1)),
        )
        == 0
    )
    assert (
        run_cli(
            "stream",
            "error-incidents",
            f"{landed.log().path}/events",
            "--format",
            "parquet",
        )
        == 0
    )
    assert to_sorted_tuples(
        monitors.incidents_table(landed).read(), "layer", "resources"
    ) == [("silver", ["Condition"])]

    assert "Asthma" in get_cli_output("report", "top-conditions")
    assert "version 2" in get_cli_output(
        "sql", "SELECT 'version ' || scd_version AS v FROM gold_patient_profile"
    )
    assert "WARNING" in get_cli_output("log", "--events", "50")
    assert (
        run_cli("sql", "SELECT id FROM range(150)", "--output", f"{tmp_path}/result")
        == 0
    )
    assert landed.spark.read.parquet(f"{tmp_path}/result").count() == 150

    incidents = monitors.incidents_table(landed)
    incidents.overwrite(incidents.read())
    unused_report = get_cli_output("unused")
    assert all(
        f"{table.path}/data/write_id=w1" in unused_report
        for table in (landed.silver(PATIENT), incidents)
    )
    assert not any(
        part.folder in unused_report
        for table in landed.stored_tables()
        for part in table.parts()
    )


@pytest.mark.parametrize("failing_day", [1, 2])
def test_full_run_fails_only_when_last_day_fails(
    spark, tmp_path, monkeypatch, failing_day
):
    def run_day_with_failure(lake, run_date, original_run_day=daily.run_day, **kwargs):
        interrupted_lake = InterruptedLake(spark, lake.root, stop_at=ENCOUNTER)
        return original_run_day(
            interrupted_lake if run_date == day(failing_day) else lake,
            run_date,
            **kwargs,
        )

    make_pages_df(spark, make_daily_pages(1) + make_daily_pages(2)).write.parquet(
        f"{tmp_path}/bundle_pages.parquet"
    )
    monkeypatch.setattr(daily, "run_day", run_day_with_failure)
    with (
        pytest.raises(LayerFailedError, match="Encounter")
        if failing_day == 2
        else nullcontext()
    ):
        assert to_sorted_tuples(
            runs.full_daily_run(spark, str(tmp_path)), "scd_version", "total_encounters"
        ) == [(2, 1)]


@pytest.mark.parametrize("query", [runs.full_daily_run, runs.full_run_restart])
def test_run_without_pages_returns_no_rows(spark, tmp_path, query):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/bundle_pages.parquet")
    assert to_sorted_tuples(query(spark, str(tmp_path))) == []

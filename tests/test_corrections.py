"""Tests for deletions, repairs and erasure in stored tables. The patients and the corrupt record are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from caretables.layers.gold import ENCOUNTER_FACT
from caretables.plans import repair_job
from caretables.quality.tables import history_integrity
from caretables.queries.runs import InterruptedLake
from caretables.resources import PATIENT
from caretables.sources.local import create_local_df
from tests.builders import day, load_timestamp, raw_row, record, subject
from tests.comparing import to_sorted_tuples

DELETION_NOTICE_SCHEMA = "resource_type string, fhir_id string, deleted_at string, load_date date, reason string"


def test_repair_quarantines_affected_rows_once_and_is_idempotent(spark, lake):
    valid_rows = [
        ("sound", "x", day(1), load_timestamp(1), load_timestamp(2), False, 1),
        ("sound", "x", day(1), load_timestamp(2), None, True, 2),
    ]
    invalid_rows = [
        ("broken", "a", day(2), load_timestamp(1), None, True, 0),
        ("broken", "b", day(3), load_timestamp(3), load_timestamp(9), False, 4),
        ("broken", "c", day(3), load_timestamp(3), None, True, 3),
    ]
    schema = "fhir_id string, row_hash string, load_date date, scd_start_date timestamp, scd_end_date timestamp"
    schema += ", scd_is_current boolean, scd_version int"
    lake.silver(PATIENT).overwrite(
        create_local_df(spark, invalid_rows + valid_rows, schema)
    )

    with pytest.raises(InterruptedError):
        repair_job.run(InterruptedLake(spark, lake.root, stop_at=PATIENT), PATIENT)
    assert to_sorted_tuples(lake.silver(PATIENT).read()) == invalid_rows + valid_rows

    expected_repaired_rows = [
        (*invalid_rows[0][:4], load_timestamp(3), False, 1),
        (*invalid_rows[1][:4], None, True, 2),
    ]
    result_rows = to_sorted_tuples(repair_job.run(lake, PATIENT))
    assert result_rows[:3] == [
        (*expected_repaired_rows[0], 0, True),
        (*expected_repaired_rows[1], 4, True),
        (*valid_rows[0], 1, False),
    ]
    assert to_sorted_tuples(repair_job.run(lake, PATIENT).filter("repaired")) == []
    table = lake.silver(PATIENT)
    assert (
        table.version,
        to_sorted_tuples(table.read()),
        to_sorted_tuples(history_integrity(table.read())),
    ) == (2, expected_repaired_rows + valid_rows, [])
    assert to_sorted_tuples(lake.silver_quarantine(PATIENT).read()) == invalid_rows
    log_rows = to_sorted_tuples(lake.log().read(), "records_count", "message")
    assert log_rows == [(4, "dropped=0 altered=0"), (4, "dropped=1 altered=2")]


def find_files_containing(lake, text: str) -> list[Path]:
    def read_as_text(path: Path) -> str:
        if path.suffix == ".gz":
            return gzip.decompress(path.read_bytes()).decode()
        return (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text()
        )

    return [
        path for path in Path(lake.root).rglob("[!.]*.*") if text in read_as_text(path)
    ]

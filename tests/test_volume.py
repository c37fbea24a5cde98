"""Tests for the volume of data the jobs write and shuffle. All records and notices are synthetic."""

import gzip
import json
import re
from contextlib import ExitStack
from pathlib import Path

import pytest

from caretables import session
from caretables.operators import newest, screen
from caretables.plans import erasure_job, silver_job
from caretables.queries.runs import InterruptedLake
from caretables.resources import PATIENT
from caretables.sources.local import create_local_df
from tests.builders import day, land_raw_records, make_raw_df, raw_row, record, subject
from tests.comparing import to_sorted_tuples
from tests.test_corrections import find_files_containing
from tests.test_loads import load


def test_raw_layer_is_stored_as_compressed_json_lines(lake):
    records = [record(str(i), note="the same words " * 20) for i in range(1000)]
    land_raw_records(lake, records)
    files = Path(lake.raw(PATIENT).path).rglob("[!.]*.json.gz")
    lines = [
        line
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["raw_json"] for line in lines) == sorted(
        row[0] for row in records
    )
    assert lake.raw(PATIENT).size < sum(map(len, lines)) / 10


@pytest.mark.parametrize("slots, most", [(screen.SLOTS, 510), (1, 5000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, slots, most
):
    monkeypatch.setattr(screen, "SLOTS", slots)
    df = spark.range(5000).selectExpr("id", "string(nullif(id, 0)) AS key")
    matched_ids = to_sorted_tuples(
        screen.apply_key_filter(
            df, screen.build_key_filter(df.filter("id < 500"), "key"), "key"
        ),
        "id",
    )
    assert matched_ids[:500] == [(i,) for i in range(500)] and len(matched_ids) <= most


def test_erasure_purges_soft_deleted_rows_from_data_files(spark, lake):
    land_raw_records(lake, [record("gone", note="private"), record("stays")])
    silver_job.rebuild(lake, {PATIENT: lake.raw(PATIENT).read()}).require_success()
    table = lake.silver(PATIENT)
    patients_df = create_local_df(spark, [["gone"]], "erased_patient string")
    table.amend(table.read().limit(0), table.read_placed().filter("fhir_id = 'gone'"))
    assert erasure_job._Eraser(lake, patients_df, PATIENT).erase(table) == (1, 0, 0)
    table.remove_own_unused_folders()
    assert [
        path
        for path in find_files_containing(lake, "private")
        if "/silver/" in str(path)
    ] == []
    assert to_sorted_tuples(table.read(), "fhir_id") == [("stays",)]


def test_replaced_partition_passes_only_changed_rows_to_scd2_merge(lake, monkeypatch):
    def spy_merge_versions(
        table, incoming, *args, original_merge=silver_job.merge_versions, **kwargs
    ):
        captured_rows.extend(to_sorted_tuples(incoming, "fhir_id", "gender"))
        return original_merge(table, incoming, *args, **kwargs)

    captured_rows = []
    land_raw_records(
        lake,
        [
            *(record(fhir_id, gender="male") for fhir_id in "abc"),
            record("a", 2, gender="other"),
            record("d", 2),
        ],
    )
    load(lake, 2)
    land_raw_records(lake, [record("d", 2)])
    monkeypatch.setattr(silver_job, "merge_versions", spy_merge_versions)
    assert load(lake, 3)[1].message == "day=2024-03-03 new=0 changed=1 total_rows=5"
    assert captured_rows == [("a", "male")]


@pytest.mark.parametrize("own", [None, "10"])
def test_overlapping_loads_use_max_shuffle_partitions_and_restore_session_config(
    spark, own
):
    def shuffle_context(num_partitions: int):
        return session.shuffles_sized_for(
            spark, num_partitions * session.STORED_BYTES_PER_PARTITION
        )

    spark, conf_key = (
        spark.newSession(),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    if own:
        spark.conf.set(conf_key, own)
    with shuffle_context(2):
        assert spark.conf.get(conf_key, None) == own
    with pytest.raises(InterruptedError), ExitStack() as first_load:
        first_load.enter_context(shuffle_context(50))
        with shuffle_context(20):
            assert spark.conf.get(conf_key) == "50"
            first_load.close()
            assert spark.conf.get(conf_key) == "20"
            raise InterruptedError("stopped")
    assert spark.conf.get(conf_key, None) == own


def test_interrupted_amend_leaves_table_unchanged(spark, lake):
    df = spark.range(3).selectExpr("id", "DATE '2024-03-01' AS load_date")
    lake.silver(PATIENT).overwrite(df)
    table = InterruptedLake(spark, lake.root, stop_at=PATIENT).silver(PATIENT)
    with pytest.raises(InterruptedError):
        table.amend(df, table.read_placed().filter("id = 1"))
    assert to_sorted_tuples(lake.silver(PATIENT).read(), "id") == [(0,), (1,), (2,)]


def test_rebuild_accepts_load_date_in_year_zero(spark, lake):
    records = [
        record("a"),
        raw_row('{"id": "b"}', "0000-01-01", None),
        raw_row('{"id": "c"}', "soon", None),
    ]
    silver_job.rebuild(lake, {PATIENT: make_raw_df(spark, records)}).require_success()
    assert to_sorted_tuples(lake.silver(PATIENT).read().select("fhir_id")) == [
        ("a",),
        ("b",),
    ]

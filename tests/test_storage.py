"""Tests for table storage, the run log and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from caretables.schemas import LOG_SCHEMA
from caretables.session import apply_tuning_defaults
from caretables.sources.files import MissingTableError
from caretables.sources.local import create_local_df
from caretables.sources.scratch import create_scratch_folder, stage_df
from tests.builders import day, load_timestamp
from tests.comparing import to_sorted_tuples


def make_dated_df(spark, *rows):
    return create_local_df(spark, rows, "day date, name string")


def test_missing_table_error_includes_path(lake):
    with pytest.raises(MissingTableError, match="lake/nowhere"):
        lake.table("nowhere").read()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, lake, file_format
):
    table = lake.table("people", "day", file_format)
    assert (
        table.overwrite(
            make_dated_df(spark, (day(1), "a"), (day(2), "b"), (None, 'line\n"break"'))
        )
        == 3
    )
    unaffected_files = set(table.read([day(1), None]).inputFiles())
    table.replace_days(make_dated_df(spark, (day(2), None), (day(3), "")))

    stored_df = lake.table("people", "day", file_format).read()
    assert to_sorted_tuples(stored_df) == [
        (None, 'line\n"break"'),
        (day(1), "a"),
        (day(2), None),
        (day(3), ""),
    ]
    assert unaffected_files < set(stored_df.inputFiles())


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, lake):
    table = lake.table("people", "day")
    table.overwrite(make_dated_df(spark, (day(1), "a")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.select("day", F.upper("name").alias("shouted")))
    assert to_sorted_tuples(table.read(), "shouted") == [("A",)]
    assert to_sorted_tuples(snapshot_df, "name") == [("a",)]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, lake):
    table = lake.table("numbers")
    table.overwrite(spark.range(3), {"step": 1})
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
            {"step": 2},
        )
    reopened_table = lake.table("numbers")
    assert (reopened_table.read().count(), reopened_table.progress) == (3, {"step": 1})


def test_uncommitted_and_replaced_folders_are_not_read_and_are_listed_as_unused(
    spark, lake
):
    table = lake.table("people", "day")
    table.overwrite(make_dated_df(spark, (day(1), "a"), (day(2), "b")))
    table.replace_days(make_dated_df(spark, (day(2), "c")))
    table.draft(make_dated_df(spark, (day(3), "d")))
    assert to_sorted_tuples(lake.table("people", "day").read(), "name") == [
        ("a",),
        ("c",),
    ]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"day={day(2)}",
        f"day={day(3)}",
    ]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, lake):
    table = lake.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'x' AS label", "id", "'why' AS _note"))
    assert to_sorted_tuples(table.read()) == [(0, None), (1, "x")]
    assert to_sorted_tuples(table.read(versions=[2], notes=["_note"])) == [
        (1, "x", "why")
    ]
    with pytest.raises(TypeError, match="label"):
        table.append(spark.range(1).selectExpr("id AS label"))


def test_concurrent_log_writes_preserve_all_events(lake):
    events = [
        (load_timestamp(1), "Patient", "raw", i, "SUCCESS", None) for i in range(20)
    ]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda event: lake.log().record([event]), events))
    assert to_sorted_tuples(lake.log().read()) == events


def test_adding_log_column_does_not_rewrite_existing_events(spark, lake):
    log = lake.log()
    event = (load_timestamp(1), "Patient", "raw", None, "ERROR", "two\nlines")
    with pytest.raises(MissingTableError):
        log.read()
    log.record([event])
    old_files = set(log.read().inputFiles())
    log.append(
        create_local_df(spark, [event], LOG_SCHEMA).select(
            F.lit(day(1)).alias("load_date"), "*"
        )
    )
    assert to_sorted_tuples(log.read()) == [(*event, None), (*event, day(1))]
    assert old_files < set(log.read().inputFiles())


def test_staged_files_are_written_to_session_checkpoint_dir(spark):
    staged_df, counts = stage_df(spark.range(5), even=F.col("id") % 2 == 0)
    assert counts == {"rows": 5, "even": 3}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "work"
        )


def test_tuning_defaults_preserve_existing_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    apply_tuning_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"

"""Tests for upserts and SCD2 merges, covering both the small-table and large-table code paths."""

import pytest
from pyspark.sql import functions as F

from caretables.plans.merging import (
    HistoryMergeStats,
    read_history_with_actions,
    merge_rows,
    merge_versions,
)
from caretables.sources.local import create_local_df
from tests.builders import day, load_timestamp
from tests.comparing import to_sorted_tuples

ROW_SCHEMA = "id string, hash string, day date"
SCD2_SCHEMA = f"{ROW_SCHEMA}, scd_start_date timestamp, scd_end_date timestamp, scd_is_current boolean, scd_version int"


@pytest.fixture(params=["small", "large"], autouse=True)
def data_size(request):
    if request.param == "large":
        request.getfixturevalue("large_tables")


def test_merge_classifies_each_target_row_and_rewrites_only_updated_partitions(
    spark, lake
):
    table = lake.table("rows", "day")
    target_rows = [
        ("a", "old", day(1)),
        ("a", "old", day(1)),
        ("a", "new", day(2)),
        ("b", "x", day(2)),
        ("c", None, day(3)),
    ]
    table.overwrite(create_local_df(spark, target_rows, ROW_SCHEMA))
    unchanged_files = set(table.read([day(2)]).inputFiles())
    source_df = create_local_df(
        spark,
        [("a", "new", day(9)), ("c", "y", day(9)), ("d", "z", day(9))],
        ROW_SCHEMA,
    )

    expected = [
        ("a", "new", day(2), "unchanged"),
        ("a", "new", day(9), "updated"),
        ("a", "new", day(9), "updated"),
        ("b", "x", day(2), "absent"),
        ("c", "y", day(9), "updated"),
        ("d", "z", day(9), "inserted"),
    ]
    assert to_sorted_tuples(merge_rows(table, source_df, "id", "hash")) == expected
    assert table.day_versions().keys() == {day(2), day(9)}
    assert unchanged_files < set(table.read().inputFiles())

    merge_rows(table, source_df, "id", "hash")
    assert to_sorted_tuples(lake.table("rows", "day").read()) == [
        row[:3] for row in expected
    ]


def test_scd2_merge_preserves_anomalies_in_legacy_table(spark, lake):
    target_rows = [
        ("closed", "x", day(1), load_timestamp(1), load_timestamp(9), False, 1),
        ("double", "new", day(1), load_timestamp(1), None, True, 0),
        ("double", "old", day(2), load_timestamp(2), None, True, 4),
        ("same", "x", day(3), load_timestamp(3), None, True, 1),
        ("undated", "x", None, load_timestamp(3), None, True, 1),
    ]
    table = lake.table("history", "day")
    table.overwrite(create_local_df(spark, target_rows, SCD2_SCHEMA))
    unchanged_files = set(table.read([day(3)]).inputFiles())
    source_rows = [
        ("closed", "y"),
        ("double", "new"),
        ("same", "x"),
        ("undated", "y"),
        ("unknown", "x"),
    ]
    source_df = create_local_df(
        spark,
        [(*row, day(9), load_timestamp(9)) for row in source_rows],
        f"{ROW_SCHEMA}, scd_start_date timestamp",
    )

    assert merge_versions(table, source_df, "id", "hash") == HistoryMergeStats(
        new=1, changed=2, total_rows=8
    )
    expected = [
        (*target_rows[0], "kept"),
        (
            "double",
            "new",
            day(1),
            load_timestamp(1),
            load_timestamp(9),
            False,
            0,
            "expired",
        ),
        ("double", "new", day(9), load_timestamp(9), None, True, 5, "changed"),
        (
            "double",
            "old",
            day(2),
            load_timestamp(2),
            load_timestamp(9),
            False,
            4,
            "expired",
        ),
        (*target_rows[3], "kept"),
        (
            "undated",
            "x",
            None,
            load_timestamp(3),
            load_timestamp(9),
            False,
            1,
            "expired",
        ),
        ("undated", "y", day(9), load_timestamp(9), None, True, 2, "changed"),
        ("unknown", "x", day(9), load_timestamp(9), None, True, 1, "new"),
    ]
    assert to_sorted_tuples(read_history_with_actions(table)) == expected
    assert table.version == 2
    assert unchanged_files < set(table.read().inputFiles())

    next_batch_df = source_df.withColumn("scd_start_date", F.lit(load_timestamp(10)))
    assert merge_versions(table, next_batch_df, "id", "hash") == HistoryMergeStats(
        new=0, changed=0, total_rows=8
    )
    assert to_sorted_tuples(table.read()) == [row[:-1] for row in expected]

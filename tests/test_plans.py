"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from caretables.layers import gold, silver
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import SlicedWindow, sum_before
from caretables.plans.merging import replace_keys
from caretables.queries.dataset import Dataset
from caretables.resources import OBSERVATION, PATIENT
from tests.builders import day, record


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def data(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.001"))


def test_json_is_parsed_once_and_partially_deduplicated_before_single_shuffle(
    data, plan_of
):
    post_shuffle, pre_shuffle = plan_of(
        data.observations().filter("obs_code = 'L-1'")
    ).split("Exchange")
    assert "raw_json" not in post_shuffle
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert len([node for node in pre_shuffle.splitlines() if "from_json" in node]) == 1


def test_history_is_deduplicated_by_id_and_day_before_shuffle_by_id(data, plan_of):
    versioning_stage, by_id_stage, by_id_and_day_stage = plan_of(
        data.history(OBSERVATION)
    ).split("Exchange")
    assert versioning_stage.count("Sort [") == 1
    assert re.match(r" hashpartitioning\(fhir_id#\d+, \d+\)", by_id_stage)
    assert re.search(
        r"WindowGroupLimit \[fhir_id#\d+, load_date#\d+\].* Partial",
        by_id_and_day_stage,
    )


def test_gold_pushes_down_current_filter_and_prunes_raw_json(data, plan_of):
    history_df = data.silver_lake([PATIENT]).silver(PATIENT).read()
    plan = plan_of(
        gold.build_patient_profile(
            silver.get_current_versions(history_df), date(2024, 6, 1)
        )
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(scd_is_current,true\)", plan)
    assert "raw_json" not in plan and "Exchange" not in plan


def test_small_batch_merge_rewrites_target_rows_without_shuffle(
    spark, lake, monkeypatch, plan_of
):
    table = lake.table("rows", "day")
    table.overwrite(
        spark.range(100).selectExpr("string(id) AS key", "DATE '2024-03-01' AS day")
    )
    changes_df = spark.range(5).selectExpr(
        "string(id) AS key",
        "DATE '2024-03-02' AS day",
        "array(DATE '2024-03-01') AS stored_days",
    )
    monkeypatch.setattr(table, "draft", Mock(wraps=table.draft))
    replace_keys(table, changes_df, "key")
    assert re.findall(r"\w*Exchange", plan_of(*table.draft.call_args.args)) == [
        "BroadcastExchange"
    ]
    assert table.read().count() == 100


def test_running_aggregate_without_hot_keys_uses_standard_window(spark, plan_of):
    df = spark.range(1000).selectExpr("id % 100 AS key", "id AS place")
    plan = plan_of(
        SlicedWindow(["key"], ["place"]).scan(df, earlier=sum_before("place"))
    )
    assert (
        re.findall(r"\w*Exchange \w+", plan) == ["Exchange hashpartitioning"]
        and "Join" not in plan
    )


def test_dimension_join_uses_aqe_skew_join_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.shuffle.partitions", "40")
    fact_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key", "md5(string(id)) AS value"
    )
    max_values_df = fact_df.groupBy("key").agg({"value": "max"}).toDF("key", "best")
    below_max_counts_df = (
        join_dimension(fact_df, max_values_df, ["key"])
        .filter("value < best")
        .groupBy("key")
        .count()
    )
    assert below_max_counts_df.collect() == [("hot", 29_999)]
    assert "skew=true" in plan_of(below_max_counts_df)

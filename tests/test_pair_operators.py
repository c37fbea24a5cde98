"""Tests for join and pair-generation operators against brute-force results."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators import cooccurrence, similar, tiled
from caretables.operators.lookup import join_dimension
from caretables.sources.local import create_local_df
from caretables.sources.scratch import stage_df
from caretables.streaming import feeds
from tests.comparing import sort_rows, to_sorted_tuples


def test_dimension_join_distinguishes_null_and_empty_keys(spark):
    fact_df = create_local_df(spark, [[None], [""], ["a"], ["a"], ["b"]], "key string")
    dimension_df = create_local_df(
        spark, [(None, 1), ("", 2), ("a", 3)], "key string, value int"
    )
    assert to_sorted_tuples(join_dimension(fact_df, dimension_df, ["key"])) == [
        (None, 1),
        ("", 2),
        ("a", 3),
        ("a", 3),
        ("b", None),
    ]


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(tiled, "TILE_ROWS", 3)
    left_df = spark.range(90).selectExpr(
        "IF(id < 30, 0, nullif(id % 20, 7)) AS key", "id DIV 2 AS one"
    )
    right_df = spark.range(60).selectExpr(
        "IF(id < 20, 0, nullif(id % 25, 7)) AS key", "id DIV 2 AS other"
    )
    assert to_sorted_tuples(
        tiled.tiled_join(left_df, right_df, ["key"])
    ) == to_sorted_tuples(left_df.join(right_df, "key"))


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count
        for _, count in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_pairs_for_skewed_name_are_distributed_across_partitions(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    same_name_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "1900 AS born", "'smith' AS name"
    )
    counts = count_rows_per_partition(
        similar.find_similar_pairs(same_name_df, "id", ["born"], "name", 2)
    )
    assert sum(counts) == 3000 * 2999 // 2 and max(counts) < sum(counts) / 4


def test_pairs_for_skewed_encounter_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    events_df = spark.range(5000, numPartitions=1).selectExpr(
        *[
            "'hot' AS encounter_id",
            "0L AS slot",
            "timestamp(0) AS first",
            "timestamp(0) AS last",
        ],
        *[
            "IF(id < 4000, id, NULL) AS observation_hash",
            "IF(id < 4000, NULL, id) AS encounter_hash",
        ],
        *[
            f"'' AS {column}"
            for column in (
                "observation_id",
                "obs_code",
                "numeric_value",
                "encounter_class",
            )
        ],
    )
    staged_df, _ = stage_df(events_df)
    counts = count_rows_per_partition(
        feeds.join_within_interval(staged_df, staged_df, seconds=60)
    )
    assert sum(counts) == 4000 * 1000 and max(counts) < sum(counts) / 3


def test_pairs_for_large_baskets_are_distributed_across_partitions(spark):
    items_df = spark.range(4000, numPartitions=1).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item", "8L AS tiles"
    )
    counts = count_rows_per_partition(
        cooccurrence.generate_tiled_pairs(items_df, expected_pairs=2 * 2000**2)
    )
    assert sum(counts) == 2000 * 1999 and max(counts) < sum(counts) / 4


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def apply_random_edits(text: str, rng: Random) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_similar_pairs_match_brute_force_for_short_long_and_duplicate_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(tiled, "TILE_ROWS", 2)
    rng = Random(1)
    base_strings = [
        "".join(rng.choices("abé", k=length)) for length in (1, 4, 7, 63, 65, 90)
    ]
    rows = [
        (
            row_id,
            rng.choice(["x", "x", None]),
            apply_random_edits(rng.choice(base_strings), rng),
        )
        for row_id in range(130)
    ]
    expected = [
        (left_block, left_id, right_id, distance)
        for (left_id, left_block, left_text), (
            right_id,
            right_block,
            right_text,
        ) in combinations(rows, 2)
        if left_block == right_block and abs(len(left_text) - len(right_text)) <= 2
        if (distance := edit_distance(left_text, right_text)) <= 2
    ]
    df = create_local_df(spark, rows, "number int, ward string, name string")
    assert to_sorted_tuples(
        similar.find_similar_pairs(df, "number", ["ward"], "name", 2)
    ) == sort_rows(expected)


def test_cooccurring_pairs_match_brute_force_when_large_baskets_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_TILE_ITEMS", 4)
    rng = Random(2)
    baskets = [
        set(rng.sample(range(60), size))
        for size in [50, 30, 30, *rng.choices([1, 2, 3, 5], k=60)]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    def count_support(*items: int) -> int:
        return sum(basket.issuperset(items) for basket in baskets)

    pairs = [pair for pair in combinations(range(60), 2) if count_support(*pair) > 1]
    expected = [
        (a, b, count_support(a, b), count_support(a), count_support(b), len(baskets))
        for a, b in pairs
    ]
    df = create_local_df(
        spark, basket_items + basket_items[::3], "basket int, item int"
    )
    assert to_sorted_tuples(cooccurrence.find_cooccurring_pairs(df)) == expected

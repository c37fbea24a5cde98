"""Tests for the helpers that operate on narrow DataFrames."""

from pyspark.sql import functions as F

from caretables.llm.frames import with_min_member_of_shared_keys
from tests.comparing import to_sorted_tuples


def test_hot_and_rare_keys_get_min_member_without_partition_skew(spark):
    key_expr = (
        "CASE WHEN id % 3 = 1 THEN -1 WHEN id % 3 = 2 THEN -2 ELSE id DIV 4 END AS key"
    )
    df = spark.range(12_000, numPartitions=6).selectExpr(
        key_expr, "IF(id % 3 = 2, 7, id) AS member"
    )
    actual = to_sorted_tuples(
        with_min_member_of_shared_keys(df, "key", "member").withColumn(
            "task", F.spark_partition_id()
        )
    )

    expected_hot = [(-1, member, 1) for member in range(1, 12_000, 3)]
    expected_rare = [
        (min_member // 4, member, min_member)
        for min_member in range(0, 12_000, 12)
        for member in (min_member, min_member + 3)
    ]
    assert [row[:3] for row in actual] == expected_hot + expected_rare
    assert len({partition_id for key, _, _, partition_id in actual if key == -1}) == 6

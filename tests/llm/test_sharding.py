"""Tests for consistent hashing: shard balance, assignment stability and clockwise overflow on the hash ring."""

import zlib
from collections import Counter
from random import Random

import pytest

from caretables.llm import queries
from caretables.llm.sharding import HashRing, assign_shards, write_shards
from tests.comparing import sort_rows, to_dicts, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    loads = Counter(dict.fromkeys(range(num_shards), 0))
    loads.update(shard for shard, _ in assignments)
    assert len(loads) == num_shards and max(loads.values()) - min(loads.values()) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


@pytest.mark.parametrize("seed", range(20))
def test_assignment_skips_only_full_shards(seed):
    rng = Random(seed)
    ring = HashRing(shards=7, virtual_nodes=5)
    rows_per_arc = {
        arc: rng.choice([1, 2, 3, 500])
        for arc in rng.sample(range(35), rng.randint(1, 35))
    }
    allocations = list(ring.place(rows_per_arc))
    loads = Counter()
    for arc, _, row_count, shard, _ in allocations:
        probe_order = [owner for _, owner, _ in ring.nodes[arc:] + ring.nodes[:arc]]
        assert all(
            loads[skipped] >= sum(rows_per_arc.values()) // 7
            for skipped in probe_order[: probe_order.index(shard)]
        )
        loads[shard] += row_count
    assert loads.total() == sum(rows_per_arc.values())
    assert_balanced_and_contiguous(
        [
            (shard, slot + i)
            for _, _, row_count, shard, slot in allocations
            for i in range(row_count)
        ],
        7,
    )


def test_adding_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    df = spark.range(30_000).toDF("doc_id")
    before = to_sorted_tuples(assign_shards(df, HashRing(24)))
    assert to_sorted_tuples(assign_shards(df.repartition(5), HashRing(24))) == before
    moved_count = sum(
        old[1] != new[1]
        for old, new in zip(before, to_sorted_tuples(assign_shards(df, HashRing(25))))
    )
    assert 30_000 / 25 <= moved_count < 30_000 / 8


@pytest.mark.usefixtures("many_partitions")
def test_write_shards_balances_hot_key_and_preserves_all_rows(spark, tmp_path):
    rows = [
        *[(7, "same")] * 100,
        *[(doc_id, "x" * doc_id**3) for doc_id in range(100)],
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows)
    write_shards(
        docs_df.selectExpr("*", "'old' AS shard"), HashRing(5), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df.drop("shard", "slot")) == to_sorted_tuples(
        docs_df
    )
    assert_balanced_and_contiguous(to_sorted_tuples(written_df, "shard", "slot"), 5)


def test_empty_table(spark):
    assert (
        to_sorted_tuples(assign_shards(make_documents_df(spark, []), HashRing(3))) == []
    )


def test_query_assigns_every_document_to_a_shard(spark, tables):
    assignments = to_sorted_tuples(queries.document_shards(spark, tables))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in to_dicts(run_sql(tables, "FROM documents"))
    }
    expected = sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert [row[:3] for row in assignments] == expected
    assert_balanced_and_contiguous([row[4:6] for row in assignments], 24)

"""Check pruned top-k vector search against brute-force search."""

from random import Random

import numpy as np
import pytest

from caretables.llm import queries
from caretables.llm.search import BlockIndex, SearchLayout, quantise, search_top_k
from caretables.llm.statements import NEAREST_VECTORS_SQL
from caretables.sources.local import create_local_df
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return max(
            -(2**63),
            min(
                2**63 - 1,
                sum(x * y for x, y in zip(vectors[left_id], vectors[right_id])),
            ),
        )

    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        top_k = sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )[:k]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return hits


@pytest.mark.parametrize(
    ("unit", "k"), [(1, 7), (1, 500), (2**28 + 1, 7), (2**31 + 1, 7)]
)
def test_tiled_search_matches_brute_force_with_ties_invalid_rows_and_large_values(
    spark, unit, k
):
    rng = Random(1)
    vectors = {
        n: [unit * rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 4, 4, 4]))]
        for n in range(200)
    }
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (6, vectors[6]),
        (300, None),
        (305, [1, None]),
        (None, [9, 9]),
    ]
    df = with_clashing_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    layout = SearchLayout(segment_vectors=70, group_queries=15, block_vectors=4)
    assert to_sorted_tuples(
        search_top_k(df.filter("vec_id % 5 = 0"), df, k, layout)
    ) == brute_force_top_k(vectors, k)


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (16, 12))[rng.integers(0, 16, 4096)] + rng.integers(
        -3, 4, (4096, 12)
    )
    index = BlockIndex(np.arange(4096), vectors, block_vectors=32)
    top_k = index.search(np.full(50, -1), vectors[:50], k=10)
    assert (
        top_k.scores.tolist()
        == np.sort(vectors[:50] @ vectors.T)[:, :-11:-1].ravel().tolist()
    )
    assert index.scored < 50 * 128 / 3


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    df = create_local_df(
        spark,
        [[[0.5, -0.001, 0.999, None, float("nan"), -float("inf")]]],
        "vector array<float>",
    )
    assert to_sorted_tuples(df.select(quantise("vector", 64))) == [
        ([32, -1, 63, None, None, None],)
    ]


def test_empty_tables(spark):
    df = create_local_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    assert (
        to_sorted_tuples(search_top_k(df, empty_df, 3))
        == to_sorted_tuples(search_top_k(empty_df, df, 3))
        == to_sorted_tuples(search_top_k(df, df, 3))
        == []
    )


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.nearest_vectors(spark, tables), run_sql(tables, NEAREST_VECTORS_SQL)
    )

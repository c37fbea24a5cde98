"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from caretables.llm import clustering, queries
from caretables.llm.minhash import ShingleSets, MinHashSimilarity
from caretables.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from caretables.llm.statements import NEAR_DUPLICATES_SQL
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    random_text,
    shingles,
)


def brute_force_clusters(
    texts: list[str], similarity: MinHashSimilarity
) -> list[tuple]:
    shingle_sets, cluster_ids = [
        shingles(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= similarity.percent * len(
            left_set | right_set
        ):
            min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def make_borderline_texts(rng: Random) -> list[str]:
    """Generate a chain of successive edits, variants near the similarity threshold, duplicates, and texts with a shared prefix."""
    edit_chain = [random_text(rng, 60)]
    base_text = random_text(rng, 110)
    prefix = random_text(rng, 70)
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    variants = [replace_random_words(rng, base_text, 2) for _ in range(70)]
    prefixed_texts = [
        f"{prefix} {random_text(rng, rng.randint(4, 16))}" for _ in range(60)
    ]
    texts = [
        *edit_chain,
        *variants,
        *prefixed_texts,
        *[edit_chain[3].upper()] * 30,
        "one",
        "ONE",
        "one two",
        "two one",
        "",
        "",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_match_brute_force_when_hubs_and_buckets_are_split(spark, monkeypatch):
    for name, value in {
        "TILE_NODES": 4,
        "SQUARE_SIDE": 16,
        "_TILE_BATCH_BYTES": 0,
    }.items():
        monkeypatch.setattr(clustering, name, value)
    texts = make_borderline_texts(Random(1))
    clusters_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(
        texts, queries.NEAR_DUPLICATE_SIMILARITY
    )


def test_inclusive_threshold_full_length_comparison_and_edge_case_rows(spark):
    rng = Random(2)
    words = [f"w{index}" for index in range(300)]
    long_text = random_text(rng, 100_000)
    texts = [
        *(
            " ".join(words[start:end])
            for start, end in [(0, 104), (0, 84), (150, 254), (150, 233)]
        ),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            long_text[: len(long_text) // 2] + random_text(rng, 50_000),
        ),
    ]
    actual = to_sorted_tuples(
        find_near_duplicates(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
        ),
        "doc_id",
        "component_id",
        "kept",
    )
    assert [row for row in actual if not row[2]] == [(1, 0, False), (5, 4, False)]
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS) and all(
        row[0] == row[1] for row in actual if row[2]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = random_text(Random(3), 200)
    docs = make_documents_df(
        spark,
        [
            (None, text),
            (2, text + " more"),
            (1, replace_random_words(Random(3), text, 1)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
    ]


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    similarity = MinHashSimilarity(shingle_words=1, percent=85)

    def count_accepted_pairs(num_shared_words: int) -> int:
        word_ranges = [range(100), range(num_shared_words)]
        texts = [
            " ".join(f"{pair}-{word}" for word in word_range).encode()
            for pair in range(300)
            for word_range in word_ranges
        ]
        sketches = similarity.odd_sketches(similarity.minima(ShingleSets(texts, 1)))
        return similarity.plausible(
            np.ones(600), sketches, np.arange(0, 600, 2), np.arange(1, 600, 2)
        ).trace()

    assert (count_accepted_pairs(85), count_accepted_pairs(50)) == (300, 0)


def test_band_width_is_largest_within_miss_rate_limit():
    similarity = queries.NEAR_DUPLICATE_SIMILARITY
    width = similarity.band_width
    assert (
        similarity.band_miss_rate(width) <= 1e-6 < similarity.band_miss_rate(width + 1)
    )
    with pytest.raises(ValueError, match="too few"):
        MinHashSimilarity(percent=5, samples=32)


def test_empty_table(spark):
    assert to_sorted_tuples(find_near_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.near_duplicates(spark, tables), run_sql(tables, NEAR_DUPLICATES_SQL)
    )

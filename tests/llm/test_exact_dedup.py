"""Tests for exact deduplication against a reference implementation that groups by full text."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from caretables.llm import queries
from caretables.llm.exact_dedup import (
    ChunkingConfig,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_recipes,
)
from caretables.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_tables_equal, sort_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, split

# Two-bit fingerprints force a hash collision for nearly every chunk.
COLLISION_PRONE_CHUNKING = ChunkingConfig(min_bytes=4, max_bytes=16, fingerprint_bits=2)


def make_corpus(max_words: int) -> list[tuple]:
    text = random_text(Random(1), max_words)
    variants = [
        text,
        text,
        text.replace(" ", " \n"),
        text.replace(" ", ""),
        text + "x",
        "x" + text,
        text.upper(),
    ]
    return [
        *enumerate([*variants, "a b", "ab ", "b a", "a\xa0b", "a" * 32, "a" * 48]),
        *EDGE_CASE_ROWS,
    ]


def expected_dedup_results(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split(row[1]))].append(row)
    results = []
    for content, group in groups.items():
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        results += [
            (row[0], canonical_row[0], len(group), row == canonical_row, digest)
            for row in group
        ]
    return sort_rows(results)


@pytest.mark.parametrize(
    ("chunking", "longest"),
    [(ChunkingConfig(), 200_000), (COLLISION_PRONE_CHUNKING, 200)],
)
def test_groups_match_full_text_comparison_despite_fingerprint_collisions(
    spark, chunking, longest
):
    rows = make_corpus(longest)
    assert to_sorted_tuples(
        find_exact_duplicates(make_documents_df(spark, rows), chunking)
    ) == expected_dedup_results(rows)


def test_recipes_reconstruct_texts_and_insertion_changes_few_chunks(spark):
    text = random_text(Random(2), 6000)
    docs = make_documents_df(spark, [(1, text), (2, "an opening " + text), (3, None)])
    chunk_store_df = build_chunk_store(docs)
    chunks = {
        (fingerprint, variant): chunk
        for fingerprint, variant, chunk in to_sorted_tuples(chunk_store_df)
    }
    chunks_by_doc = {
        doc_id: [
            chunks[chunk_ref["fingerprint"], chunk_ref["variant"]]
            for chunk_ref in recipe
        ]
        for doc_id, recipe in to_sorted_tuples(
            build_chunk_recipes(docs, chunk_store_df), "key.doc_id", "recipe"
        )
    }
    assert (
        b"".join(chunks_by_doc[1]).decode() == text.replace(" ", "")
        and chunks_by_doc[3] == []
    )
    assert (
        len(chunks_by_doc[1]) > 10
        and len(set(chunks_by_doc[2]) - set(chunks_by_doc[1])) <= 2
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_documents_df(spark, [(1, "a b"), (2, "a  b"), *EDGE_CASE_ROWS])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (2,),
        (9003,),
        (9004,),
        (9005,),
        (9005,),
    ]


def test_empty_table(spark):
    assert to_sorted_tuples(find_exact_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, tables):
    assert_tables_equal(
        queries.exact_duplicates(spark, tables), run_sql(tables, EXACT_DUPLICATES_SQL)
    )

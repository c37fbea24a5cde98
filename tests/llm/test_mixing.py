"""Tests for source mixing: targets against an iterative reference implementation, and sampling properties."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from caretables.llm import queries
from caretables.llm.mixing import (
    MixConfig,
    apply_mix,
    weight_by_name,
    weight_round_robin,
    plan_mix,
)
from tests.comparing import to_dicts, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, split


def expected_targets(sizes: Counter) -> dict:
    """Compute targets for round-robin weights 1, 2, 3, capping sources at three epochs and redistributing until stable."""
    weights = {
        source: index % 3 + 1
        for index, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped_targets = {}
    while True:
        size_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in weights if source not in capped_targets
        )
        next_capped_targets = {
            source: 3 * sizes[source]
            for source in sizes
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if next_capped_targets == capped_targets:
            return {
                source: size_per_weight * weights[source] for source in sizes
            } | capped_targets
        capped_targets = next_capped_targets


def assert_meets_targets(plan: list[dict], texts: list[tuple[str, str]]) -> None:
    sizes = Counter()
    for text, source in texts:
        sizes[source] += len(split(text))
    assert len(plan) == len(texts)
    for source, target in expected_targets(sizes).items():
        rows = [row for row in plan if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in rows
            if row["size"]
        )


@pytest.mark.usefixtures("many_partitions", "no_broadcasts")
def test_skewed_and_unnamed_sources_meet_targets_and_mix_matches_plan(spark):
    rng = Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "￿", "", None], [40, 1, 2, 3, 5, 8, 9, 9], k=600
    )
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (700, "", "silent"),
        (701, random_text(rng, 5000), "hot"),
    ]
    docs = make_documents_df(spark, rows)
    plan = to_dicts(plan_mix(docs, queries.SOURCE_MIX))
    assert_meets_targets(plan, [row[1:] for row in rows])

    mixed_df = apply_mix(docs.repartition(5), queries.SOURCE_MIX)
    assert mixed_df.columns == docs.columns
    assert Counter(to_sorted_tuples(mixed_df, "doc_id")) == Counter(
        (row["doc_id"],) for row in plan for _ in range(row["copies"])
    )


def test_sampling_is_proportional_to_quality_and_excludes_unweighted_sources(spark):
    docs = make_documents_df(
        spark, [(doc_id, "word", "ab"[doc_id >= 9000]) for doc_id in range(10_000)]
    )
    rated_df = docs.withColumn("stars", F.expr("array(NULL, 1, 4)[int(doc_id % 3)]"))
    plan_df = plan_mix(
        rated_df, MixConfig(weight_by_name({"a": 2.0}), volume=0.06, quality="stars")
    )
    sample_counts = Counter(
        to_sorted_tuples(
            plan_df.filter("copies > 0").selectExpr("source", "doc_id % 3")
        )
    )
    assert sample_counts.keys() == {("a", 1), ("a", 2)} and sample_counts.total() == 600
    assert 3 < sample_counts["a", 2] / sample_counts["a", 1] < 5


def test_table_without_words(spark):
    plan_df = plan_mix(
        make_documents_df(spark, [(1, None), (2, " ")]),
        MixConfig(weight_round_robin([1])),
    )
    assert to_sorted_tuples(plan_df) == [
        (1, None, 0, 0, 0.0, 0),
        (2, None, 0, 0, 0.0, 0),
    ]


def test_query_meets_targets(spark, tables):
    texts = [
        tuple(row.values())
        for row in to_dicts(run_sql(tables, "SELECT text, source FROM documents"))
    ]
    assert_meets_targets(to_dicts(queries.source_mix(spark, tables)), texts)
